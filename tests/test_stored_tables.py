import pytest
from pyspark.sql import functions as F

from tickerforge.operators.curation import latest_bars
from tickerforge.plans.panel import curated_prices
from tickerforge.session import run_path
from tickerforge.sources.schemas import SCHEMAS


class BrokenSession:
    """A session whose storage fails to answer."""

    @property
    def read(self):
        raise OSError("storage is away")


def _bar(close, batch, day):
    # Invented prices of one ticker.
    return spark_row("AAA", "2024-01-02", close, batch, f"2024-01-{day:02d} 06:00:00")


def spark_row(symbol, date, close, batch, landed):
    return {"symbol": symbol, "date": date, "close": close, "batch_id": batch, "ingested_at": landed}


def _prices(spark, rows):
    raw = spark.createDataFrame(rows, "symbol string, date string, close double, batch_id long, ingested_at string")
    return raw.select(*[F.col(f.name).cast(f.dataType) if f.name in raw.columns
                        else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["prices"].fields])


def test_new_load_is_seen_in_the_same_session(spark):
    folder = run_path(spark, "loads-test")
    _prices(spark, [_bar(10.0, 1, 3)]).write.parquet(f"{folder}/prices.parquet")
    assert [r.close for r in curated_prices(spark, folder).collect()] == [10.0]
    _prices(spark, [_bar(11.0, 2, 4)]).write.mode("append").parquet(f"{folder}/prices.parquet")
    assert [r.close for r in curated_prices(spark, folder).collect()] == [11.0]


def test_latest_bar_by_time_then_load_without_a_sort(spark):
    bars = latest_bars(_prices(spark, [_bar(1.0, 9, 3), _bar(2.0, 3, 5), _bar(None, 4, 5)]))
    row = bars.first()
    assert (row.close, row.batch_id) == (None, 4)
    plan = bars._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
