"""Curation of the raw inputs: current bar per ticker-day, first filing row
per ticker, unique ticker-to-sector lookup.

All three are hash aggregates keyed by the output key, so Spark combines
rows map-side before the shuffle: the index ticker, re-sent many times per
trading day, collapses to one row per day inside each input task instead of
sending every copy to one reducer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.functions.columns import nan_to_null

PRICE_VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
PRICE_COLUMNS = ["symbol", "date", *PRICE_VALUE_COLUMNS, "batch_id", "ingested_at"]


def latest_bars(raw: DataFrame) -> DataFrame:
    """One row per (symbol, date): the delivery with the greatest
    ``ingested_at``, ties broken by the greatest ``batch_id``.

    Rows equal in (symbol, date, batch_id) are copies, so the choice is
    unique and the result does not depend on row order or on how often a
    load was delivered. NaN in double columns becomes null; nothing else is
    changed and no row is dropped for a null or zero close.
    """
    payload = [c for c in PRICE_COLUMNS if c not in ("symbol", "date")]
    # One number for (ingested_at, batch_id) and one value per aggregate: buffers of fixed
    # size, which a hash aggregate can hold, where a struct would force a sort.
    landed = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', ingested_at)")
    recency = (landed.cast("decimal(18,0)") * F.lit(Decimal(10 ** 19))
               + F.col("batch_id").cast("decimal(19,0)"))
    out = (raw.withColumn("_recency", recency).groupBy("symbol", "date")
           .agg(*[F.max_by(c, "_recency").alias(c) for c in payload]))
    return out.withColumns({c: nan_to_null(c) for c in PRICE_VALUE_COLUMNS})


def superseded_deliveries(raw: DataFrame) -> DataFrame:
    """Distinct (symbol, date, batch_id) deliveries that ``latest_bars`` does not choose."""
    distinct = raw.select("symbol", "date", "batch_id", "ingested_at").dropDuplicates(
        ["symbol", "date", "batch_id"])
    chosen = latest_bars(raw).select("symbol", "date", "batch_id")
    return distinct.join(chosen, ["symbol", "date", "batch_id"], "left_anti")


def first_row_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep, for every distinct ``key`` value, the whole row with the smallest ``order``.

    Null keys form one group. Keys compare exactly (no trimming or case
    folding). ``order`` must be unique, which makes the choice deterministic.
    """
    others = [c for c in df.columns]
    kept = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("row"))
    return kept.select(*[F.col(f"row.{c}").alias(c) for c in df.columns])


def unique_lookup(df: DataFrame, key: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Split a lookup into keys listed once and keys listed more than once.

    Returns ``(lookup, quarantine)``: ``lookup`` holds (key, value) for keys
    with exactly one row, the value as stored; ``quarantine`` holds (key,
    n_rows) for keys with two or more rows, which would repeat fact rows if
    joined.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.any_value(value).alias(value))
    lookup = counted.where(F.col("n_rows") == 1).select(key, value)
    quarantine = counted.where(F.col("n_rows") > 1).select(key, "n_rows")
    return lookup, quarantine
