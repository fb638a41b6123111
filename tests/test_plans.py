"""Plan-shape guards: the properties that keep the jobs sound at scale."""

import datetime as dt

from tests.helpers import same_rows, spark_rows
from tickerforge.operators.curation import latest_bars
from tickerforge.operators.requests import bars_in_ranges
from tickerforge.plans import analytics, dashboard, panel
from tickerforge.sources.tables import read_prices


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_combines_before_the_shuffle(spark, small_dir):
    plan = physical_plan(latest_bars(read_prices(spark, small_dir)))
    first_exchange = plan.index("Exchange")
    assert "partial_max_by" in plan[first_exchange:]  # the partial aggregate sits below it
    assert plan.count("Exchange") == 1


def test_request_queries_skip_quarters_and_tickers(spark, small_dir):
    asked = spark.createDataFrame([(1, "^EQX", dt.date(2015, 2, 3), dt.date(2015, 4, 1))],
                                  "request_id long, ticker string, start date, end date").where("ticker = '^EQX'")
    bars = bars_in_ranges(asked, panel.price_history(spark, small_dir), ["close"])
    scan = next(line for line in physical_plan(bars).splitlines() if "quarter#" in line and "FileScan" in line)
    assert ">= 2015-01-01)" in scan and "<= 2015-01-01)" in scan
    assert "EqualTo(symbol,^EQX)" in scan
    dates = [r.date for r in bars.collect()]
    assert min(dates) == dt.date(2015, 2, 3) and max(dates) == dt.date(2015, 3, 31)


def joins_months_by_shuffle(df) -> bool:
    """Whether the join of requests and bars by ticker and month moves both sides."""
    joins = [line for line in physical_plan(df).splitlines() if "Join [ticker#" in line and "_month#" in line]
    return bool(joins) and all("SortMergeJoin" in line for line in joins)


def test_basket_sums_do_not_send_the_request_log_to_every_task(spark, small_dir):
    assert joins_months_by_shuffle(dashboard.basket_movement(spark, small_dir))


def test_signal_windows_do_not_send_the_request_log_to_every_task(spark, small_dir):
    assert joins_months_by_shuffle(dashboard.signal_features(spark, small_dir))


def test_portfolios_do_not_send_the_request_log_to_every_task(spark, small_dir):
    assert joins_months_by_shuffle(dashboard.minimum_risk_portfolio(spark, small_dir))


def test_top_k_limits_each_day_before_the_shuffle(spark, small_dir):
    plan = physical_plan(analytics.top_3m_returns(spark, small_dir))
    assert plan.count("WindowGroupLimit") == 2


def test_windows_are_partitioned_by_ticker(spark, small_dir):
    for df in [panel.trailing_returns_table(spark, small_dir),
               panel.complete_panel_rows(panel.curated_prices(spark, small_dir),
                                         panel.fundamentals_first_row(spark, small_dir),
                                         panel.securities_lookup(spark, small_dir))]:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        for line in plan.splitlines():
            if "Window [" in line:
                assert "[symbol" in line.split("]")[-2] or "symbol#" in line


def test_panel_does_not_depend_on_shuffle_partitions(spark, small_dir):
    before = spark_rows(panel.complete_panel_rows(panel.curated_prices(spark, small_dir),
                                                  panel.fundamentals_first_row(spark, small_dir),
                                                  panel.securities_lookup(spark, small_dir)))
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        after = spark_rows(panel.complete_panel_rows(
            panel.curated_prices(spark, small_dir).repartition(5),
            panel.fundamentals_first_row(spark, small_dir),
            panel.securities_lookup(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert same_rows(before, after)
