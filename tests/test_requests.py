import datetime as dt

from tickerforge.operators.requests import (
    bars_in_ranges,
    basket_sums,
    repeated_requests,
    request_members,
    request_ranges,
)
from tickerforge.operators.returns import complete_signal_rows, rolling_signal_features
from tickerforge.operators.risk import minimum_risk_weights
from tickerforge.plans.dashboard import HISTORY_COLUMNS, signal_request_features
from tickerforge.sources.schemas import SIGNAL_REQUESTS_SCHEMA


def day(n):
    return dt.date(2020, 3, n)


def test_basket_sum_follows_first_member_dates(spark):
    curated = spark.createDataFrame(
        [("A", day(1), 1.0), ("A", day(2), 2.0), ("A", day(3), 3.0),
         ("B", day(2), 10.0), ("B", day(3), 20.0), ("B", day(4), 30.0)],
        "symbol string, date date, close double")
    members = spark.createDataFrame([(1, 0, "A"), (1, 1, "B")],
                                    "request_id long, position int, ticker string")
    ranges = spark.createDataFrame([(1, day(1), day(10))], "request_id long, start date, end date")
    out = {r.date: r.basket_close for r in basket_sums(members, ranges, curated).collect()}
    assert out == {day(1): None, day(2): 12.0, day(3): 23.0}


def test_repeated_member_adds_twice(spark):
    curated = spark.createDataFrame([("A", day(1), 1.0), ("B", day(1), 10.0)],
                                    "symbol string, date date, close double")
    members = spark.createDataFrame([(1, 0, "A"), (1, 1, "B"), (1, 2, "A")],
                                    "request_id long, position int, ticker string")
    ranges = spark.createDataFrame([(1, day(1), day(2))], "request_id long, start date, end date")
    row = basket_sums(members, ranges, curated).first()
    assert row.basket_close == 12.0 and row.n_members == 3


def test_members_and_default_ranges(spark):
    at = dt.datetime(2021, 6, 15, 13, 0)
    reqs = spark.createDataFrame(
        [(1, at, "basket", "VORNQ, HALDX,,vornq", None, None),
         (2, at, "index", None, None, None),
         (3, at, "signals", "X", day(5), day(1))], SIGNAL_REQUESTS_SCHEMA)
    members = [(r.request_id, r.position, r.ticker) for r in
               request_members(reqs).orderBy("request_id", "position").collect()]
    assert members == [(1, 0, "VORNQ"), (1, 1, "HALDX"), (1, 2, "vornq"), (3, 0, "X")]
    ranges = {r.request_id: r for r in request_ranges(reqs).collect()}
    assert ranges[1].start == dt.date(2020, 6, 15) and ranges[1].end == dt.date(2021, 6, 15)
    assert ranges[1].valid and not ranges[3].valid


def test_repeated_requests_across_hours(spark):
    day = dt.date(2021, 3, 2)
    at = [dt.datetime(2021, 3, 2, h, m) for h, m in ((9, 0), (9, 30), (9, 30), (11, 5), (13, 0))]
    rows = [(5, at[0], "basket", "AB"), (4, at[1], "basket", "AB"), (7, at[2], "basket", "AB"),
            (1, at[4], "basket", "AB"), (2, at[3], "basket", " AB"), (3, at[3], "index", None),
            (6, at[4], "index", None), (8, at[4], "index", "")]
    log = spark.createDataFrame([(*r, None, day) for r in rows],
                                "request_id long, submitted_at timestamp_ntz, form string, tickers string, "
                                "start_date date, end_date date")
    out = {r.request_id: (r.is_hit, r.n_earlier, r.previous_request_id)
           for r in repeated_requests(log).collect()}
    assert out == {5: (False, 0, None), 4: (True, 1, 5), 7: (True, 2, 4), 1: (True, 3, 7),
                   2: (False, 0, None), 3: (False, 0, None), 6: (True, 1, 3), 8: (False, 0, None)}


def test_request_log_is_not_sent_to_every_task(spark):
    at = dt.datetime(2020, 3, 30, 13, 0)
    log = spark.createDataFrame([(1, at, "signals", "A,B", None, None), (2, at, "basket", "A,B", None, None)],
                                SIGNAL_REQUESTS_SCHEMA)
    prices = [float(n % 3 + 1) for n in range(1, 29)]
    bars = spark.createDataFrame([(t, day(n), *[p] * 6) for t in "AB" for n, p in enumerate(prices, 1)],
                                 "symbol string, date date, " + ", ".join(f"{c} double" for c in HISTORY_COLUMNS))
    signals = signal_request_features(log, bars)
    weights = minimum_risk_weights(request_members(log), request_ranges(log), bars)
    sums = basket_sums(request_members(log), request_ranges(log), bars)
    for answers in (signals, weights, sums):
        assert answers.collect()
        assert "Broadcast" not in answers._jdf.queryExecution().executedPlan().toString()


def test_signal_windows_run_once_per_ticker(spark):
    """Requests get the features of windows over their own bars, but only tickers have windows."""
    prices = [None, 5.0, 6.0, *[float(n % 7 + 1) for n in range(30)], None, *[float(n % 5 + 2) for n in range(60)]]
    first = dt.date(2020, 1, 1)
    bars = spark.createDataFrame(
        [(t, first + dt.timedelta(days=n), *[1.0] * 4, p and p * scale, 1.0)
         for t, scale in (("A", 1.0), ("B", 3.0)) for n, p in enumerate(prices)],
        "symbol string, date date, " + ", ".join(f"{c} double" for c in HISTORY_COLUMNS))
    at = dt.datetime(2021, 1, 1, 9, 0)
    starts = [-5, 0, 1, 2, 10, 33, 34, 60]
    log = spark.createDataFrame([(i, at, "signals", "A,B,A,?", first + dt.timedelta(days=s), first + dt.timedelta(days=90))
                                 for i, s in enumerate(starts)], SIGNAL_REQUESTS_SCHEMA)
    answers = signal_request_features(log, bars)
    asked = spark.createDataFrame([(i, t, r.start, r.end) for i, r in enumerate(request_ranges(log).orderBy("request_id").collect())
                                   for t in "AB"], "request_id long, ticker string, start date, end date")
    own = complete_signal_rows(rolling_signal_features(bars_in_ranges(asked, bars), ["request_id", "ticker"]))
    expected = own.select(answers.columns).collect()
    assert len({r.request_id for r in expected}) == len(starts)
    assert sorted(answers.collect()) == sorted(expected)
    plan = answers._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if " Window [" in line]
    assert windows and not any("request_id" in line for line in windows)
