import datetime as dt

from tickerforge.operators.curation import first_row_per_key, latest_bars, unique_lookup
from tickerforge.sources.schemas import PRICES_SCHEMA

D1, D2 = dt.date(2020, 1, 2), dt.date(2020, 1, 3)
T1, T2 = dt.datetime(2020, 1, 3, 6), dt.datetime(2020, 2, 1, 6)


def bar(sym, day, close, batch, at):
    return (sym, day, 1.0, 2.0, 0.5, close, close, 100.0, batch, at)


def test_latest_delivery_wins_and_copies_collapse(spark):
    rows = [bar("AB", D1, 10.0, 1, T1), bar("AB", D1, 10.0, 1, T1),  # exact copy
            bar("AB", D1, 11.0, 7, T2),                                # later correction
            bar("ab", D1, 99.0, 1, T1),                                # case matters
            bar("AB", D2, float("nan"), 2, T1),                       # NaN becomes null
            bar("^IX", D2, 0.0, 2, T1), bar("^IX", D2, 0.0, 3, T1)]    # same time: larger batch
    out = {(r.symbol, r.date): r for r in latest_bars(
        spark.createDataFrame(rows, PRICES_SCHEMA)).collect()}
    assert len(out) == 4
    assert out[("AB", D1)].close == 11.0 and out[("AB", D1)].batch_id == 7
    assert out[("ab", D1)].close == 99.0
    assert out[("AB", D2)].close is None
    assert out[("^IX", D2)].batch_id == 3 and out[("^IX", D2)].close == 0.0


def test_first_row_keeps_nulls_and_groups_null_keys(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 2.0), (3, "a", 3.0), (4, None, 4.0)],
                               "row_id long, ticker string, pe double")
    out = sorted(first_row_per_key(df, "ticker", "row_id").collect(), key=lambda r: r.row_id)
    assert [(r.ticker, r.pe) for r in out] == [("a", None), (None, 2.0)]


def test_unique_lookup_quarantines_repeated_keys(spark):
    df = spark.createDataFrame([("A", "Energy "), ("B", "Tech"), ("B", "Health"), ("C", None)],
                               "ticker string, sector string")
    lookup, quarantine = unique_lookup(df, "ticker", "sector")
    assert sorted(map(tuple, lookup.collect()), key=str) == [("A", "Energy "), ("C", None)]
    assert [tuple(r) for r in quarantine.collect()] == [("B", 2)]
