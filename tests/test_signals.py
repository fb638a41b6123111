import datetime as dt

from tickerforge.plans.signals import changes_of, mix_by_sector


def test_changes_are_per_ticker_and_skip_repeats(spark):
    d = [dt.date(2021, 3, i) for i in range(1, 6)]
    rows = [("AB", d[0], "Hold"), ("AB", d[1], "Hold"), ("AB", d[2], "Buy"), ("AB", d[3], "Buy"),
            ("AB", d[4], "Sell"), ("CD", d[0], "Sell"), ("CD", d[3], "Hold")]
    scored = spark.createDataFrame(rows, "ticker string, date date, signal string")
    out = sorted((r.ticker, r.date, r.previous_signal, r.signal)
                 for r in changes_of(scored).collect())
    assert out == [("AB", d[2], "Hold", "Buy"), ("AB", d[4], "Buy", "Sell"),
                   ("CD", d[3], "Sell", "Hold")]


def test_sector_mix_lists_unused_labels_and_skips_tickers_without_sector(spark):
    day = dt.date(2021, 3, 1)
    scored = spark.createDataFrame(
        [("AB", day, "Buy"), ("CD", day, "Buy"), ("EF", day, "Hold"), ("GH", day, "Sell"), ("IJ", day, "Sell")],
        "ticker string, date date, signal string")
    lookup = spark.createDataFrame(
        [("AB", "Energy"), ("CD", "Energy"), ("EF", "Energy"), ("GH", None)], "ticker string, sector string")
    out = sorted(map(tuple, mix_by_sector(scored, lookup, ["Buy", "Hold", "Sell"]).collect()))
    assert out == [("Energy", day, "Buy", 3, 2, 2 / 3), ("Energy", day, "Hold", 3, 1, 1 / 3),
                   ("Energy", day, "Sell", 3, 0, 0.0)]
