import datetime as dt

from tickerforge.plans.valuation import value_by_latest_filing


def test_filing_in_force_on_each_day(spark):
    d = dt.date
    curated = spark.createDataFrame(
        [("AB", d(2015, 12, 30), 10.0), ("AB", d(2016, 12, 29), 20.0), ("AB", d(2016, 12, 30), 30.0),
         ("ab", d(2016, 12, 30), 5.0), (None, d(2016, 12, 30), 5.0)], "symbol string, date date, close double")
    filings = spark.createDataFrame(
        [(1, "AB", d(2015, 12, 31), 2.0, 100.0, 0.0), (2, "AB", d(2016, 12, 30), 9.0, 9.0, 9.0),
         (3, "AB", d(2016, 12, 30), None, 10.0, -50.0), (4, None, d(2015, 1, 1), 1.0, 1.0, 1.0)],
        "row_id long, ticker string, period_ending date, eps double, shares_outstanding double, total_equity double")
    out = sorted(map(tuple, value_by_latest_filing(curated, filings).collect()))
    assert out == [("AB", d(2016, 12, 29), 1, 20.0, 10.0, 2000.0, None),
                   ("AB", d(2016, 12, 30), 3, 30.0, None, 300.0, -6.0)]
