import datetime as dt

import numpy as np
import pandas as pd

from tickerforge.operators.returns import rolling_signal_features, trailing_returns


def series(spark, values, col="close", sym="AB"):
    start = dt.date(2020, 1, 1)
    rows = [(sym, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"symbol string, date date, {col} double")


def test_trailing_return_fills_forward_and_guards_zero(spark):
    df = series(spark, [None, 10.0, None, 15.0, 0.0, 0.0, 5.0])
    out = trailing_returns(df, horizons={"r": 1}, label_from="r").orderBy("date").collect()
    assert [r.r for r in out] == [None, None, 0.0, 0.5, -1.0, None, None]
    assert out[0].label == "Hold"


def test_floating_point_boundaries_decide_labels(spark):
    # 110/100 - 1 lies just above 0.1, 120/100 - 1 just below 0.2, and so on.
    rows = []
    for price in [110.0, 120.0, 90.0, 80.0]:
        df = series(spark, [100.0, price])
        rows.append(trailing_returns(df, horizons={"r": 1}, label_from="r")
                    .orderBy("date").collect()[-1].label)
    assert rows == ["Buy", "Buy", "Hold", "Sell"]


def test_returns_count_rows_not_days(spark):
    start = dt.date(2020, 1, 1)
    days = [start, start + dt.timedelta(days=1), start + dt.timedelta(days=30)]
    df = spark.createDataFrame([("AB", d, p) for d, p in zip(days, [100.0, 50.0, 80.0])],
                               "symbol string, date date, close double")
    out = trailing_returns(df, horizons={"r": 2}, label_from=None).orderBy("date").collect()
    assert [r.r for r in out] == [None, None, 80.0 / 100.0 - 1]


def test_moving_average_needs_full_window(spark):
    df = series(spark, [1.0, 2.0, None, 4.0, 5.0, 6.0], col="adj_close")
    out = rolling_signal_features(df, ["symbol"], rows=2).orderBy("date").collect()
    assert [r.moving_avg for r in out] == [None, 1.5, None, None, 4.5, 5.5]


def test_volatility_matches_pandas(spark):
    rng = np.random.default_rng(3)
    values = [float(v) for v in 100 + np.cumsum(rng.normal(size=60))]
    values[10] = None
    df = series(spark, values, col="adj_close")
    out = rolling_signal_features(df, ["symbol"]).orderBy("date").toPandas()
    s = pd.Series(values, dtype=float)
    ret = s.ffill() / s.ffill().shift(1) - 1
    ret[s.ffill().shift(1).isna()] = np.nan
    vol = ret.rolling(20).std()
    ma = s.rolling(20).mean()
    np.testing.assert_allclose(out["volatility"].astype(float), vol, rtol=1e-9, equal_nan=True)
    np.testing.assert_allclose(out["moving_avg"].astype(float), ma, rtol=1e-9, equal_nan=True)
