import datetime as dt
import statistics

import numpy as np
import pytest

from tickerforge.operators.risk import least_risk_weights, minimum_risk_weights


def _lowest_by_small_steps(covariance, steps=60_000):
    """An independent optimum: move weight from the worst ticker to the best one."""
    w = np.full(len(covariance), 1 / len(covariance))
    for _ in range(steps):
        slope = covariance @ w
        low, high = slope.argmin(), np.where(w > 0, slope, -np.inf).argmax()
        bend = covariance[low, low] + covariance[high, high] - 2 * covariance[low, high]
        move = min(w[high], (slope[high] - slope[low]) / bend) if bend > 0 else w[high]
        if move <= 1e-15:
            break
        w[low] += move
        w[high] -= move
    return w @ covariance @ w


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_weights_reach_the_lowest_variance(size):
    rng = np.random.default_rng(size)
    for _ in range(8):
        returns = rng.normal(size=(3 * size + 5, size)) @ rng.normal(size=(size, size)) * 0.01 + rng.normal(size=(3 * size + 5, 1)) * 0.02
        covariance = np.atleast_2d(np.cov(returns, rowvar=False))
        w = least_risk_weights(covariance)
        assert w.min() >= 0 and w.sum() == pytest.approx(1)
        assert w @ covariance @ w <= _lowest_by_small_steps(covariance) * (1 + 1e-6)


def test_weights_of_equal_and_constant_tickers():
    same = np.full((3, 3), 4e-4)
    assert least_risk_weights(same).sum() == pytest.approx(1)
    safe = np.diag([4e-4, 0.0, 9e-4])
    assert least_risk_weights(safe) == pytest.approx([0, 1, 0], abs=1e-6)
    assert least_risk_weights(np.zeros((2, 2))).tolist() == [0.5, 0.5]


def test_requests_get_weights_over_their_common_days(spark):
    """A late start, a missing day, an unusable price, an unknown ticker and a repeated request."""
    day = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    a = [10, 11, 10, 12, 11, 13, 12, 14, 13, 15, 14, 16]
    b = [None, 20, 21, 20, 0, 22, 21, 23, 22, None, 24, None]
    bars = [("A", d, float(p)) for d, p in zip(day, a)] + [("B", d, None if p is None else float(p)) for d, p in zip(day, b)]
    curated = spark.createDataFrame(bars, "symbol string, date date, adj_close double")
    members = spark.createDataFrame([(r, t) for r in (1, 2, 3) for t in ("B", "A", "A", "none")] + [(4, "none")], "request_id long, ticker string")
    ranges = spark.createDataFrame([(1, day[0], day[-1] + dt.timedelta(days=1), True), (2, day[0], day[-1] + dt.timedelta(days=1), True),
                                    (3, day[0], day[3], True), (4, day[0], day[5], True)],
                                   "request_id long, start date, end date, valid boolean")
    got = {(r.request_id, r.ticker): r for r in minimum_risk_weights(members, ranges, curated).collect()}
    assert sorted(got) == [(r, t) for r in (1, 2) for t in "AB"], "request 3 has too few days"
    pairs = list(zip(a[1:11], [20, 21, 20, 20, 22, 21, 23, 22, 22, 24]))
    returns = [(x / u - 1, y / v - 1) for (u, v), (x, y) in zip(pairs, pairs[1:])]
    best = min(statistics.stdev(k / 1000 * x + (1 - k / 1000) * y for x, y in returns) for k in range(1001))
    row = got[1, "A"]
    assert row.n_returns == 9 and row.volatility <= best * 1.00001
    assert row.equal_volatility == pytest.approx(statistics.stdev((x + y) / 2 for x, y in returns))
    assert got[1, "A"].weight + got[1, "B"].weight == pytest.approx(1) and got[2, "A"][1:] == row[1:]
