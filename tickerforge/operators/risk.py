"""Long-only portfolio weights with the lowest volatility.

A basket's returns are at most its typed tickers times the trading days of
its range, so one task can hold them. Baskets are spread over the cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.operators.requests import bars_in_ranges, with_request
from tickerforge.session import ship_package

WEIGHTS_SCHEMA = ("basket_id bigint, ticker string, weight double, n_returns bigint, volatility double, "
                  "equal_volatility double")


def least_risk_weights(covariance: np.ndarray) -> np.ndarray:
    """Weights of at least 0 that sum to 1 and minimise the variance ``w' C w``.

    Up to a factor they solve ``min w' C w / 2 - sum(w)`` over ``w >= 0``. An
    active set of tickers grows by the one that lowers this most, and tickers
    whose weight would fall below zero leave it. It ends after finitely many
    steps at the exact optimum, as each step lowers the objective.
    """
    n = len(covariance)
    scale = np.trace(covariance) / n
    if not scale > 0:
        return np.full(n, 1 / n)
    # A trace of ridge keeps tickers apart that always move together.
    matrix = covariance / scale + 1e-10 * np.eye(n)
    weights, held = np.zeros(n), np.zeros(n, bool)
    for _ in range(20 * n + 20):
        gain = np.where(held, -np.inf, 1 - matrix @ weights)
        if gain.max() <= 1e-9:
            break
        held[gain.argmax()] = True
        while True:
            target = np.zeros(n)
            target[held] = np.linalg.solve(matrix[np.ix_(held, held)], np.ones(held.sum()))
            below = held & (target <= 0)
            if not below.any():
                weights = target
                break
            # Go towards the target until the first weight reaches zero.
            step = (weights[below] / (weights[below] - target[below])).min()
            weights = weights + step * (target - weights)
            held &= weights > 1e-12 * weights.max()
            weights[~held] = 0.0
    return weights / weights.sum()


def basket_weights(bars: pd.DataFrame) -> pd.DataFrame:
    """Weights of one basket from its positive prices (``basket_id, ticker, date, price``).

    Its days run from the latest first bar of a ticker to the earliest last
    one. A ticker without a bar on a day keeps its price of the day before.
    No rows unless there are more returns than tickers.
    """
    prices = bars.pivot(index="date", columns="ticker", values="price").sort_index()
    first, last = (bars.groupby("ticker")["date"].agg(end) for end in ("min", "max"))
    prices = prices.ffill().loc[first.max():last.min()]
    values = prices.to_numpy()
    returns = values[1:] / values[:-1] - 1
    n, size = len(returns), prices.shape[1]
    if n <= size:
        return pd.DataFrame([], columns=["basket_id", "ticker", "weight", "n_returns", "volatility", "equal_volatility"])
    weights = least_risk_weights(np.atleast_2d(np.cov(returns, rowvar=False)))
    return pd.DataFrame({
        "basket_id": bars["basket_id"].iloc[0], "ticker": prices.columns, "weight": weights, "n_returns": n,
        "volatility": np.std(returns @ weights, ddof=1), "equal_volatility": np.std(returns.mean(axis=1), ddof=1)})


def minimum_risk_weights(members: DataFrame, ranges: DataFrame, curated: DataFrame) -> DataFrame:
    """For each request, the weights of its tickers with the lowest volatility in its range.

    Requests for the same tickers and range, such as the default basket, are
    solved once. Tickers without a positive adjusted close in the range are
    left out. Returns ``request_id``, ``ticker``, ``weight``, ``n_returns``,
    ``volatility`` and ``equal_volatility``, that of equal weights.
    """
    ship_package(curated.sparkSession)
    asked = with_request(members.groupBy("request_id").agg(F.sort_array(F.collect_set("ticker")).alias("tickers")),
                         ranges.where("valid").select("request_id", "start", "end"))
    same = ["tickers", "start", "end"]
    baskets = asked.groupBy(*same).agg(F.min("request_id").alias("basket_id"), F.collect_list("request_id").alias("requests"))
    bars = bars_in_ranges(baskets.select("basket_id", F.explode("tickers").alias("ticker"), "start", "end"),
                          curated, ["adj_close"])
    solved = (bars.where("adj_close > 0").select("basket_id", "ticker", "date", F.col("adj_close").alias("price"))
              .groupBy("basket_id").applyInPandas(basket_weights, WEIGHTS_SCHEMA))
    return solved.join(baskets.select("basket_id", F.explode("requests").alias("request_id")).hint("merge"), "basket_id").select(
        "request_id", "ticker", "weight", "n_returns", "volatility", "equal_volatility")
