"""Per-ticker time-series features over row-counted windows.

Every window is partitioned by ticker and ordered by date. A ticker's
history is bounded by the calendar (one row per trading day), so no window
partition grows with the number of tickers; the windows sharing one
partitioning reuse one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.functions.columns import ratio_minus_one
from tickerforge.functions.labels import five_way_label

# Trailing return horizons, in rows: about 3, 6 and 12 months of trading days.
RETURN_HORIZONS = {"ret_3m": 63, "ret_6m": 126, "ret_12m": 252}
# Rolling window of the signal features, in rows.
ROLLING_ROWS = 20


def trailing_returns(prices: DataFrame, key: str = "symbol", price: str = "close",
                     horizons: dict[str, int] | None = None,
                     label_from: str = "ret_3m") -> DataFrame:
    """Append trailing returns and the five-way label to every row.

    ``p`` is ``price`` with each null replaced by the latest earlier non-null
    value of the ticker; a return is ``p / p_lag - 1`` with ``p_lag`` the
    ``p`` of the row ``n`` rows earlier (rows, not days). It is null when
    there are fewer earlier rows, either value is null, or ``p_lag`` is 0.
    """
    horizons = horizons or RETURN_HORIZONS
    w = Window.partitionBy(key).orderBy("date")
    filled = prices.withColumn(
        "_p", F.last(price, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = filled.withColumns({name: ratio_minus_one(F.col("_p"), F.lag("_p", n).over(w))
                              for name, n in horizons.items()})
    if label_from:
        out = out.withColumn("label", five_way_label(label_from))
    return out.drop("_p")


def rolling_signal_features(prices: DataFrame, partition: list[str], price: str = "adj_close",
                            rows: int = ROLLING_ROWS) -> DataFrame:
    """Append ``ret_1d``, ``moving_avg`` and ``volatility`` to every row.

    Per ``partition`` in date order: ``ret_1d = a / a_prev - 1`` on the
    forward-filled price; ``moving_avg`` is the mean of the unfilled price over
    the row and its ``rows - 1`` predecessors and ``volatility`` the sample
    standard deviation of ``ret_1d`` over the same rows, each null unless all
    ``rows`` values exist and are non-null.
    """
    w = Window.partitionBy(*partition).orderBy("date")
    frame = w.rowsBetween(-(rows - 1), 0)
    filled = prices.withColumn(
        "_a", F.last(price, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    with_ret = filled.withColumn("ret_1d", ratio_minus_one(F.col("_a"), F.lag("_a", 1).over(w)))
    out = with_ret.withColumns({
        "moving_avg": F.when(F.count(price).over(frame) == rows, F.avg(price).over(frame)),
        "volatility": F.when(F.count("ret_1d").over(frame) == rows,
                             F.stddev_samp("ret_1d").over(frame)),
    })
    return out.drop("_a")


def with_history_start(prices: DataFrame, partition: list[str], price: str = "adj_close",
                       rows: int = ROLLING_ROWS) -> DataFrame:
    """Append ``needs_from``, the first date that a row's signal features need.

    The oldest return in the row's window compares with the latest price known
    ``rows`` rows earlier. A history that begins on that price's date or before it
    gives the same features as the whole history; a shorter one gives none.
    """
    w = Window.partitionBy(*partition).orderBy("date")
    known = F.last(F.when(F.col(price).isNotNull(), F.col("date")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    return prices.withColumn("_known", known).withColumn("needs_from", F.lag("_known", rows).over(w)).drop("_known")


SIGNAL_INPUT_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
SIGNAL_FEATURES = ["ret_1d", "moving_avg", "volatility"]


def complete_signal_rows(features: DataFrame) -> DataFrame:
    """Keep rows whose price columns and three signal features are all non-null."""
    cond = F.lit(True)
    for c in SIGNAL_INPUT_COLUMNS + SIGNAL_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)
