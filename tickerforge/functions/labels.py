"""The five-way buy/sell label of a trailing return."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label names in code-point order; their position is the label code when all occur.
LABELS = ["Buy", "Hold", "Sell", "StrongBuy", "StrongSell"]

# Thresholds on the return, tested in this order: above 0.2, above 0.1,
# below -0.2, below -0.1, else hold.
STRONG_BUY_ABOVE = 0.2
BUY_ABOVE = 0.1
STRONG_SELL_BELOW = -0.2
SELL_BELOW = -0.1


def five_way_label(ret) -> Column:
    """StrongBuy / Buy / StrongSell / Sell / Hold from a return column.

    A null return compares as unknown in every branch and so is Hold; NaN
    must already be null (see ``nan_to_null``).
    """
    r = F.col(ret) if isinstance(ret, str) else ret
    return (F.when(r > STRONG_BUY_ABOVE, "StrongBuy")
            .when(r > BUY_ABOVE, "Buy")
            .when(r < STRONG_SELL_BELOW, "StrongSell")
            .when(r < SELL_BELOW, "Sell")
            .otherwise("Hold"))
