"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from tickerforge.functions.columns import (
    date_text,
    nan_to_null,
    ratio_minus_one,
    split_ticker_list,
)
from tickerforge.functions.labels import LABELS, five_way_label

__all__ = [
    "LABELS",
    "date_text",
    "five_way_label",
    "nan_to_null",
    "ratio_minus_one",
    "split_ticker_list",
]
