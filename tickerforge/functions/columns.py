"""Scalar column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; every other value, null included, is unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def ratio_minus_one(num, den) -> Column:
    """``num / den - 1`` in double arithmetic; null when either is null or den is 0.

    The quotient is formed first and one subtracted after, so 110/100 - 1
    lands just above 0.1, which decides a label at the threshold.
    """
    num, den = _col(num), _col(den)
    return F.when(den != 0, num / den - F.lit(1.0))


def split_ticker_list(text) -> Column:
    """Comma-separated ticker text to an array of items.

    Items are trimmed of white space at both ends and empty items dropped;
    case and repeats are kept. A null text gives null.
    """
    items = F.split(_col(text), ",")
    trimmed = F.transform(items, lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.filter(trimmed, lambda s: s != "")


def date_text(c) -> Column:
    """Dates as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")
