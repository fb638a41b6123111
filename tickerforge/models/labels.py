"""Label codes: the 0-based rank of each label in code-point order."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_label_codes(df: DataFrame, label: str = "label") -> list[str]:
    """Sorted distinct labels present. Labels come from a fixed five-way
    rule, so the collected list is bounded by that rule, not by the data."""
    return sorted(r[0] for r in df.select(label).distinct().collect() if r[0] is not None)


def encode(labels: list[str], label: str = "label") -> Column:
    """Integer code of ``label`` in the class list (null if absent)."""
    if not labels:
        return F.lit(None).cast("int")
    mapping = F.create_map(*chain.from_iterable((F.lit(c), F.lit(i)) for i, c in enumerate(labels)))
    return mapping[F.col(label) if isinstance(label, str) else label].cast("int")


def decode(labels: list[str], code) -> Column:
    """Label text of an integer code."""
    if not labels:
        return F.lit(None).cast("string")
    arr = F.array(*[F.lit(c) for c in labels])
    c = F.col(code) if isinstance(code, str) else code
    return F.get(arr, c.cast("int"))
