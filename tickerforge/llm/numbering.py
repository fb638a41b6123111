"""Gapless row numbers inside groups of any size, and samples by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one sorted bucket should hold on average.
BUCKET_ROWS = 100_000


def in_share(key: str, share: float) -> Column:
    """Whether a key belongs to a fixed share (0 to 1) of all keys.

    Compares the whole hash, so a share of a billionth still finds rows.
    """
    return F.xxhash64(key, F.lit(13)) / F.lit(2.0 ** 64) + 0.5 < share


def number_within(rows: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Add column ``name``: 0, 1, 2, ... without gaps inside each ``group``.

    A group may hold most of the table, so it is dealt by a hash of ``key``
    into buckets that are sorted apart; a bucket starts where the counts of
    those before it end. ``rows`` should be a stored table, as it is read
    twice. Rows that are equal in every column may swap numbers.
    """
    buckets = 1 + rows.count() // BUCKET_ROWS
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(key, F.lit(7)), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    inside = Window.partitionBy(group, "_bucket").orderBy(key, *[c for c in rows.columns if c not in (group, key)])
    numbered = dealt.withColumn("_place", F.row_number().over(inside) - 1)
    return numbered.join(starts, [group, "_bucket"]).select(
        *rows.columns, (F.col("_start") + F.col("_place")).cast("long").alias(name))
