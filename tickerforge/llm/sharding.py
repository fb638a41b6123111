"""Rendezvous hashing of records over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerforge.llm.numbering import number_within
from tickerforge.session import materialize, run_path

# Bytes a record takes besides its text.
RECORD_OVERHEAD = 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) that wins ``key``.

    Every shard draws an exponential arrival time from a hash of the key and
    its own number, at a rate equal to its weight; the first to arrive wins.
    A shard therefore gets a share in proportion to its weight, and adding one
    moves only those keys that the new shard wins.
    """
    def arrival(shard: int, weight: float) -> Column:
        # Uniform in (0, 1): the upper 52 bits of the hash, moved off zero.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + 0.5) / F.lit(float(1 << 52))
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("at"), F.lit(shard).alias("shard"))

    entries = [arrival(k, w) for k, w in enumerate(weights) if w > 0]
    if not entries:
        raise ValueError("at least one shard needs a positive weight")
    return F.array_min(F.array(*entries))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0) -> DataFrame:
    """Place every document by its ``doc_id`` over ``len(weights)`` shards.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 16), ``text_crc32``, ``shard``, ``slot`` (gapless from 0 inside
    the shard) and ``grown_shard``, the shard if one more of ``added_weight``
    existed. A null text counts as empty. Rows with equal or null ``doc_id``
    share a shard and get different slots.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, added_weight]).alias("grown_shard"))
    stored = materialize(placed, run_path(docs.sparkSession, "shard-places"))
    return number_within(stored, "shard", "doc_id", "slot")


def write_shards(docs: DataFrame, weights: Sequence[float], path: str, writers_per_shard: int = 8) -> None:
    """Write the documents as Parquet, one folder ``shard=N`` per shard."""
    writer = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(writers_per_shard))
    (docs.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights))
     .repartition("shard", writer).write.partitionBy("shard").parquet(path))
