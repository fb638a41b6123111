"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.session import materialize, run_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type. Returns
    ``node`` and ``component``. Edges with a null end, loops and repeated
    edges add nothing; a graph without edges gives an empty table.

    Each round hangs the larger neighbours of every node under its smallest
    neighbour, then the smaller ones, until every component is a star. The
    smallest neighbour is a hash aggregate, so a node with very many edges is
    combined before the shuffle. Each round is written to the shared folder.
    """
    spark = edges.sparkSession
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs, state = _store(spark, pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = _hang(large.where("u <> v"))
        # "large" keeps u > v, so every neighbour here is smaller than u.
        moved = small.select(F.col("v").alias("u"), F.col("low").alias("v"))
        top = small.select("u", F.col("low").alias("v"))
        pairs, after = _store(spark, moved.unionByName(top).where("u <> v"))
        if after == state:
            break
        state = after
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _hang(pairs: DataFrame) -> DataFrame:
    """Add to every pair the smallest of u and its neighbours."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(lowest, "u").select("u", "v", F.least("u", "low").alias("low"))


def _store(spark, pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """Write distinct pairs; return them with their count and a checksum."""
    stored = materialize(pairs.distinct(), run_path(spark, "components"))
    row = stored.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return stored, (row[0], row[1])
