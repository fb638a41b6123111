"""Random forest on binned features.

Features are cut into at most ``max_bins`` quantile bins. Rows in the same bins
are the same to every tree, so Spark first counts the rows of each class in each
cell (a combination of bins). With three features and 32 bins there are at most
32,768 cells, however many rows there are. A bootstrap sample draws each row
about once; for a cell of n rows that is a Poisson number with mean n.

The trees do not depend on each other. Each is grown to its full depth in a task
of its own, level by level, from the counts of the cells.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.models.scoring import with_probabilities
from tickerforge.session import materialize, run_path, ship_package

TREE_SCHEMA = "tree int, feature binary, split_bin binary, child binary, shares binary"
# Up to this many cells, the forest's answers are tabulated before scoring.
TABLE_CELLS = 1 << 20


@dataclass
class Tree:
    """Node i has children ``child[i]`` (bins up to ``split_bin[i]``) and
    ``child[i] + 1``; ``feature[i] < 0`` marks a leaf with the class ``shares[child[i]]``."""
    feature: np.ndarray
    split_bin: np.ndarray
    child: np.ndarray
    shares: np.ndarray

    def leaf_shares(self, bins: np.ndarray) -> np.ndarray:
        node = np.zeros(len(bins), np.int64)
        moving = np.arange(len(bins))
        while len(moving):
            moving = moving[self.feature[node[moving]] >= 0]
            at = node[moving]
            node[moving] = self.child[at] + (bins[moving, self.feature[at]] > self.split_bin[at])
        return self.shares[self.child[node]]


@dataclass
class ForestModel:
    features: list[str]
    n_classes: int
    cuts: list[list[float]]
    trees: list[Tree]

    def cell_probabilities(self, bins: np.ndarray) -> np.ndarray:
        """Mean class shares of the trees' leaves for rows of bin numbers."""
        total = np.zeros((len(bins), self.n_classes))
        for tree in self.trees:
            total += tree.leaf_shares(bins)
        return total / total.sum(axis=1, keepdims=True)

    def transform(self, df: DataFrame, out: str = "probability") -> DataFrame:
        """Append the class probabilities (array in class-code order)."""
        cuts = [np.array(c) for c in self.cuts]
        sizes = [len(c) + 1 for c in cuts]
        if np.prod([float(s) for s in sizes]) <= TABLE_CELLS:
            table = self.cell_probabilities(np.indices(sizes).reshape(len(sizes), -1).T)

            def score_bins(bins):
                return table[np.ravel_multi_index(tuple(bins.T), sizes)]
        else:
            score_bins = self.cell_probabilities

        def score(x: np.ndarray) -> np.ndarray:
            return score_bins(np.column_stack([np.searchsorted(c, v, side="right") for c, v in zip(cuts, x.T)]))

        return with_probabilities(df, self.features, out, score)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.features, self.n_classes, self.cuts)],
                              "features array<string>, n_classes int, cuts array<array<double>>").coalesce(
            1).write.mode("overwrite").parquet(f"{path}/meta")
        rows = [(i, *(bytearray(part.tobytes()) for part in (t.feature, t.split_bin, t.child, t.shares)))
                for i, t in enumerate(self.trees)]
        spark.createDataFrame(rows, TREE_SCHEMA).write.mode("overwrite").parquet(f"{path}/trees")

    @staticmethod
    def load(spark: SparkSession, path: str) -> ForestModel:
        meta = spark.read.parquet(f"{path}/meta").first()
        return ForestModel(list(meta["features"]), meta["n_classes"], [list(c) for c in meta["cuts"]],
                           _read_trees(spark.read.parquet(f"{path}/trees"), meta["n_classes"]))


def _read_trees(stored: DataFrame, n_classes: int) -> list[Tree]:
    rows = sorted(stored.collect(), key=lambda row: row["tree"])
    return [Tree(np.frombuffer(r["feature"], np.int16), np.frombuffer(r["split_bin"], np.int16),
                 np.frombuffer(r["child"], np.int32),
                 np.frombuffer(r["shares"], np.float32).reshape(-1, n_classes)) for r in rows]


def _best_splits(bins: np.ndarray, y: np.ndarray, weight: np.ndarray, node: np.ndarray, n_nodes: int,
                 n_bins: int, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Per node and feature, the lowest Gini impurity a split reaches (as the
    highest sum of squares; -inf without a split) and its bin.

    Most nodes of a deep tree hold a few cells, so only bins that occur in a node are looked at.
    """
    score = np.full((n_nodes, bins.shape[1]), -np.inf)
    split = np.zeros((n_nodes, bins.shape[1]), np.int64)
    by_class = np.zeros((len(y), n_classes))
    by_class[np.arange(len(y)), y] = weight
    for f in range(bins.shape[1]):
        place = node * n_bins + bins[:, f]
        order = np.argsort(place, kind="stable")
        place = place[order]
        ends = np.flatnonzero(np.append(place[1:] != place[:-1], True))
        of, at = np.divmod(place[ends], n_bins)
        first = np.searchsorted(of, np.arange(n_nodes))
        up_to = by_class[order].cumsum(axis=0)[ends]
        through = up_to[np.append(first[1:], len(of)) - 1]
        before = np.vstack([np.zeros(n_classes), through[:-1]])
        low, high = up_to - before[of], through[of] - up_to
        n_low, n_high = low.sum(axis=1), high.sum(axis=1)
        value = np.where(n_high > 0, (low ** 2).sum(axis=1) / n_low
                         + (high ** 2).sum(axis=1) / np.maximum(n_high, 1), -np.inf)
        score[:, f] = np.maximum.reduceat(value, first)
        best = np.flatnonzero(value == score[of, f])[::-1]
        split[of[best], f] = at[best]  # of equal values, that of the lowest bin is written last
    return score, split


def grow_tree(bins: np.ndarray, y: np.ndarray, weight: np.ndarray, n_bins: int, n_classes: int,
              per_split: int, rng: np.random.Generator) -> Tree:
    """Grow one tree until every leaf is pure or cannot be split.

    Each split takes the best of the first ``per_split`` features, in random
    order, that vary in its node.
    """
    parts = []
    node, n_nodes, made, leaves = np.zeros(len(y), np.int64), 1, 1, 0
    while n_nodes:
        totals = np.bincount(node * n_classes + y, weights=weight, minlength=n_nodes * n_classes).reshape(
            n_nodes, n_classes)
        shares = (totals / totals.sum(axis=1, keepdims=True)).astype(np.float32)
        order = np.argsort(node, kind="stable")
        bins, y, weight, node = bins[order], y[order], weight[order], node[order]
        score, at = _best_splits(bins, y, weight, node, n_nodes, n_bins, n_classes)
        chance = np.where(np.isfinite(score), rng.random(score.shape), 2.0)
        tried = chance.argsort(axis=1).argsort(axis=1) < per_split
        best = np.where(tried, score, -np.inf).argmax(axis=1)
        each = np.arange(n_nodes)
        grows = np.isfinite(score[each, best]) & ((totals > 0).sum(axis=1) > 1)
        feature = np.where(grows, best, -1).astype(np.int16)
        split = np.where(grows, at[each, best], 0).astype(np.int16)
        grown = feature >= 0
        rank = np.cumsum(grown) - 1
        child = np.where(grown, made + 2 * rank, leaves + np.cumsum(~grown) - 1)
        parts.append((feature, split, child.astype(np.int32), shares[~grown]))
        kept = grown[node]
        bins, y, weight, node = bins[kept], y[kept], weight[kept], node[kept]
        node = 2 * rank[node] + (bins[np.arange(len(node)), feature[node]] > split[node])
        n_nodes = 2 * int(grown.sum())
        made, leaves = made + n_nodes, leaves + len(parts[-1][3])
    return Tree(*(np.concatenate(part) for part in zip(*parts)))


def fit_random_forest(df: DataFrame, features: list[str], label: str, n_classes: int, trees: int = 50,
                      seed: int = 42, max_bins: int = 32) -> ForestModel:
    """Gini forest of unlimited depth on bootstrap samples, ``floor(sqrt(d))``
    features per split, with integer class codes in ``label``."""
    spark = df.sparkSession
    ship_package(spark)
    quantiles = df.approxQuantile(features, [i / max_bins for i in range(1, max_bins)], 1 / (8 * max_bins))
    cuts = [sorted(set(map(float, q))) for q in quantiles]
    names = [f"_bin{i}" for i in range(len(features))]
    binned = Bucketizer(splitsArray=[[-float("inf"), *c, float("inf")] for c in cuts], inputCols=features,
                        outputCols=names, handleInvalid="error").transform(df.select(*features, label))
    cells = materialize(binned.groupBy(*[F.col(n).cast("short").alias(n) for n in names],
                                       F.col(label).cast("int").alias("_y")).agg(F.count("*").alias("_n")),
                        run_path(spark, "forest-cells"))
    per_split = max(1, int(np.sqrt(len(features))))

    def grow(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values([*names, "_y"])
        rng = np.random.default_rng([seed, int(key[0])])
        weight = rng.poisson(table["_n"].to_numpy()).astype(float)
        if not weight.any():
            weight[:] = table["_n"]
        drawn = weight > 0
        tree = grow_tree(table[names].to_numpy(np.int64)[drawn], table["_y"].to_numpy(np.int64)[drawn],
                         weight[drawn], max_bins, n_classes, per_split, rng)
        return pd.DataFrame({"tree": [int(key[0])], **{
            c: [getattr(tree, c).tobytes()] for c in ("feature", "split_bin", "child", "shares")}})

    numbered = cells.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    grown = numbered.groupBy("tree").applyInPandas(grow, TREE_SCHEMA)
    return ForestModel(list(features), n_classes, cuts, _read_trees(grown, n_classes))
