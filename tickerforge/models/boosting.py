"""Multiclass gradient-boosted trees on the softmax loss, grown level by level
with distributed gradient histograms.

MLlib's GBT handles two classes only, so this is a Spark job of its own:

* features are cut into at most ``max_bins`` quantile bins once (one
  ``approxQuantile`` pass and a JVM-side ``Bucketizer``);
* every boosting round grows one tree per class. Each depth level is one
  pass: every task routes its rows through the round's trees so far and adds
  their gradients and hessians into (class, node, feature, bin) histograms
  with NumPy; Spark sums the per-task histograms in a small ``groupBy``, and
  only those sums (a size fixed by classes, depth, features and bins) reach
  the driver, which picks the splits. Of two siblings only the lighter one is
  counted; the other is what remains of their parent;
* a tree that draws at most two features needs one pass for all its levels: the
  histogram over pairs of their bins has at most ``max_bins`` squared places and
  holds those of every node. Such a tree is a table by bins, which gives its
  rows' margins without a walk, so that nothing is stored between rounds;
* for larger trees, the rows' margins live in a cached table rebuilt once per round and
  checkpointed every few rounds, so a lost executor recomputes at most a few
  rounds.

Leaves take the Newton step ``-G / (H + lambda)`` times the learning rate,
the hessian of the softmax loss is ``2 p (1 - p)``, and a split needs gain
above zero with hessian mass of at least ``min_child_weight`` on both sides.
Rows and features are subsampled per tree from hashes of the seed and the
row key, so the fit does not depend on partitioning.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.models.scoring import with_probabilities
from tickerforge.session import ship_package, shared_dir

HIST_SCHEMA = "k int, node long, f int, g binary, h binary"
# Rows in one packed record.
PACKED_ROWS = 100_000
_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


@dataclass
class BoostingParams:
    rounds: int = 50
    max_depth: int = 6
    learning_rate: float = 0.001
    subsample: float = 0.8
    colsample: float = 0.8
    min_child_weight: float = 1.0
    reg_lambda: float = 1.0
    max_bins: int = 256
    seed: int = 42
    checkpoint_every: int = 10
    rows_per_partition: int = 50_000


@dataclass
class Tree:
    """Heap-indexed tree: node i has children 2i+1 (x < threshold) and 2i+2.
    ``feature[i] < 0`` marks a leaf."""
    feature: np.ndarray
    split_bin: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray = field(default=None)

    @staticmethod
    def empty(max_depth: int) -> Tree:
        size = 2 ** (max_depth + 1) - 1
        return Tree(np.full(size, -1, dtype=np.int64), np.zeros(size, dtype=np.int64),
                    np.zeros(size), np.zeros(size))

    def route_bins(self, bins: np.ndarray, depth: int) -> np.ndarray:
        node = np.zeros(bins.shape[0], dtype=np.int64)
        rows = np.arange(bins.shape[0])
        for _ in range(depth):
            f = self.feature[node]
            active = f >= 0
            if not active.any():
                break
            b = bins[rows, np.where(active, f, 0)]
            node = np.where(active, 2 * node + 1 + (b > self.split_bin[node]), node)
        return node

    def route_values(self, x: np.ndarray, depth: int) -> np.ndarray:
        node = np.zeros(x.shape[0], dtype=np.int64)
        rows = np.arange(x.shape[0])
        for _ in range(depth):
            f = self.feature[node]
            active = f >= 0
            if not active.any():
                break
            v = x[rows, np.where(active, f, 0)]
            node = np.where(active, 2 * node + 1 + (v >= self.threshold[node]), node)
        return node

    def to_json(self) -> dict:
        return {"feature": self.feature.tolist(), "split_bin": self.split_bin.tolist(),
                "threshold": self.threshold.tolist(), "leaf": self.leaf.tolist()}

    @staticmethod
    def from_json(d: dict) -> Tree:
        return Tree(np.array(d["feature"], dtype=np.int64), np.array(d["split_bin"], dtype=np.int64),
                    np.array(d["threshold"], dtype=float), np.array(d["leaf"], dtype=float))


@dataclass
class BoostedTreesModel:
    features: list[str]
    n_classes: int
    trees: list[list[Tree]]  # [round][class]
    max_depth: int

    def margins(self, x: np.ndarray) -> np.ndarray:
        return self.scorer()(x)

    def scorer(self):
        """A function from feature values to margins. Trees of at most two
        features are summed into one table per pair of features."""
        flat = [(k, tree) for round_trees in self.trees for k, tree in enumerate(round_trees)]
        cuts = [np.unique(np.concatenate([t.threshold[t.feature == f] for _, t in flat] or [[]]))
                for f in range(len(self.features))]
        tables: dict[tuple[int, int], np.ndarray] = {}
        larger = []
        for k, tree in flat:
            used = np.unique(tree.feature[tree.feature >= 0]).tolist()
            if len(used) > 2:
                larger.append((k, tree))
            else:
                add_to_tables(tables, tree, k, tuple((used * 2 or [0, 0])[:2]), cuts, self.n_classes)
        n_classes, depth = self.n_classes, self.max_depth

        def margins(x: np.ndarray) -> np.ndarray:
            # A missing value is below every threshold.
            bins = np.column_stack([np.where(np.isnan(x[:, f]), 0, np.searchsorted(c, x[:, f], side="right"))
                                    for f, c in enumerate(cuts)])
            out = table_margins(tables, bins, n_classes)
            for k, tree in larger:
                out[:, k] += tree.leaf[tree.route_values(x, depth)]
            return out

        return margins

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _softmax(self.margins(x))

    def transform(self, df: DataFrame, out: str = "probability") -> DataFrame:
        """Append the class probabilities (array in class-code order).

        Scoring is vectorised NumPy inside each task; the tables of the trees
        are made once and shipped with the function.
        """
        margins = self.scorer()
        return with_probabilities(df, self.features, out, lambda x: _softmax(margins(x)))

    def save(self, spark: SparkSession, path: str) -> None:
        doc = {"features": self.features, "n_classes": self.n_classes,
               "max_depth": self.max_depth,
               "trees": [[t.to_json() for t in r] for r in self.trees]}
        spark.createDataFrame([(json.dumps(doc),)], "model string").coalesce(1).write.mode(
            "overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> BoostedTreesModel:
        doc = json.loads(spark.read.text(path).first()[0])
        return BoostedTreesModel(doc["features"], doc["n_classes"],
                                 [[Tree.from_json(t) for t in r] for r in doc["trees"]],
                                 doc["max_depth"])


def _halves(tree: Tree, node: int, box: tuple, pair: tuple[int, int], cuts) -> list[tuple[int, tuple]]:
    """The two children of a split node with the range of bins each covers per feature of ``pair``."""
    axis = pair.index(tree.feature[node])
    border = int(np.searchsorted(cuts[pair[axis]], tree.threshold[node])) + 1
    ranges = (box[axis][0], border), (border, box[axis][1])
    return [(2 * node + 1 + i, tuple(part if j == axis else box[j] for j in range(2))) for i, part in enumerate(ranges)]


def _whole(pair: tuple[int, int], cuts) -> tuple:
    return tuple((0, len(cuts[f]) + 1) for f in pair)


def add_to_tables(tables: dict, tree: Tree, k: int, pair: tuple[int, int], cuts, n_classes: int) -> None:
    """Add the leaves of class ``k``'s tree to the table of its pair of features.

    A table has a value for each bin of the one feature, bin of the other and class.
    """
    whole = _whole(pair, cuts)
    table = tables.setdefault(pair, np.zeros((whole[0][1], whole[1][1], n_classes)))
    stack = [(0, whole)]
    while stack:
        node, box = stack.pop()
        if tree.feature[node] < 0:
            table[slice(*box[0]), slice(*box[1]), k] += tree.leaf[node]
        else:
            stack += _halves(tree, node, box, pair, cuts)


def table_margins(tables: dict, bins: np.ndarray, n_classes: int) -> np.ndarray:
    """Margins of rows of bin numbers by the tables of all pairs."""
    out = np.zeros((len(bins), n_classes))
    for (a, b), table in tables.items():
        out += table[bins[:, a], bins[:, b]]
    return out


def _softmax(m: np.ndarray) -> np.ndarray:
    m = m - m.max(axis=1, keepdims=True)
    e = np.exp(m)
    return e / e.sum(axis=1, keepdims=True)


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        z = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK
        return z ^ (z >> np.uint64(31))


def _in_sample(keys: np.ndarray, seed: int, rnd: int, k: int, rate: float) -> np.ndarray:
    salt = _mix64(np.array([seed * 1000003 + rnd * 1009 + k], dtype=np.uint64))[0]
    u = (_mix64(keys.astype(np.uint64) ^ salt) >> np.uint64(11)).astype(np.float64) / 2.0 ** 53
    return u < rate


def _cut_points(df: DataFrame, features: list[str], max_bins: int) -> list[list[float]]:
    probs = [i / max_bins for i in range(1, max_bins)]
    qs = df.approxQuantile(features, probs, 1.0 / (4 * max_bins))
    return [sorted(set(float(v) for v in q)) for q in qs]


def _unpack(pdf: pd.DataFrame, nf: int, K: int):
    bins = np.column_stack([pdf[f"b{i}"].to_numpy(dtype=np.int64) for i in range(nf)])
    margins = np.column_stack([pdf[f"m{k}"].to_numpy(dtype=float) for k in range(K)])
    return pdf["key"].to_numpy(dtype=np.int64), pdf["y"].to_numpy(dtype=np.int64), bins, margins


def fit_boosted_trees(df: DataFrame, features: list[str], label: str, n_classes: int,
                      params: BoostingParams | None = None,
                      key_cols: list[str] | None = None) -> BoostedTreesModel:
    """Fit softmax boosting on ``features`` with integer class codes in ``label``."""
    p = params or BoostingParams()
    spark = df.sparkSession
    shared_dir(spark)
    ship_package(spark)
    K, nf, D = n_classes, len(features), p.max_depth
    cuts = _cut_points(df, features, p.max_bins)
    nbins = [len(c) + 1 for c in cuts]
    bucketizer = Bucketizer(
        splitsArray=[[-float("inf"), *c, float("inf")] for c in cuts],
        inputCols=features, outputCols=[f"b{i}" for i in range(nf)], handleInvalid="keep")
    key_cols = key_cols or [*features, label]
    cols = list(dict.fromkeys([*features, label, *key_cols]))
    binned = bucketizer.transform(df.select(*cols))
    cur = binned.select(F.xxhash64(*[F.col(c) for c in key_cols]).alias("key"),
                        F.col(label).cast("long").alias("y"),
                        *[F.col(f"b{i}").cast("long").alias(f"b{i}") for i in range(nf)],
                        *[F.lit(0.0).alias(f"m{k}") for k in range(K)])
    n_cols = max(1, int(np.floor(p.colsample * nf)))
    if n_cols <= 2:
        return BoostedTreesModel(list(features), K, _fit_by_pairs(cur, nf, K, n_cols, cuts, p), D)
    # Partitions sized to the rows: each level is one short pass, so tiny
    # partitions would cost more in task start-up than in work.
    n_rows = cur.count()
    n_parts = max(1, min(-(-n_rows // p.rows_per_partition),
                         4 * spark.sparkContext.defaultParallelism))
    cur = cur.repartition(n_parts).cache()
    row_schema = cur.schema
    rng = np.random.default_rng(p.seed)
    trees: list[list[Tree]] = []
    previous = None
    for rnd in range(p.rounds):
        col_sets = [sorted(rng.choice(nf, n_cols, replace=False).tolist()) for _ in range(K)]
        round_trees = [Tree.empty(D) for _ in range(K)]
        counted = np.zeros((K, 2 ** (D + 1) - 1), dtype=bool)
        counted[:, 0] = True
        parents: dict = {}
        for depth in range(D):
            first = 2 ** depth - 1
            n_nodes = 2 ** depth

            def histograms(batches, round_trees=round_trees, depth=depth, first=first,
                           n_nodes=n_nodes, col_sets=col_sets, rnd=rnd, counted=counted):
                acc: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
                for pdf in batches:
                    keys, y, bins, margins = _unpack(pdf, nf, K)
                    prob = _softmax(margins)
                    for k in range(K):
                        node = round_trees[k].route_bins(bins, depth)
                        use = (_in_sample(keys, p.seed, rnd, k, p.subsample) & (node >= first)
                               & counted[k, node])
                        if not use.any():
                            continue
                        pk = prob[use, k]
                        g = pk - (y[use] == k)
                        h = np.maximum(2.0 * pk * (1.0 - pk), 1e-16)
                        local = node[use] - first
                        for f in col_sets[k]:
                            idx = local * nbins[f] + bins[use, f]
                            size = n_nodes * nbins[f]
                            gs = np.bincount(idx, weights=g, minlength=size)
                            hs = np.bincount(idx, weights=h, minlength=size)
                            if (k, f) in acc:
                                acc[(k, f)][0][:] += gs
                                acc[(k, f)][1][:] += hs
                            else:
                                acc[(k, f)] = (gs, hs)
                out = {"k": [], "node": [], "f": [], "g": [], "h": []}
                for (k, f), (gs, hs) in acc.items():
                    gs = gs.reshape(n_nodes, nbins[f])
                    hs = hs.reshape(n_nodes, nbins[f])
                    for j in np.nonzero(hs.sum(axis=1) > 0)[0]:
                        out["k"].append(k)
                        out["node"].append(int(j) + first)
                        out["f"].append(f)
                        out["g"].append(gs[j].tobytes())
                        out["h"].append(hs[j].tobytes())
                if out["k"]:
                    yield pd.DataFrame(out)

            partial = cur.mapInPandas(histograms, HIST_SCHEMA)
            if n_parts > 16:
                partial = partial.groupBy("k", "node", "f").applyInPandas(_sum_arrays, HIST_SCHEMA)
            rows = partial.collect()
            if previous is not None:
                previous.unpersist()
                previous = None
            parents = _level_sums(rows, parents)
            if not _grow(parents, round_trees, counted, p, cuts):
                break
        trees.append(round_trees)

        def advance(batches, round_trees=round_trees):
            for pdf in batches:
                _, _, bins, margins = _unpack(pdf, nf, K)
                for k in range(K):
                    tree = round_trees[k]
                    pdf[f"m{k}"] = margins[:, k] + tree.leaf[tree.route_bins(bins, D)]
                yield pdf

        nxt = cur.mapInPandas(advance, row_schema)
        if (rnd + 1) % p.checkpoint_every == 0 and rnd + 1 < p.rounds:
            nxt = nxt.checkpoint(eager=True)
            cur.unpersist()
        else:
            nxt = nxt.cache()
            previous = cur
        cur = nxt
    if previous is not None:
        previous.unpersist()
    cur.unpersist()
    return BoostedTreesModel(list(features), K, trees, D)


def _pack(nf: int, K: int):
    """Rows as a few byte strings, which later passes read without conversion."""
    def run(batches):
        waiting, size = [], 0
        for pdf in batches:
            waiting.append(pdf)
            size += len(pdf)
            if size >= PACKED_ROWS:
                yield packed(waiting)
                waiting, size = [], 0
        if size:
            yield packed(waiting)

    def packed(parts):
        keys, y, bins, _ = _unpack(pd.concat(parts), nf, K)
        return pd.DataFrame({"keys": [keys.tobytes()], "y": [y.astype(np.int16).tobytes()],
                             "bins": [bins.astype(np.int16).tobytes()]})
    return run


# Margin tables of the latest fits by their id, kept by each Python worker between rounds.
_TABLES: dict[str, tuple[int, dict]] = {}
# Fits that a worker keeps tables of.
FITS_KEPT = 6


def _tables_so_far(fit: str, grown: list, cuts, n_classes: int) -> dict:
    """Tables of all rounds of ``grown``; only those new to this worker are added.
    Each round is a list of every class's tree and its pair of features."""
    done, tables = _TABLES.pop(fit, (0, {}))
    for each in grown[done:]:
        for k, (tree, pair) in enumerate(each):
            add_to_tables(tables, tree, k, pair, cuts, n_classes)
    _TABLES[fit] = len(grown), tables
    while len(_TABLES) > FITS_KEPT:
        _TABLES.pop(next(iter(_TABLES)))
    return tables


def _grow_from_plane(plane: np.ndarray, pair: tuple[int, int], cuts, p: BoostingParams) -> Tree:
    """The tree of one class by the sums (gradients, hessians) over its features' pairs of bins."""
    tree = Tree.empty(p.max_depth)
    counted = np.zeros((1, len(tree.feature)), dtype=bool)
    boxes = {0: _whole(pair, cuts)}
    for _ in range(p.max_depth):
        sums = {}
        for node, box in boxes.items():
            part = plane[:, slice(*box[0]), slice(*box[1])]
            for f in sorted(set(pair)):
                axis = pair.index(f)
                sums[0, node, f] = np.zeros((2, plane.shape[1 + axis]))
                sums[0, node, f][:, slice(*box[axis])] = part.sum(axis=2 - axis)
        if not _grow(sums, [tree], counted, p, cuts):
            break
        boxes = {child: half for node, box in boxes.items() if tree.feature[node] >= 0
                 for child, half in _halves(tree, node, box, pair, cuts)}
    return tree


def _fit_by_pairs(rows: DataFrame, nf: int, K: int, n_cols: int, cuts, p: BoostingParams) -> list[list[Tree]]:
    """Grow trees that draw at most two features each, one pass per round.

    The pass sums gradients and hessians over all pairs of bins of a tree's
    features. A node covers a range of bins in both, so the sums of every node
    of every level can be read from them. Each class's tree is grown in the task
    that adds up its sums, so only trees travel to the driver and back.
    """
    n_parts = max(1, min(-(-rows.count() // p.rows_per_partition), rows.sparkSession.sparkContext.defaultParallelism))
    packed = rows.repartition(n_parts).mapInPandas(_pack(nf, K), "keys binary, y binary, bins binary").cache()
    rng = np.random.default_rng(p.seed)
    fit = uuid.uuid4().hex
    grown: list[list[tuple[Tree, tuple[int, int]]]] = []
    for rnd in range(p.rounds):
        col_sets = [sorted(rng.choice(nf, n_cols, replace=False).tolist()) for _ in range(K)]
        pairs = [(cols[0], cols[-1]) for cols in col_sets]
        shapes = [tuple(end for _, end in _whole(pair, cuts)) for pair in pairs]

        def histograms(batches):
            tables = _tables_so_far(fit, grown, cuts, K)
            sums = [np.zeros((2, a * b)) for a, b in shapes]
            for pdf in batches:
                for keys, y, bins in zip(pdf["keys"], pdf["y"], pdf["bins"]):
                    keys, y = np.frombuffer(keys, np.int64), np.frombuffer(y, np.int16)
                    bins = np.frombuffer(bins, np.int16).reshape(-1, nf).astype(np.int64)
                    prob = _softmax(table_margins(tables, bins, K))
                    for k, (a, b) in enumerate(pairs):
                        use = _in_sample(keys, p.seed, rnd, k, p.subsample)
                        pk = prob[use, k]
                        at = bins[use, a] * shapes[k][1] + bins[use, b]
                        for i, values in enumerate((pk - (y[use] == k), np.maximum(2.0 * pk * (1.0 - pk), 1e-16))):
                            sums[k][i] += np.bincount(at, weights=values, minlength=sums[k].shape[1])
            yield pd.DataFrame({"k": range(K), "sums": [s.tobytes() for s in sums]})

        def grow(pdf):
            k = int(pdf["k"].iloc[0])
            plane = np.sum([np.frombuffer(part) for part in pdf["sums"]], axis=0).reshape(2, *shapes[k])
            tree = _grow_from_plane(plane, pairs[k], cuts, p)
            return pd.DataFrame({"k": [k], "tree": [json.dumps(tree.to_json())]})

        parts = packed.mapInPandas(histograms, "k int, sums binary").groupBy("k").applyInPandas(grow, "k int, tree string")
        found = {r["k"]: Tree.from_json(json.loads(r["tree"])) for r in parts.collect()}
        # Without rows no class has sums.
        grown.append([(found.get(k) or Tree.empty(p.max_depth), pair) for k, pair in enumerate(pairs)])
    packed.unpersist()
    return [[tree for tree, _ in each] for each in grown]


def _sum_arrays(pdf: pd.DataFrame) -> pd.DataFrame:
    """Element-wise sum of the partial histograms of one (class, node, feature)."""
    g, h = (np.sum([np.frombuffer(part) for part in pdf[c]], axis=0).tobytes() for c in "gh")
    return pdf[["k", "node", "f"]].head(1).assign(g=[g], h=[h])


def _level_sums(rows, parents: dict) -> dict:
    """Histograms (gradients, hessians) of all nodes of a level by (class,
    node, feature), from those of the counted nodes and of the level above."""
    sums: dict[tuple[int, int, int], np.ndarray] = {}
    for r in rows:
        key = (r["k"], r["node"], r["f"])
        sums[key] = sums.get(key, 0.0) + np.stack([np.frombuffer(r["g"]), np.frombuffer(r["h"])])
    for (k, node, f), part in list(sums.items()):
        if node > 0:
            whole = parents[k, (node - 1) // 2, f]
            rest = whole - part
            rest[:, rest[1] <= 1e-9 * whole[1]] = 0.0  # rounding left in an empty bin
            sums[k, node + 1 if node % 2 else node - 1, f] = rest
    return sums


def _grow(sums: dict, round_trees: list[Tree], counted: np.ndarray, p: BoostingParams,
          cuts) -> bool:
    """Choose the best split of every node of the level; True if any split.
    Marks the lighter child of each split as the one to count next."""
    lam = p.reg_lambda
    best: dict[tuple[int, int], tuple] = {}
    totals: dict[tuple[int, int], tuple[float, float]] = {}
    for (k, node, f), (g, h) in sums.items():
        G, H = float(g.sum()), float(h.sum())
        totals[(k, node)] = (G, H)
        gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gr, hr = G - gl, H - hl
        ok = (hl >= p.min_child_weight) & (hr >= p.min_child_weight)
        if not ok.any():
            continue
        gain = np.where(ok, gl * gl / (hl + lam) + gr * gr / (hr + lam) - G * G / (H + lam),
                        -np.inf)
        b = int(np.argmax(gain))
        if gain[b] > 0 and (best.get((k, node)) is None or gain[b] > best[(k, node)][0]):
            best[(k, node)] = (float(gain[b]), f, b, float(gl[b]), float(hl[b]),
                               float(gr[b]), float(hr[b]))
    grew = False
    for (k, node), (G, H) in totals.items():
        tree = round_trees[k]
        if node == 0:
            tree.leaf[0] = -G / (H + lam) * p.learning_rate
        split = best.get((k, node))
        if split is None:
            continue
        _, f, b, gl, hl, gr, hr = split
        tree.feature[node] = f
        tree.split_bin[node] = b
        tree.threshold[node] = cuts[f][b]
        tree.leaf[2 * node + 1] = -gl / (hl + lam) * p.learning_rate
        tree.leaf[2 * node + 2] = -gr / (hr + lam) * p.learning_rate
        counted[k, 2 * node + (1 if hl <= hr else 2)] = True
        grew = True
    return grew
