"""Similarity self-join of documents by the Jaccard index of word shingles.

1. Every text becomes a set of hashed shingles. Texts with equal sets share
   one *node*, so copies cost nothing in the later steps.
2. Nodes that share a signature (see ``partition_signatures``) are candidates.
   The signatures are dealt into parts. Each part is sorted and gives one link
   per neighbour and not one per pair; repeats inside a batch are joined beforehand.
3. Candidates that hang together form a family. The members of a family are
   compared exactly, block against block.
4. Components of the verified links are the groups of near copies.

Elements and nodes are 64-bit hashes, and sets are compared by them. The index
of signatures is the largest table by far, so it holds only the first 48 bits of
signatures and nodes. Two that agree in these add candidates and change no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.llm.batches import find_words, mix, text_slices, windows
from tickerforge.llm.components import connected_components
from tickerforge.llm.partition_signatures import signatures
from tickerforge.session import materialize, run_path, ship_package

# Shingles in one block of a family; two blocks meet in one task.
BLOCK_ELEMENTS = 150_000
# Shingles whose signatures one task sorts, and the least number of such parts.
PART_SHINGLES = 1_000_000
LEAST_PARTS = 64


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard index >= ``percent`` %.

    ``docs`` needs ``doc_id`` and ``text``. A set holds the distinct runs of
    ``words`` words (A-Z lower-cased, split at ASCII white space), or the
    whole sequence of a shorter text. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``n_links`` (rows linked directly) and
    ``component_id``, the smallest ``doc_id`` that links reach.

    A text that is null or has no words links with nothing and is its own
    component, as is a row with a null ``doc_id``. Repeated rows count as copies.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text")

    sets = materialize(texts.mapInArrow(_describe(words), "doc_id long, n_shingles long, node long"),
                       run_path(spark, "shingle-sets"))
    nodes = materialize(sets.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), run_path(spark, "shingle-nodes"))

    shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(LEAST_PARTS, -(-shingles // PART_SHINGLES))
    entries = texts.mapInArrow(_index(words, percent, parts), "part int, signatures binary, nodes binary, links binary")
    candidates = entries.repartitionById(parts, "part").mapInArrow(_chain, "a long, b long")
    families = connected_components(candidates).select(F.col("node").alias("short"), F.col("component").alias("family"))

    verified = materialize(_verify(texts, nodes, families, words, percent), run_path(spark, "shingle-links"))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(verified.select(F.col("node").alias("a"), F.col("parent").alias("b")))

    located = (nodes.join(groups, "node", "left").join(links, "node", "left")
               .select("node", "doc_id", "copies", F.coalesce("links", F.lit(0)).alias("links"),
                       F.coalesce("component", "node").alias("component")))
    smallest = located.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = located.join(smallest, "component").select(
        "node", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    linked = F.col("n_shingles") > 0
    return (sets.join(classes, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(linked & F.col("doc_id").isNotNull(), F.col("n_links")).otherwise(0).alias("n_links"),
        F.when(linked & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near copies.

    Keeps the columns of ``docs``; of rows with equal ``doc_id`` and text one
    stays. Rows with a null ``doc_id`` are in no group and all stay.
    """
    groups = near_duplicate_groups(docs.where("doc_id is not null"), words, percent)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null"))


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for _, data, bounds in text_slices(column):
        found = find_words(data, bounds, lower=True)
        shingles = windows(found.hashes, words)
        for begin, end in zip(found.first[:-1], found.first[1:]):
            if end - begin >= words:
                yield np.unique(shingles[begin:end - words + 1])
            else:
                yield windows(found.hashes[begin:end], end - begin) if end > begin else shingles[:0]


def _node(elements: np.ndarray) -> int:
    """Identity of a set: a hash of its elements and their number."""
    total = mix(elements).sum(dtype=np.uint64, keepdims=True) ^ np.uint64(len(elements))
    return int(mix(total).view(np.int64)[0])


def _describe(words: int):
    def run(batches):
        for batch in batches:
            sets = [(len(s), _node(s)) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([s[0] for s in sets], pa.int64()),
                 pa.array([s[1] for s in sets], pa.int64())], ["doc_id", "n_shingles", "node"])
    return run


def _shorten(numbers: np.ndarray) -> bytes:
    """The first six bytes of each 64-bit number."""
    return numbers.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _shortened(data: list[bytes]) -> np.ndarray:
    """The numbers of ``_shorten``, without their last 16 bits."""
    short = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 6)
    numbers = np.zeros((len(short), 8), np.uint8)
    numbers[:, 2:] = short
    return numbers.view(">u8").ravel().astype(np.int64)


def _index(words: int, percent: int, parts: int):
    """Emit the signatures of a batch and their nodes, one row per part.

    A signature that several nodes of the batch have is emitted for the first
    one. The others are linked with it: ``links`` holds pairs of nodes.
    """
    def run(batches):
        for batch in batches:
            seen, keys, owners = set(), [], []
            for elements in shingle_sets(batch.column("text"), words):
                node = _node(elements)
                if len(elements) and node not in seen:
                    seen.add(node)
                    keys.append(signatures(elements, percent))
                    owners.append(node)
            if not keys:
                continue
            owner = np.repeat(np.array(owners, np.int64), [len(k) for k in keys])
            signature = np.concatenate(keys)
            order = np.argsort(signature, kind="stable")
            signature, owner = signature[order], owner[order]
            new = np.ones(len(signature), bool)
            new[1:] = signature[1:] != signature[:-1]
            leader = owner[new][np.cumsum(new) - 1]
            # A link inside the batch is needed once, not once per signature.
            links = np.unique(np.stack([owner[~new], leader[~new]], axis=1), axis=0)
            signature, owner = signature[new], owner[new]
            part = (signature >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            link_ends = np.linspace(0, len(links), parts + 1).astype(int)
            rows = [(k, _shorten(signature[ends[k]:ends[k + 1]]), _shorten(owner[ends[k]:ends[k + 1]]),
                     _shorten(links[link_ends[k]:link_ends[k + 1]].ravel())) for k in range(parts)
                    if ends[k] < ends[k + 1] or link_ends[k] < link_ends[k + 1]]
            part, *data = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *[pa.array(d, pa.binary()) for d in data]],
                                             ["part", "signatures", "nodes", "links"])
    return run


def _chain(batches):
    """Link neighbours with the same signature, in the order of signatures."""
    rows = [[], [], []]
    for batch in batches:
        for held, name in zip(rows, ("signatures", "nodes", "links")):
            held += batch.column(name).to_pylist()
    signature, node, links = map(_shortened, rows)
    order = np.argsort(signature, kind="stable")
    signature, node = signature[order], node[order]
    same = (signature[1:] == signature[:-1]) & (node[1:] != node[:-1])
    pairs = np.unique(np.concatenate([np.stack([node[1:][same], node[:-1][same]], axis=1), links.reshape(-1, 2)]), axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _verify(texts: DataFrame, nodes: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact links inside every family, as (node, parent, links) rows.

    ``links`` sums to the rows that a node is linked with; the (node, parent)
    pairs span the same components as all links. A family is dealt into
    blocks of bounded size, and a task compares two blocks.
    """
    members = nodes.withColumn("short", F.shiftrightunsigned("node", 16)).join(families, "short").drop("short")
    elements = (texts.join(members, "doc_id")
                .mapInArrow(_elements(words), "family long, node long, copies long, elements binary")
                .dropDuplicates(["node"]))
    elements = materialize(elements, run_path(texts.sparkSession, "family-members"))
    blocks = elements.groupBy("family").agg(
        F.ceil(F.sum(F.octet_length("elements") / 8 + 50) / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    dealt = elements.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "node", "copies", "elements")
    return met.groupBy("family", "low", "high").applyInArrow(
        _compare(percent), "node long, parent long, links long")


def _elements(words: int):
    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            nodes = pa.array([_node(s) for s in sets], pa.int64())
            out = pa.RecordBatch.from_arrays(
                [batch.column("family"), nodes, batch.column("copies"),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["family", "node", "copies", "elements"])
            # A repeated doc_id may bring another text; only the member's own counts.
            yield out.filter(pc.equal(nodes, batch.column("node")))
    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    count = len(sets)
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    sizes = np.diff(np.append(starts, len(flat)))
    found = np.zeros(count * count, np.float32)
    few = 8
    for size in range(2, few + 1):
        at = starts[sizes == size]
        for i in range(size):
            for j in range(i):
                found += np.bincount(owner[at + i] * count + owner[at + j], minlength=count * count) if len(at) else 0
    found = found.reshape(count, count)
    found += found.T
    common = np.flatnonzero(sizes > few)
    for part in np.array_split(common, max(1, -(-len(common) // 2048))):
        held = np.zeros((count, len(part)), np.float32)
        column = np.repeat(np.arange(len(part)), sizes[part])
        entry = np.repeat(starts[part] - np.cumsum(sizes[part]) + sizes[part], sizes[part]) + np.arange(len(column))
        held[owner[entry], column] = 1
        found += held @ held.T
    return found


def _compare(percent: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        node, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
        sets = [np.frombuffer(e, np.uint64) for e in table.column("elements").to_pylist()]
        size = np.array([len(s) for s in sets], np.float64)
        shared = overlaps(sets).astype(np.float64)
        linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= block[:, None] != block[None, :]
        links = linked @ copies
        parent = _forest(linked)
        kept = links > 0
        return pa.table({"node": node[kept], "parent": node[parent][kept], "links": links[kept].astype(np.int64)})
    return run


def _forest(linked: np.ndarray) -> np.ndarray:
    """For every row, one row that stands for its component."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] >= 0:
            continue
        front = np.array([start])
        while len(front):
            root[front] = start
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
    return root
