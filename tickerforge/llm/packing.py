"""Packing of tokenised documents into sequences of fixed capacity.

A document is cut into full sequences and one remainder. The remainders are
packed by minimum bin slack: a subset-sum dynamic program over the multiset
of remaining lengths, held as a bitset, finds the selection that fills a
sequence closest to its capacity.

There are fewer lengths than the capacity, however large the corpus is. The
plan is therefore made from one count per length, and a selection is repeated
for as long as its lengths last. Pieces find their place by their number
among the pieces of the same length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.llm.chunks import ChunkCache, kept_in_worker, read_file
from tickerforge.llm.numbering import number_within
from tickerforge.session import materialize, run_path, ship_package

# A word of letters without special case rules, and the punctuation after it.
PLAIN_WORD = re.compile(r"([A-Za-zà-öø-ÿ]+)([.,;:!?|]*)")


class Selection(NamedTuple):
    """How many pieces of each length fill one sequence, and how often."""

    lengths: dict[int, int]
    repeats: int


def best_selection(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The selection with the largest remaining length and the least slack."""
    largest = max(counts)
    counts = {**counts, largest: counts[largest] - 1}
    room = capacity - largest
    reachable, steps = 1, []
    full = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left > 0 and not reachable >> room & 1:
            copies = min(copies, left)
            steps.append((reachable, length, copies))
            reachable |= reachable << length * copies & full
            left -= copies
            copies *= 2
        if reachable >> room & 1:
            break
    at, chosen = reachable.bit_length() - 1, {largest: 1}
    for before, length, copies in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + copies
            at -= length * copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Selection]:
    """Selections that use up every piece."""
    counts, plan = {k: n for k, n in counts.items() if n}, []
    while counts:
        chosen = best_selection(counts, capacity)
        repeats = min(counts[length] // n for length, n in chosen.items())
        plan.append(Selection(chosen, repeats))
        for length, n in chosen.items():
            counts[length] -= n * repeats
            if not counts[length]:
                del counts[length]
    return plan


def _places(plan: list[Selection]) -> np.ndarray:
    """Rows (length, first number, pieces per sequence, first sequence, offset), sorted."""
    used, rows, sequence = {}, [], 0
    for lengths, repeats in plan:
        offset = 0
        for length, n in lengths.items():
            rows.append((length, used.get(length, 0), n, sequence, offset))
            used[length] = used.get(length, 0) + n * repeats
            offset += n * length
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text
    is ``end_id`` alone. Returns one row per piece: ``doc_id``, ``start``
    (ids of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. With ``keep_ids`` also ``ids``. Repeated rows
    are packed as documents of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_file(tokenizer_path))
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
              + ", ids array<int>" * keep_ids)
    pieces = materialize(docs.select("doc_id", "text").mapInArrow(
        _cut(shared, capacity, end_id, keep_ids), schema), run_path(spark, "token-pieces"))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))
    numbered = number_within(pieces, "length", "doc_id", "number")
    return numbered.mapInArrow(_place(places), schema + ", sequence_id long, offset long")


def _cut(shared, capacity: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = kept_in_worker(word_encoder, shared.value)
        end = np.array([end_id], np.uint32).tobytes()
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    words = (text or "").replace("\n", " ").split(" ")
                    ids = b"".join(map(word_ids.__getitem__, words)) + end
                    total = len(ids) // 4
                    for at in range(0, total, capacity):
                        piece = ids[4 * at:4 * (at + capacity)]
                        row = (doc_id, at, len(piece) // 4, zlib.crc32(piece), total)
                        rows.append((*row, np.frombuffer(piece, np.int32)) if keep_ids else row)
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * keep_ids
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
    return run


def word_encoder(content: bytes) -> ChunkCache:
    """Token ids (as bytes) of anything between two spaces.

    For tokenizers that drop white space and ignore case, so that a word's ids
    do not depend on its neighbours.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    encoded = ChunkCache(lambda word: np.array(
        tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes() if word else b"")

    def compute(word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        return encoded[plain[1].lower()] + encoded[plain[2]] if plain else encoded[word]

    return ChunkCache(compute, limit=500_000)


def _place(places):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = table[:, 0] << 48 | table[:, 1] if len(table) else np.zeros(0, np.int64)
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            _, first, together, sequence, offset = table[np.searchsorted(keys, length << 48 | number, "right") - 1].T
            turn, inside = np.divmod(number - first, together)
            kept = [name for name in batch.schema.names if name != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(sequence + turn), pa.array(offset + inside * length)],
                [*kept, "sequence_id", "offset"])
    return run
