"""Which tokens of one tokenizer match which tokens of another.

Both token sequences of a text cover the same bytes, so every token starts
inside exactly one token of the other side. An as-of merge on the start
offsets finds it, once in each direction; together these are all overlaps. Overlapping
tokens that also end together are linked, and their ends cut the text into
groups that both sides spell out completely.

Of two linked tokens one ends with the bytes of the other. There are thus at
most as many different pairs as the vocabularies have bytes, times the few tokens
that share their bytes, whatever the size of the corpus.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.llm.batches import text_slices
from tickerforge.llm.chunks import SPLIT_PATTERN, kept_in_worker, read_file
from tickerforge.llm.prefix_counts import byte_letters
from tickerforge.session import ship_package

# Bytes of text aligned at a time, and rows whose links are looked up at a time.
BATCH_BYTES = 300_000
LINK_ROWS = 1000


class Side:
    """One tokenizer: ``encode`` texts to ids, and the bytes of each id."""

    def __init__(self, encode, spelled: list[bytes]):
        self.encode, self.spelled = encode, spelled
        self.lengths = np.array([len(b) for b in spelled], np.int64)
        # The decimal id with the comma, bar or semicolon that may follow it.
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(len(spelled))], object)


def byte_level_side(content: bytes) -> Side:
    """A byte-level BPE file of the tokenizers library, read as ranks.

    Texts get a leading space. Strings of special tokens are plain text.
    """
    import tiktoken

    letters = byte_letters()
    model = json.loads(content)["model"]
    special = {token["content"] for token in json.loads(content)["added_tokens"]}
    spelled = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items() if token not in special}
    made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if made != sorted(made):
        raise ValueError("the ids of this vocabulary do not follow the order of its merges")
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks={b: i for i, b in spelled.items()})
    return Side(lambda texts: [encoding.encode_ordinary(f" {text}") for text in texts],
                [spelled.get(i, b"") for i in range(max(spelled) + 1)])


def piece_side(content: bytes) -> Side:
    """A sentencepiece model, which adds the leading space itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return Side(lambda texts: model.encode(texts, num_threads=1),
                [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                 for i, piece in enumerate(pieces)])


def _tokens(side: Side, ids: list[list[int]], base: np.ndarray) -> pd.DataFrame:
    """The tokens of several texts with their byte ranges; text t starts at ``base[t]``."""
    count = np.array([len(found) for found in ids], np.int64)
    flat = np.fromiter(chain.from_iterable(ids), np.int64, int(count.sum()))
    length = side.lengths[flat]
    text = np.repeat(np.arange(len(ids)), count)
    end = np.cumsum(length)
    shift = base - np.r_[0, end][np.cumsum(count) - count]
    end += shift[text]
    return pd.DataFrame({"text": text, "start": end - length, "end": end, "token": np.arange(len(flat)), "id": flat})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all overlapping tokens of both sides, each pair once."""
    keys = ["text", "start", "token"]
    in_b = pd.merge_asof(a[keys], b[keys], on="start", by="text", suffixes=("", "_over"))
    in_a = pd.merge_asof(b[keys], a[keys], on="start", by="text", suffixes=("", "_over"))
    # Tokens that start together were found from both sides.
    over = in_a["token_over"].to_numpy()
    later = a["start"].to_numpy()[over] < b["start"].to_numpy()
    return (np.r_[in_b["token"].to_numpy(), over[later]],
            np.r_[in_b["token_over"].to_numpy(), in_a["token"].to_numpy()[later]])


def _group_texts(a: pd.DataFrame, b: pd.DataFrame, last_a: np.ndarray, last_b: np.ndarray,
                 sides: tuple[Side, Side], texts: int) -> list[str]:
    """``a1,a2|b1;a3|b2`` for each text, from the last token of either side in each group."""
    size_a, size_b = np.diff(np.r_[-1, last_a]), np.diff(np.r_[-1, last_b])
    # A token comes after all tokens of earlier groups, and those of side B after A in their group.
    place_a = np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)
    marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    marks_a[last_a], marks_b[last_b] = 1, 2
    names = np.empty(len(a) + len(b), object)
    for place, marks, ids, side in ((place_a, marks_a, a["id"], sides[0]), (place_b, marks_b, b["id"], sides[1])):
        names[place] = side.names[marks * len(side.spelled) + ids.to_numpy()]
    borders = np.searchsorted(a["text"], np.arange(texts + 1)) + np.searchsorted(b["text"], np.arange(texts + 1))
    return ["".join(names[start:end])[:-1] for start, end in zip(borders[:-1], borders[1:])]


def _align(texts: list[str | None], sides: tuple[Side, Side]) -> list[tuple]:
    """Rows (n_a, n_b, n_groups, n_overlaps, groups, links) of several texts."""
    full = [f" {text}".encode() if text else b"" for text in texts]
    ids = [side.encode([text or "" for text in texts]) for side in sides]
    # Byte-level ranks spell every text; a model may replace characters.
    spelled = sides[1].spelled.__getitem__
    usable = [bool(raw) and b"".join(map(spelled, found)) == raw for raw, found in zip(full, ids[1])]
    base = np.cumsum([0, *map(len, full)])[:-1]
    a, b = (_tokens(side, [row if ok else () for row, ok in zip(found, usable)], base) for side, found in zip(sides, ids))
    pair_a, pair_b = overlaps(a, b)
    together = a["end"].to_numpy()[pair_a] == b["end"].to_numpy()[pair_b]
    last_a, last_b = np.sort(pair_a[together]), np.sort(pair_b[together])
    groups = _group_texts(a, b, last_a, last_b, sides, len(texts))
    linked = np.stack([a["id"].to_numpy(np.int32)[last_a], b["id"].to_numpy(np.int32)[last_b]], axis=1)
    borders = np.searchsorted(a["text"].to_numpy()[last_a], np.arange(len(texts) + 1))
    links = [linked[start:end].tobytes() for start, end in zip(borders[:-1], borders[1:])]
    counts = [np.bincount(values, minlength=len(texts)) for values in
              (a["text"], b["text"], a["text"].to_numpy()[last_a], a["text"].to_numpy()[pair_a])]
    return list(zip(*counts, groups, links))


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a sentencepiece model (B).

    Returns one row per input row: ``doc_id``, the numbers of tokens ``n_a``
    and ``n_b``, of groups and of overlaps, ``groups`` as ``a1,a2|b1;a3|b2``
    with the ids in order, and ``links``: the A and B ids of all linked
    tokens in turn, as 32-bit numbers. A text that is null or empty, or that
    either side does not spell byte by byte, has no tokens.
    """
    ship_package(docs.sparkSession)
    files = docs.sparkSession.sparkContext.broadcast((read_file(byte_level_path), read_file(piece_path)))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "groups", "links"]
    kinds = [*[pa.int64()] * 5, pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = kept_in_worker(byte_level_side, files.value[0]), kept_in_worker(piece_side, files.value[1])
        for batch in batches:
            column = batch.column("text")
            for row, _, bounds in text_slices(column, BATCH_BYTES):
                part = slice(row, row + len(bounds) - 1)
                found = _align(column[part].to_pylist(), sides)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part].cast(pa.int64()), *map(pa.array, zip(*found), kinds[1:])], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, groups string, links binary")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, which bounds the memory that their links take."""
    for batch in batches:
        for start in range(0, batch.num_rows, LINK_ROWS):
            yield batch.slice(start, LINK_ROWS)


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The linked ids of a batch, both in one number, and how many each text has."""
    links = batch.column("links").to_pylist()
    ids = np.frombuffer(b"".join(links), np.int32).astype(np.int64).reshape(-1, 2)
    return ids[:, 0] << 32 | ids[:, 1], np.array([len(found) // 8 for found in links], np.int64)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus: ``a``, ``b``, ``links``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            pairs = np.sort(_pairs(batch)[0])
            new = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]][:len(pairs)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[new] >> 32), pa.array(pairs[new] & 0xFFFFFFFF), pa.array(np.diff(np.r_[new, len(pairs)]))],
                ["a", "b", "links"])

    counted = aligned.select("links").mapInArrow(run, "a long, b long, links long")
    return counted.groupBy("a", "b").agg(F.sum("links").alias("links"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Judge every text's links by how usual they are in the whole corpus.

    Takes a stored result of ``align_tokens``, as it is read twice. Replaces
    ``links`` by ``n_links``, by ``n_best``, the links that are the most
    frequent of their B token, ties included, and by ``count_sum``, the sum of
    their corpus counts.
    """
    # The number of different pairs is bounded by the vocabularies, see above.
    counts = count_links(aligned).toPandas().sort_values(["a", "b"])
    best = counts["links"] == counts.groupby("b")["links"].transform("max")
    table = aligned.sparkSession.sparkContext.broadcast(
        (counts["a"].to_numpy(np.int64) << 32 | counts["b"].to_numpy(np.int64), counts["links"].to_numpy(np.int64), best.to_numpy(bool)))
    others = [name for name in aligned.columns if name != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = table.value
        for batch in _parts(batches):
            found, n_links = _pairs(batch)
            at = np.searchsorted(pairs, found)
            ends = np.cumsum(n_links)
            sums = [np.diff(np.r_[0, np.cumsum(values[at], dtype=np.int64)][np.r_[0, ends]]) for values in (best, links)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(n_links), *map(pa.array, sums)],
                                             [*others, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in others)
    return aligned.mapInArrow(run, f"{schema}, n_links long, n_best long, count_sum long")
