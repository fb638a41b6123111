"""Byte-level BPE with a hierarchical-bitmap queue of merge ranks.

Merging always takes the lowest rank, leftmost first. The queue keeps one
bucket of positions per rank and bitmaps of the ranks that have a bucket, so
the next rank is found by its lowest set bit. Positions live in a linked
list; an entry whose pair has changed meanwhile is skipped. A pre-token of n
bytes thus takes about n log n steps, also when it is very long.

Pre-tokens never influence each other, so all new ones of a run of texts go
through one queue. A bucket then holds a rank's positions in all of them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tickerforge.llm.batches import text_slices
from tickerforge.llm.chunks import SPLIT_PATTERN, ChunkCache, read_file, split_chunks
from tickerforge.session import ship_package

# A byte that UTF-8 never uses. No token of two or more bytes holds it, so nothing merges across it.
BORDER = b"\xff"


class RankQueue:
    """Positions by rank, with bitmaps of the ranks in use."""

    def __init__(self):
        self.top, self.groups, self.buckets = 0, {}, {}

    def push(self, rank: int, *positions: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.extend(positions)
            return
        self.buckets[rank] = list(positions)
        group = rank >> 8
        self.top |= 1 << group
        self.groups[group] = self.groups.get(group, 0) | 1 << (rank & 255)

    def lowest(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions, the leftmost one last."""
        group = (self.top & -self.top).bit_length() - 1
        bits = self.groups[group]
        rank = group << 8 | (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        bucket.sort(reverse=True)
        return rank, bucket

    def drop(self, rank: int) -> None:
        """Forget a rank whose positions are used up."""
        del self.buckets[rank]
        group = rank >> 8
        self.groups[group] ^= 1 << (rank & 255)
        if not self.groups[group]:
            self.top ^= 1 << group


class Merger:
    """Encodes pre-tokens by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks.get(bytes([b]), 0) for b in range(256)], np.int32)
        self.pair_ranks = np.full(1 << 16, -1, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pair_ranks[token[0] << 8 | token[1]] = rank

    def encode(self, pieces: list[str]) -> dict[str, bytes]:
        """Token ids of each pre-token, as bytes of 32-bit numbers."""
        result, merged = {}, []
        for piece in pieces:
            whole = self.ranks.get(piece.encode())
            if whole is None:
                merged.append(piece)
            else:
                result[piece] = whole.to_bytes(4, "little")
        ids = self._merge(BORDER + BORDER.join([piece.encode() for piece in merged]) + BORDER)
        borders = (4 * np.flatnonzero(ids < 0)).tolist()
        content = ids.tobytes()
        for piece, start, stop in zip(merged, borders, borders[1:]):
            result[piece] = content[start + 4:stop]
        return result

    def _merge(self, data: bytes) -> np.ndarray:
        """Token ids of ``data``, with -2 at each border."""
        codes = np.frombuffer(data, np.uint8).astype(np.int32)
        first_pairs = np.append(self.pair_ranks[codes[:-1] << 8 | codes[1:]], -1)
        queue = RankQueue()
        places = np.argsort(first_pairs, kind="stable")
        places = places[np.searchsorted(first_pairs[places], 0):]
        found, starts = np.unique(first_pairs[places], return_index=True)
        for rank, positions in zip(found.tolist(), np.split(places, starts[1:])):
            queue.push(rank, *positions.tolist())
        pair = first_pairs.tolist()
        token = np.where(codes == BORDER[0], -2, self.byte_ids[codes]).tolist()
        end, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        rank_of, push = self.ranks.get, queue.push
        while queue.top:
            rank, bucket = queue.lowest()
            while bucket:
                left = bucket.pop()
                if pair[left] != rank:
                    continue
                right = end[left]
                stop = end[left] = end[right]
                before[stop] = left
                token[left], token[right], pair[right] = rank, -1, -1
                after = pair[left] = rank_of(data[left:end[stop]], -1)
                if after >= 0:
                    push(after, left)
                start = before[left]
                ahead = pair[start] = rank_of(data[start:stop], -1)
                if ahead >= 0:
                    push(ahead, start)
                if 0 <= after < rank or 0 <= ahead < rank:
                    break
            else:
                queue.drop(rank)
        ids = np.array(token, np.int32)
        return ids[ids != -1]


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text: ``doc_id`` and ``tokens``, one row per input row.

    Each match of ``pattern`` is encoded separately, without special tokens.
    A null or empty text has no tokens. ``pattern`` must start a new match at
    a space before a visible character, as the default does.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_file(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = Merger(read_ranks(shared.value))
        matches = regex.compile(pattern).findall
        pieces = ChunkCache(lambda piece: merger.encode([piece])[piece])
        chunks = ChunkCache(lambda chunk: b"".join([pieces[piece] for piece in matches(chunk)]), limit=500_000)
        for batch in batches:
            for row, _, bounds in text_slices(batch.column("text")):
                part = batch.slice(row, len(bounds) - 1)
                texts = [split_chunks(text) if text else [] for text in part.column("text").to_pylist()]
                new = {chunk: matches(chunk) for chunk in chunks.unseen(chain.from_iterable(texts))}
                pieces.add(merger.encode(pieces.unseen(chain.from_iterable(new.values()))))
                chunks.add({chunk: b"".join([pieces[piece] for piece in found]) for chunk, found in new.items()})
                ids = [b"".join(map(chunks.__getitem__, text)) for text in texts]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                  pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), tokens], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``tokens`` stand for."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(read_file(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in read_ranks(shared.value).items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lists = part.column("tokens")
                content = [b"".join(map(token.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else None
                           for ids in lists]
                yield part.append_column("decoded", pa.array(content, pa.binary()))

    return encoded.mapInArrow(run, f"{', '.join(f'`{n}` {t}' for n, t in encoded.dtypes)}, decoded binary")
