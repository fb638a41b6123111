"""Vectorised views of the text column of an Arrow batch.

Python workers receive texts in Arrow batches. The helpers here read the
UTF-8 bytes of many texts at once with NumPy, so that splitting into words
and hashing them costs no Python step per word. Every hash is a fixed
function of the bytes: a task that is run again after a lost executor
computes the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at a time; the temporary arrays take about ten times as much.
SLICE_BYTES = 4_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser that spreads every input bit over the result."""
    x = np.asarray(x, np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(256))
_LOWERED = mix(np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)))


class Words(NamedTuple):
    """Words of several texts: ``first[r]:first[r + 1]`` are those of text r."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) for runs of whole texts.

    ``bounds`` has one more entry than the run has texts. A null text is empty.
    A text longer than ``limit`` forms a run of its own.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield row, content[bounds[row]:bounds[last]], bounds[row:last + 1] - bounds[row]
        row = last


def find_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Words are runs of bytes other than the six ASCII white-space bytes.

    ``lower`` hashes A-Z as a-z. No word crosses the border of two texts.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    solid = ~_SPACE[data]
    gap_before = np.ones(len(data), bool)
    gap_before[1:] = ~solid[:-1]
    starts = np.flatnonzero(solid & (gap_before | edge[:-1]))
    gap_after = np.ones(len(data), bool)
    gap_after[:-1] = ~solid[1:]
    ends = np.flatnonzero(solid & (gap_after | edge[1:])) + 1
    first = np.searchsorted(starts, bounds)
    if len(starts) == 0:
        return Words(starts, ends, np.zeros(0, np.uint64), first)
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    place = np.arange(at[-1] + lengths[-1]) - np.repeat(at, lengths)
    weights = mix(np.arange(lengths.max()) + 1000) | np.uint64(1)
    values = (_LOWERED if lower else _EXACT)[data[solid]] * weights[place]
    return Words(starts, ends, mix(np.add.reduceat(values, at) + lengths.astype(np.uint64)), first)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words, by its first word."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for k, weight in enumerate(mix(np.arange(width) + 5000) | np.uint64(1)):
        total += hashes[k:k + count] * weight
    return mix(total)
