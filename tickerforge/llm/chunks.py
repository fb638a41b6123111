"""Texts as chunks that byte-level BPE always encodes separately.

The usual split pattern starts a new pre-token at every space that stands
before another kind of character. Cutting there first gives chunks that
repeat often, so each different chunk is encoded once per worker.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable

# Contractions, words, numbers and symbols with one leading space, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

split_chunks = re.compile(r"(?= \S)").split


class ChunkCache(dict):
    """Results of ``compute`` for the latest ``limit`` different chunks or so.

    When half of them are new, the older half is set aside. It is dropped at
    the next turn, except for chunks that were asked for again meanwhile.
    """

    def __init__(self, compute: Callable, limit: int = 1_000_000, longest: int = 200):
        super().__init__()
        self.compute, self.half, self.longest, self.older, self.passing = compute, limit // 2, longest, {}, []

    def __missing__(self, chunk: str):
        result = self.older.get(chunk)
        if result is None:
            result = self.compute(chunk)
        if len(chunk) <= self.longest:
            self._make_room()
            self[chunk] = result
        return result

    def _make_room(self) -> None:
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()

    def unseen(self, chunks: Iterable[str]) -> list[str]:
        """Those of ``chunks`` that have no stored result, each once."""
        return [chunk for chunk in set(chunks) if chunk not in self and chunk not in self.older]

    def add(self, results: dict) -> None:
        """Store results that were computed together, long chunks only until the next call."""
        for chunk in self.passing:
            self.pop(chunk, None)
            self.older.pop(chunk, None)
        self.passing = [chunk for chunk in results if len(chunk) > self.longest]
        self._make_room()
        self.update(results)


def read_file(path: str) -> bytes:
    """A vocabulary file, read once on the driver and sent to the workers."""
    with open(path, "rb") as file:
        return file.read()


_BUILT: dict[Callable, tuple[bytes, object]] = {}


def kept_in_worker(build: Callable, content: bytes):
    """``build(content)``, kept with its caches for later tasks of this Python worker.

    Only the latest result of each function is kept.
    """
    digest = hashlib.sha256(content).digest()
    if _BUILT.get(build, (None,))[0] != digest:
        _BUILT[build] = digest, build(content)
    return _BUILT[build][1]
