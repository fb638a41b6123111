"""Exact token counts of every prefix of a text, without encoding it again.

For every prefix of a pre-token, byte-level BPE has one last token. It is the
one that could follow the last token of the shorter prefix before it, that
is, no merge would have crossed their border. The count of a prefix is then
one more than that of the shorter one: a dynamic program over prefixes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tickerforge.llm.chunks import SPLIT_PATTERN, ChunkCache, read_file, split_chunks
from tickerforge.session import ship_package

WHITE_SPACE = regex.compile(r"\s+")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PrefixCounter:
    """Counts tokens as a byte-level BPE file of the tokenizers library does."""

    def __init__(self, content: bytes):
        model = json.loads(content)
        letters = byte_letters()

        def to_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.rank, self.parts = {}, {}
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = map(to_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self.rank[left, right] = rank
            self.parts.setdefault(left + right, (rank, left, right))
        tokens = {bytes([b]) for b in range(256)} | self.parts.keys()
        self.tokens = sorted(tokens)
        automaton = ahocorasick.Automaton()
        for number, token in enumerate(self.tokens):
            automaton.add_word(token.decode("latin-1"), (len(token), number))
        automaton.make_automaton()
        self.matches = automaton.iter
        special = [regex.escape(t["content"]) for t in model["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")
        self.longest_special = max((len(t["content"]) for t in model["added_tokens"]), default=0)
        self.pre_tokens = regex.compile(SPLIT_PATTERN).findall
        self.follows = {}
        self.totals = ChunkCache(lambda piece: self.table(piece.encode())[-1])
        self.chunks = ChunkCache(lambda chunk: sum([self.totals[p] for p in self.pre_tokens(chunk)]), limit=500_000)

    def can_follow(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves these two neighbouring tokens apart.

        Undoes the merges next to the border from the last to the first. A
        pair across the border would have merged if its rank came before the
        merge that changed it; of equal ranks the one further left comes first.
        """
        until = float("inf")
        while True:
            across = self.rank.get((left, right))
            if across is not None and across < until:
                return False
            made_left, made_right = self.parts.get(left), self.parts.get(right)
            if made_left and (not made_right or made_left[0] > made_right[0]):
                until, left = made_left[0], made_left[2]
            elif made_right:
                until, right = made_right[0] + 0.5, made_right[1]
            else:
                return True

    def table(self, piece: bytes) -> list[int]:
        """Token counts of the prefixes of 0, 1, ... bytes of one pre-token."""
        counts, last, follows = [0] * (len(piece) + 1), [0] * (len(piece) + 1), self.follows
        for at, (length, token) in self.matches(piece.decode("latin-1")):
            end = at + 1
            if counts[end]:
                continue
            start = end - length
            if start:
                pair = last[start], token
                allowed = follows.get(pair)
                if allowed is None:
                    if len(follows) > 1_000_000:
                        follows.clear()
                    allowed = follows[pair] = self.can_follow(self.tokens[pair[0]], self.tokens[token])
                if not allowed:
                    continue
            counts[end], last[end] = counts[start] + 1, token
        return counts

    def segments(self, text: str) -> Iterator[tuple[int, int, bool]]:
        """(start, end, whether it is a special token) of the parts of a text."""
        at = 0
        for found in self.special.finditer(text):
            yield at, found.start(), False
            yield *found.span(), True
            at = found.end()
        yield at, len(text), False

    def count(self, text: str) -> int:
        """Tokens of the whole text."""
        return sum(1 if special else sum(map(self.chunks.__getitem__, split_chunks(text[start:end])))
                   for start, end, special in self.segments(text))

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of ``text[:k]`` for every k from 0 to its length."""
        counts = np.zeros(len(text) + 1, np.int64)
        total = 0
        for start, end, special in self.segments(text):
            if special:
                # A cut inside a special token leaves plain text behind.
                for cut in range(start + 1, end):
                    counts[cut] = self.count(text[:cut])
                total += 1
                counts[end] = total
                continue
            at = start
            for piece in self.pre_tokens(text[start:end]):
                table = self.table(piece.encode())
                size = 0
                for k, character in enumerate(piece, 1):
                    size += len(character.encode())
                    # An apostrophe and one letter are a contraction only when it is complete.
                    cut_short = k == 2 and k < len(piece) and piece[0] == "'" and character.isalpha()
                    counts[at + k] = total + (2 if cut_short else table[size])
                total += table[-1]
                at += len(piece)
            for run in WHITE_SPACE.finditer(text, start, end):
                # White space at the end of a prefix is one pre-token.
                table = self.table(run.group().encode())
                sizes = np.cumsum([len(c.encode()) for c in run.group()])
                counts[run.start() + 1:run.end() + 1] = counts[run.start()] + np.array(table)[sizes]
        return counts

    def longest_prefix(self, text: str, budget: int) -> int:
        """Characters of the longest prefix that has at most ``budget`` tokens."""
        total = at = 0
        border = 0, 0
        for start, end, special in self.segments(text):
            for chunk in [text[start:end]] if special else split_chunks(text[start:end]):
                # Nothing joins a word to the one before it; white space and a cut special token can grow.
                if not special and chunk[:1] == " " and at and not text[at - 1].isspace():
                    border = at, total
                total += 1 if special else self.chunks[chunk]
                at += len(chunk)
                if total > budget:
                    first, before = border
                    spaces = WHITE_SPACE.match(text, at)
                    stop = (spaces.end() if spaces else at) + self.longest_special
                    return first + int(np.flatnonzero(self.prefixes(text[first:stop]) <= budget - before)[-1])
                if special:
                    border = at, total
        return at


def count_tokens(docs: DataFrame, vocabulary_path: str, budget: int = 512) -> DataFrame:
    """Token count of every text and where to cut it for a token budget.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8),
    ``n_tokens``, ``over_limit`` (more than ``budget`` tokens) and
    ``fits_chars``, the characters of the longest prefix that has at most
    ``budget`` tokens; it may end inside a word. A null text counts as empty.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_file(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(shared.value)
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, 1000):
                for text in batch.column("text").slice(start, 1000).to_pylist():
                    text = text or ""
                    total = counter.count(text)
                    fits = counter.longest_prefix(text, budget) if total > budget else len(text)
                    rows.append((len(text.encode()), total, fits))
            size, total, fits = (np.array(c, np.int64) for c in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(size), pa.array(total), pa.array(total > budget),
                 pa.array(fits)], ["doc_id", "n_bytes", "n_tokens", "over_limit", "fits_chars"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fits_chars long")
