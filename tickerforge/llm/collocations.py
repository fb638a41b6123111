"""Phrases whose words stand together more often than by chance.

Counting every run of two to five words exactly would move several times the
corpus through the shuffle, although few runs are frequent. Misra-Gries
summaries find the frequent ones first. Runs are dealt by hash into
partitions, and each partition keeps fewer counters than it sees runs. A
summary that has more counters than occurrences divided by the threshold
cannot lose a frequent run. Summaries of different texts merge in any order.

1. Words and pairs are summarised.
2. Runs of three to five words follow, where all their pairs survived.
3. A second look at the texts counts the survivors exactly.

What survives is passed on as a table of bits of fixed size. A hash that is
there by accident costs a counter in the next step and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerforge.llm.batches import mix, text_slices
from tickerforge.session import materialize, run_path, ship_package

# Counters of one summary, and occurrences that a task collects before it sends them on.
COUNTERS = 1 << 19
FLUSH = 6_000_000
# Counts that a task collects before it adds up those of equal phrases, and parts into which it deals the phrases.
COLLECTED = 1_000_000
COUNT_PARTS = 256
# Parts into which the phrases of one language are dealt where they need its number of words.
SHARES = 64

_KIND = np.zeros(256, np.int8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = mix(np.arange(256))


class Runs:
    """The words of several texts and the hashes of their runs.

    Words are separated by blanks and tabs. No run crosses the end of a text,
    a line or a clause. Runs of different languages have different hashes.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, seeds: np.ndarray):
        self.data = _LOWER[data]
        kind = _KIND[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        solid = kind == 0
        self.starts = np.flatnonzero(solid & (np.r_[True, ~solid[:-1]][:len(data)] | edge[:-1]))
        self.ends = np.flatnonzero(solid & (np.r_[~solid[1:], True][:len(data)] | edge[1:])) + 1
        self.piece = np.cumsum((kind == 2) | edge[:-1])[self.starts]
        self.text = np.searchsorted(bounds, self.starts, "right") - 1
        self.seeds = seeds[self.text]
        if len(self.starts):
            lengths = self.ends - self.starts
            at = np.cumsum(lengths) - lengths
            place = np.arange(at[-1] + lengths[-1]) - np.repeat(at, lengths)
            weights = mix(np.arange(lengths.max()) + 1000) | np.uint64(1)
            self.words = mix(np.add.reduceat(_BYTE[self.data[solid]] * weights[place], at) + lengths.astype(np.uint64))
        else:
            self.words = np.zeros(0, np.uint64)

    def hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words."""
        count = max(0, len(self.words) - size + 1)
        total = self.seeds[:count].copy()
        for k, weight in enumerate(mix(np.arange(size) + 5000 * size) | np.uint64(1)):
            total += self.words[k:k + count] * weight
        whole = np.flatnonzero(self.piece[:count] == self.piece[size - 1:])
        return whole, mix(total[whole])

    def phrases(self, first: np.ndarray, size: np.ndarray) -> pa.Array:
        """The runs as text, with one space between words."""
        word = _spread(first, size)
        length = self.ends[word] - self.starts[word] + 1
        letters = self.data[np.minimum(_spread(self.starts[word], length), len(self.data) - 1)]
        letters[np.cumsum(length) - 1] = 0x20
        ends = np.cumsum(length)[np.cumsum(size) - 1] if len(size) else np.zeros(0, np.int64)
        offsets = np.r_[0, ends].astype(np.int64)
        joined = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(letters))
        return pc.utf8_slice_codeunits(joined, 0, -1).cast(pa.string())


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for ``count`` numbers each, one after the other."""
    before = np.cumsum(count) - count
    return np.arange(int(count.sum())) + np.repeat(first - before, count)


class Summary:
    """A Misra-Gries summary: counts that are at most ``error`` too low.

    With more than occurrences / threshold counters the error stays below the
    threshold. Should one partition get more occurrences than planned, it
    takes more counters and never gives up a frequent key.
    """

    def __init__(self, threshold: int, counters: int = COUNTERS):
        self.threshold, self.counters, self.error = threshold, counters, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add keys, which may repeat, with their counts."""
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys)
        keys = keys[order]
        new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        self.keys, self.counts = keys[new], np.add.reduceat(counts[order], new) if len(new) else counts
        while len(self.keys) > self.counters:
            surplus = int(np.partition(self.counts, -self.counters - 1)[-self.counters - 1])
            if self.error + surplus >= self.threshold:
                self.counters *= 2
                continue
            kept = self.counts > surplus
            self.keys, self.counts = self.keys[kept], self.counts[kept] - surplus
            self.error += surplus

    def survivors(self) -> np.ndarray:
        """All keys that may reach the threshold."""
        return self.keys[self.counts + self.error >= self.threshold]


def _language_seeds(languages: pa.Array) -> np.ndarray:
    """One number per text, equal for texts of one language."""
    coded = languages.dictionary_encode()
    values = [mix(np.frombuffer(name.encode().ljust(8 * (len(name.encode()) // 8 + 1), b"\0"), np.uint64)
                  + np.arange(len(name.encode()) // 8 + 1, dtype=np.uint64) * np.uint64(77)).sum()
              for name in coded.dictionary.to_pylist()]
    return np.array(values, np.uint64)[coded.indices.to_numpy()]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Runs, pa.Array]]:
    for batch in batches:
        languages = batch.column("lang")
        if batch.num_rows:
            seeds = _language_seeds(languages)
            for row, data, bounds in text_slices(batch.column("text")):
                texts = len(bounds) - 1
                yield Runs(data, bounds, seeds[row:row + texts]), languages.slice(row, texts)


def _found(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set in a table of 2 ** n bits."""
    at = hashes >> np.uint64(64 - (len(bits).bit_length() + 2))
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_hashes(texts: DataFrame, sizes: list[int], threshold: int, mass: int, pairs=None) -> np.ndarray:
    """Bit table of the hashes of all runs that may occur ``threshold`` times.

    ``mass`` bounds the number of occurrences. ``pairs`` is the (broadcast)
    table for pairs of words; runs with another pair are left out.
    """
    # Two to the power of these: summaries, and bits of the table (at most 128 MB).
    dealt = max(5, (4 * mass // (threshold * COUNTERS)).bit_length())
    table = min(30, max(dealt + 3, 16, (mass // 8).bit_length()))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, number = [], 0
        for runs, _ in _runs(batches):
            if pairs is not None:
                known = np.zeros(len(runs.words), bool)
                first, hashes = runs.hashes(2)
                known[first] = _found(pairs.value, hashes)
            for size in sizes:
                first, hashes = runs.hashes(size)
                if pairs is not None:
                    for k in range(size - 1):
                        hashes, first = hashes[known[first + k]], first[known[first + k]]
                waiting.append(hashes)
                number += len(hashes)
            if number >= FLUSH:
                yield _dealt(np.concatenate(waiting), dealt)
                waiting, number = [], 0
        if number:
            yield _dealt(np.concatenate(waiting), dealt)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary, waiting, number = None, Summary(threshold), [], 0
        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                once, often = np.frombuffer(row["once"], np.uint32), np.frombuffer(row["often"], np.uint32)
                waiting += [(once, np.ones(len(once), np.int64)), (often, np.frombuffer(row["counts"], np.int64))]
                number += len(once) + len(often)
                if number >= summary.counters:
                    summary.merge(*map(np.concatenate, zip(*waiting)))
                    waiting, number = [], 0
        if waiting:
            summary.merge(*map(np.concatenate, zip(*waiting)))
        if part is not None:
            bits = np.zeros(1 << (table - dealt), np.uint8)
            bits[summary.survivors() >> np.uint32(32 - (table - dealt))] = 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["part", "bits"])

    summaries = texts.mapInArrow(summarise, "part int, once binary, often binary, counts binary")
    found = summaries.repartitionById(1 << dealt, "part").mapInArrow(merge, "part int, bits binary").collect()
    bits = np.zeros((1 << dealt, 1 << (table - dealt - 3)), np.uint8)
    for part, row in found:
        bits[part] = np.frombuffer(row, np.uint8)
    return bits.reshape(-1)


def _dealt(hashes: np.ndarray, dealt: int) -> pa.RecordBatch:
    """One row per summary: the 32 bits that follow the number of the summary, and their counts."""
    hashes = np.sort(hashes >> np.uint64(32 - dealt))
    new = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    counts = np.diff(np.r_[new, len(hashes)])
    hashes = hashes[new]
    borders = np.searchsorted(hashes, np.arange((1 << dealt) + 1, dtype=np.uint64) << np.uint64(32))
    rows = []
    for part, (start, end) in enumerate(zip(borders[:-1], borders[1:])):
        keys, times = hashes[start:end].astype(np.uint32), counts[start:end]
        rows.append((part, keys[times == 1].tobytes(), keys[times > 1].tobytes(), times[times > 1].tobytes()))
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["part", "once", "often", "counts"])


def _count(survivors, longest: int):
    """Counts of all surviving runs, and of all words of a language with size 0.

    A task adds up the counts of its texts and deals the phrases into parts,
    each of which travels as one row with a table of counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _added_up(map(lambda b: pa.Table.from_batches([b]), slices(batches)), COLLECTED // 2):
            table = table.sort_by("part")
            ends = np.searchsorted(table.column("part").to_numpy(), np.arange(COUNT_PARTS + 1))
            parts = np.flatnonzero(np.diff(ends))
            tables = [_packed(table.slice(ends[k], ends[k + 1] - ends[k])) for k in parts]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(tables, pa.binary())], ["part", "counts"])

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, languages in _runs(batches):
            firsts, hashes, sizes = [], [], []
            for size in range(1, longest + 1):
                first, found = runs.hashes(size)
                kept = _found(survivors[size > 2].value, found)
                firsts.append(first[kept])
                hashes.append(found[kept])
                sizes.append(np.full(len(firsts[-1]), size))
            first, found, size = map(np.concatenate, (firsts, hashes, sizes))
            order = np.argsort(found, kind="stable")
            found = found[order]
            new = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][:len(found)])
            one = order[new]
            words = np.bincount(runs.text, minlength=len(languages))
            part = np.r_[found[new], _language_seeds(languages)] >> np.uint64(56)
            yield pa.RecordBatch.from_arrays([
                pa.array(part.astype(np.int32)),
                pa.concat_arrays([languages.take(pa.array(runs.text[first[one]])), languages]),
                pa.array(np.r_[size[one], np.zeros(len(words), np.int64)].astype(np.int32)),
                pa.concat_arrays([runs.phrases(first[one], size[one]), pa.array([""] * len(words))]),
                pa.array(np.r_[np.diff(np.r_[new, len(found)]), words].astype(np.int64))],
                ["part", "lang", "size", "phrase", "f"])
    return run


def _added_up(tables: Iterator[pa.Table], most: int | None = None) -> Iterator[pa.Table]:
    """The sums of equal phrases; in several tables if more than ``most`` phrases differ."""
    keys = ["part", "lang", "size", "phrase"]

    def total() -> pa.Table:
        added = pa.concat_tables(waiting).group_by(keys).aggregate([("f", "sum")])
        return added.select([*keys, "f_sum"]).rename_columns([*keys, "f"])

    waiting, number, limit = [], 0, COLLECTED
    for table in tables:
        waiting.append(table)
        number += table.num_rows
        if number >= limit:
            waiting = [total()]
            number = waiting[0].num_rows
            limit = max(COLLECTED, 2 * number)
            if most is not None and number > most:
                yield waiting[0]
                waiting, number, limit = [], 0, COLLECTED
    if number:
        yield total()


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts that all tasks made for the phrases of a part."""
    tables = (pa.ipc.open_stream(data.as_buffer()).read_all() for batch in batches for data in batch.column("counts"))
    for table in _added_up(tables):
        yield from table.drop_columns("part").to_batches(max_chunksize=100_000)


def frequent_phrases(docs: DataFrame, threshold: int = 100, longest: int = 5) -> DataFrame:
    """Exact counts of all runs of up to ``longest`` words that occur ``threshold`` times.

    Returns ``lang``, ``size`` (words), ``phrase`` and ``f``. One row per
    language has size 0, an empty phrase and the number of all its words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    # A text has at most as many words and pairs as bytes.
    mass = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pairs = spark.sparkContext.broadcast(frequent_hashes(texts, [1, 2], threshold, mass))
    longer = spark.sparkContext.broadcast(
        frequent_hashes(texts, list(range(3, longest + 1)), threshold, 2 * mass, pairs))
    counted = texts.mapInArrow(_count((pairs, longer), longest), "part int, counts binary")
    totals = counted.repartitionById(COUNT_PARTS, "part").mapInArrow(
        _merge_counts, "lang string, size int, phrase string, f long")
    return totals.where(
        (F.col("f") >= threshold) | ((F.col("size") == 0) & (F.col("f") > 0)))


def _part(first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def mine_collocations(docs: DataFrame, threshold: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    A phrase has two to ``longest`` words and occurs ``threshold`` times or
    more, overlaps included. Cut into two parts that occur l and r times, it
    scores 1000 * a * n / (l * r), rounded down, with a its own count and n
    the words of the language; its weakest cut counts. A phrase that never
    occurs outside a longer one is left out. Texts without a language are
    language ``und``; null texts have no words, and repeated rows count
    repeatedly. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``.
    """
    spark = docs.sparkSession
    counts = materialize(frequent_phrases(docs, threshold, longest), run_path(spark, "phrase-counts"))
    phrases = counts.where("size > 0").select("lang", "phrase", "f")
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    found = counts.where("size > 1").withColumnRenamed("f", "a")

    # What holds for a phrase two words longer also holds for the one in between.
    inner = found.where("size > 2").select(
        "lang", F.explode(F.array(_part(1, F.col("size") - 1), _part(2, F.col("size") - 1))).alias("phrase"), "a")
    covers = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = found.join(covers, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")

    cuts = apart.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size")).alias("right"))
    cuts = (cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
            .withColumn("share", F.pmod(F.hash("phrase"), F.lit(SHARES)))
            .join(totals.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))), ["lang", "share"]))
    # Decimals, as the products outgrow 64 bits; DIV rounds down exactly.
    score = F.expr("(CAST(1000 * a AS DECIMAL(19)) * CAST(n AS DECIMAL(19))) "
                   "DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
