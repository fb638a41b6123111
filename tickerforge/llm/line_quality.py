"""Quality rules for documents, with the frequency of lines per host.

A line that stands in many documents of one host is boilerplate: a menu, a
licence, a footer. Such lines are removed, and a document that consists
mostly of them is rejected.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerforge.llm.batches import find_words, mix, text_slices, windows
from tickerforge.session import materialize, run_path, ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]")
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A line is boilerplate in more than this many of its host's documents, or in more than this share of them.
MAX_LINE_DOCUMENTS = 20
# Shorter lines repeat by chance where a host has many documents, so only their share counts.
MIN_LINE_CHARACTERS = 16
MAX_LINE_PERCENT = 10
# Two documents that share a line may quote each other, so the share counts only from this many on.
MIN_LINE_DOCUMENTS = 3
# A document is depleted if lines above the share limit make up more than this share of its words, or if no line is left.
MAX_REMOVED_PERCENT = 60

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_repeat_words", "n_dup_lines"]


def judge_documents(docs: DataFrame, host: str = "source", max_line_percent: float = MAX_LINE_PERCENT,
                    max_line_documents: int = MAX_LINE_DOCUMENTS,
                    max_removed_percent: float = MAX_REMOVED_PERCENT) -> DataFrame:
    """Measure every text, find its boilerplate lines and give a verdict.

    Returns one row per input row: ``doc_id``, ``text_key`` (hash of the
    text), the measures ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_repeat_words``, ``n_dup_lines``, ``removed_lines`` (hashes of the
    normalised lines to cut), ``removed_words``, ``base_failed`` and ``kept``.

    A line is boilerplate if it is long enough not to repeat by chance and
    more than ``max_line_documents`` documents of its host have it, however
    large the host is. Any line is, if at least three and more than
    ``max_line_percent`` of them do, however small it is. Both kinds are cut,
    but only the second kind and the loss of every line deplete a document:
    in a large host, short clean texts consist of lines of the first kind.

    Lines are compared in lower case with single spaces. Documents of a host
    with equal texts count once. One document keeps each boilerplate line, so
    its content is never lost: the first (smallest ``doc_id``) of those that
    pass the base rules and cannot be depleted or, if there is none, the first
    that passes the base rules, which is then not rejected as depleted. A line
    that no document with it can keep stands in rejected documents only. A null
    text counts as empty and fails; null hosts form one host.
    """
    spark = docs.sparkSession
    ship_package(spark)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    measured = materialize(
        docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                    F.xxhash64("text").alias("text_key"), "text")
        .mapInArrow(_measure, "doc_id long, host string, text_key long, "
                    + ", ".join(f"{m} long" for m in _MEASURES)
                    + ", lines array<struct<line: long, words: long, long_line: boolean>>")
        .withColumn("base_failed", base_failed),
        run_path(spark, "measured-documents"))

    lines = measured.select("host", "text_key", F.inline("lines"))
    counts = lines.groupBy("host", "line").agg(F.countDistinct("text_key").alias("documents"),
                                               F.first("long_line").alias("long_line"))
    hosts = measured.groupBy("host").agg(F.countDistinct("text_key").alias("host_documents"))
    many = F.col("long_line") & (F.col("documents") > max_line_documents)
    large_share = (F.col("documents") >= MIN_LINE_DOCUMENTS) & (
        F.col("documents") * 100 > F.col("host_documents") * max_line_percent)
    frequent = (counts.where(many | (F.col("documents") >= MIN_LINE_DOCUMENTS)).join(hosts, "host")
                .where(many | large_share).select("host", "line", large_share.alias("typical")))

    def words(found: str, typical: bool = False) -> Column:
        return F.aggregate(found, F.lit(0).cast("long"),
                           lambda total, x: total + F.when(x["typical"] | F.lit(not typical), x["words"]).otherwise(0))

    def depleted(found: str) -> Column:
        return (words(found, typical=True) * 100 > F.col("n_words") * max_removed_percent) | (
            F.size(found) == F.col("n_lines"))

    document = ["doc_id", "host", "text_key"]
    sizes = ["n_words", "n_lines", "base_failed"]
    measured = measured.withColumn("n_lines", F.size("lines"))
    marked = materialize(
        measured.select(*document, *sizes, F.inline("lines")).join(frequent, ["host", "line"])
        .groupBy(*document, *sizes).agg(F.collect_set(F.struct("line", "words", "typical")).alias("found")),
        run_path(spark, "boilerplate-lines"))
    keepers = (marked.where(~F.col("base_failed"))
               .select("host", F.struct(depleted("found").alias("at_risk"), "doc_id", "text_key").alias("place"),
                       F.inline("found"))
               .groupBy("host", "line").agg(F.min("place").alias("place"))
               .groupBy("place.doc_id", "host", "place.text_key").agg(F.collect_list("line").alias("own_lines")))
    removed = marked.join(keepers, document, "left").select(
        *document, F.col("own_lines").isNotNull().alias("keeper"),
        F.filter("found", lambda x: ~F.array_contains(F.coalesce("own_lines", F.array().cast("array<long>")), x["line"]))
        .alias("removed"))
    return (measured.drop("lines").join(removed, document, "left")
            .select("doc_id", "text_key", *_MEASURES,
                    F.coalesce("removed.line", F.array().cast("array<long>")).alias("removed_lines"),
                    F.coalesce(words("removed"), F.lit(0)).alias("removed_words"), "base_failed",
                    (~F.col("base_failed") & (F.coalesce("keeper", F.lit(False)) | ~F.coalesce(depleted("removed"), F.lit(False))))
                    .alias("kept")))


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """Drop rejected documents and cut boilerplate lines out of the others.

    Keeps the columns of ``docs``; ``n_chars``, where there is one, is
    brought up to date. ``limits`` are those of ``judge_documents``.
    """
    verdicts = (judge_documents(docs, **limits).where("kept").select(
        F.struct("doc_id", "text_key").alias("key"), "removed_lines").dropDuplicates(["key"]))
    # The input travels as one column, so that none of its names can clash.
    rows = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"),
                       F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"))
    kept = rows.join(verdicts, "key").select("row", "removed_lines")
    cut = kept.mapInArrow(_cut_lines, kept.select("row").schema).select("row.*")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else cut


def line_hash(line: str) -> int:
    """Hash of a line in lower case with single spaces."""
    normal = " ".join(line.lower().split())
    return int.from_bytes(hashlib.blake2b(normal.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _measure(batches):
    for batch in batches:
        counts = [np.concatenate(parts) if parts else np.zeros(0, np.int64)
                  for parts in zip(*(_count(data, bounds) for _, data, bounds in text_slices(batch.column("text"))))]
        repeated_lines, lines = [], []
        for text in batch.column("text").to_pylist():
            with_words = [line for line in (text or "").split("\n") if WORD.search(line)]
            different = set(with_words)
            repeated_lines.append(len(with_words) - len(different))
            found = {}
            for line in with_words:
                key, words = line_hash(line), line.split()
                long_line = sum(map(len, words)) + len(words) > MIN_LINE_CHARACTERS
                found[key] = found.get(key, (0,))[0] + len(words), long_line
            lines.append([{"line": k, "words": n, "long_line": long} for k, (n, long) in found.items()])
        columns = dict(zip(_MEASURES, counts or [[]] * 4)) | {"n_dup_lines": repeated_lines}
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), batch.column("host"), batch.column("text_key"),
             *(pa.array(columns[m], pa.int64()) for m in _MEASURES),
             pa.array(lines, pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64()), ("long_line", pa.bool_())])))],
            ["doc_id", "host", "text_key", *_MEASURES, "lines"])


def _count(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words, their characters, symbols and repeated words of every text."""
    def per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks)])
        return total[at[1:]] - total[at[:-1]]

    words = find_words(data, bounds)
    characters = (data & 0xC0) != 0x80
    spaces = np.isin(data, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))
    repeated = np.zeros(len(words.starts) + 1, np.int64)
    if len(words.starts) >= WINDOW:
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
        inside = text[:len(text) - WINDOW + 1] == text[WINDOW - 1:]
        keys = windows(words.hashes, WINDOW) ^ mix(text[:len(inside)])
        ordered = np.sort(keys[inside])
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            found = np.flatnonzero(inside & np.isin(keys, np.unique(twice)))
            np.add.at(repeated, found, 1)
            np.add.at(repeated, found + WINDOW, -1)
    return (np.diff(words.first), per_text(characters & ~spaces, bounds), per_text(SYMBOLS[data], bounds),
            per_text(np.cumsum(repeated)[:-1] > 0, words.first))


def _cut_lines(batches):
    for batch in batches:
        rows = pa.RecordBatch.from_struct_array(batch.column("row"))
        texts = rows.column("text").to_pylist()
        for row, removed in enumerate(batch.column("removed_lines").to_pylist()):
            if removed:
                cut = set(removed)
                texts[row] = "\n".join(x for x in texts[row].split("\n") if not WORD.search(x) or line_hash(x) not in cut)
        at = rows.schema.get_field_index("text")
        rows = rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))
        yield pa.RecordBatch.from_arrays([rows.to_struct_array()], ["row"])
