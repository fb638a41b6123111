"""Language identification of texts that may mix languages.

Each word gets a score per language from its character trigrams. The script
of the word narrows the candidates first. A Viterbi pass over the words of a
text, with a penalty for switching, turns the scores into labelled spans.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.llm.batches import text_slices
from tickerforge.llm.numbering import in_share
from tickerforge.session import ship_package

GRAMS = 1 << 16
UNKNOWN = "und"
# First code point of each block and its script; the rest counts as common.
SCRIPTS = [(0x41, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"),
           (0x600, "arabic"), (0x900, "indic"), (0xE00, "thai"), (0x10A0, "georgian"), (0x1100, "hangul"),
           (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
           (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other")]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


class LanguageModel(NamedTuple):
    """``scores[gram, language]`` and which language uses which script."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


class Letters(NamedTuple):
    """Letters of several texts, grouped into words."""

    at: np.ndarray
    grams: np.ndarray
    scripts: np.ndarray
    word_starts: np.ndarray
    first_word: np.ndarray


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: is it a letter, its lower case, its script."""
    characters = [chr(c) for c in range(0x32000)]
    letter = np.array([c.isalpha() for c in characters])
    lower = np.array([ord(low) if len(low := c.lower()) == 1 else ord(c) for c in characters], np.uint32)
    starts = [start for start, _ in SCRIPTS]
    block = np.maximum(np.searchsorted(starts, np.arange(0x32000), "right") - 1, 0)
    return letter, lower, np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.int8)[block]


def find_letters(data: np.ndarray, bounds: np.ndarray) -> Letters:
    letter, lower, script = _tables()
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    points = np.minimum(points, 0x31FFF)
    text_starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    is_letter = letter[points]
    joined = np.zeros(len(points) + 1, bool)
    joined[1:-1] = is_letter[1:] & is_letter[:-1]
    joined[text_starts] = False
    at = np.flatnonzero(is_letter)
    low = np.concatenate([[0], lower[points], [0]]).astype(np.uint32)
    before, after = low[at] * joined[at], low[at + 2] * joined[at + 1]
    grams = before * np.uint32(0x9E3779B1) + low[at + 1] * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)
    word_starts = np.flatnonzero(~joined[at])
    return Letters(at, (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16), script[points[at]],
                   word_starts, np.searchsorted(at[word_starts], text_starts))


def train_language_model(docs: DataFrame, max_documents: int = 20_000) -> LanguageModel:
    """Learn trigram scores from ``text`` and the non-null ``lang``.

    At most about ``max_documents`` rows are used, chosen by a hash of
    ``doc_id``. Without labelled rows the model knows no language; an empty
    sample of existing ones is an error.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where("lang is not null and text is not null")
    n_labelled = labelled.count()
    share = min(1.0, max_documents / max(1, n_labelled))
    sample = labelled.where(in_share("doc_id", share))
    counted = (sample.select("lang", "text").mapInArrow(_count_grams, "lang string, gram int, script int, n long")
               .groupBy("lang", "gram", "script").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counted.column("lang").to_pylist()))
    if not languages and n_labelled and sample.isEmpty():
        raise ValueError(f"no document was chosen out of {n_labelled} labelled ones")
    language = np.array([languages.index(x) for x in counted.column("lang").to_pylist()], int)
    n = counted.column("n").to_numpy()
    counts, scripts = np.zeros((GRAMS, len(languages))), np.zeros((len(SCRIPT_NAMES), len(languages)))
    np.add.at(counts, (counted.column("gram").to_numpy(), language), n)
    np.add.at(scripts, (counted.column("script").to_numpy(), language), n)
    if not languages:
        return LanguageModel([], counts.astype(np.float32), scripts > 0)
    chance = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * GRAMS))
    chance -= chance.mean(axis=1, keepdims=True)
    return LanguageModel(languages, chance.astype(np.float32), scripts > 0.02 * scripts.sum(axis=0))


def _count_grams(batches):
    for batch in batches:
        names = batch.column("lang").to_pylist()
        for row, data, bounds in text_slices(batch.column("text")):
            letters = find_letters(data, bounds)
            per_text = np.diff(np.append(letters.word_starts, len(letters.at))[letters.first_word])
            kinds = sorted(set(names[row:row + len(per_text)]))
            language = np.repeat([kinds.index(x) for x in names[row:row + len(per_text)]], per_text).astype(np.int64)
            keys, n = np.unique((language * 256 + letters.scripts) * GRAMS + letters.grams, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([kinds[k] for k in keys // GRAMS // 256], pa.string()), pa.array(keys % GRAMS, pa.int32()),
                 pa.array(keys // GRAMS % 256, pa.int32()), pa.array(n, pa.int64())], ["lang", "gram", "script", "n"])


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of several texts at once.

    ``first[t]:first[t + 1]`` are the words of text t. Step k handles the k-th
    word of every text that has one; the longest texts come first.
    """
    lengths = np.diff(first)
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    steps = int(lengths.max(initial=0))
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(steps), "right")
    start = np.concatenate([[0], np.cumsum(active)])
    step = np.arange(first[-1]) - np.repeat(first[:-1], lengths)
    place = start[step] + np.repeat(rank, lengths)
    by_step = np.empty_like(scores)
    by_step[place] = scores
    moved, source = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int8)
    value = np.zeros((len(lengths), scores.shape[1]), np.float32)
    final = np.zeros(len(lengths), np.int64)
    for k in range(steps):
        count, span = active[k], slice(start[k], start[k + 1])
        now = value[:count]
        if k:
            source[span] = now.argmax(axis=1)
            jump = now.max(axis=1, keepdims=True) - penalty
            np.greater(jump, now, out=moved[span])
            np.maximum(now, jump, out=now)
        now += by_step[span]
    final = value.argmax(axis=1)
    labels = np.empty(len(scores), np.int64)
    for k in range(steps - 1, -1, -1):
        count, span = active[k], slice(start[k], start[k + 1])
        label = final[:count]
        labels[span] = label
        switched = moved[span][np.arange(count), label]
        final[:count] = np.where(switched, source[span], label)
    return labels[place]


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Label the spans of every text and name its main language.

    Returns one row per input row: ``doc_id``, ``lang_pred`` (the language
    with most letters), ``score`` (its share of the letters) and ``spans``,
    with ``start`` and ``end`` in characters. A text that is null or has no
    letters is ``und`` with score 0 and no spans, as is every text when the
    model knows no language.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        _label(shared, penalty), "doc_id long, lang_pred string, score double, "
        "spans array<struct<start: long, end: long, lang: string>>")


def _label(shared, penalty: float):
    def run(batches):
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            predicted, score, spans = [], [], []
            for _, data, bounds in text_slices(batch.column("text")):
                for winner, share, found in _label_texts(model, penalty, data, bounds):
                    predicted.append(names[winner])
                    score.append(share)
                    spans.append([{"start": a, "end": b, "lang": names[k]} for a, b, k in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(predicted, pa.string()), pa.array(score, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])))],
                ["doc_id", "lang_pred", "score", "spans"])
    return run


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.4, penalty: float = 12.0) -> DataFrame:
    """Drop texts without a main language and set ``lang`` to it in the others.

    Keeps the columns of ``docs``. A document goes if its text is null or has
    no letters, or if its main language has less than ``least_score`` of them.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            labelled = [row for _, data, bounds in text_slices(batch.column("text"))
                        for row in _label_texts(shared.value, penalty, data, bounds)]
            if "lang" in batch.schema.names:
                at = batch.schema.get_field_index("lang")
                names = [*shared.value.languages, UNKNOWN]
                batch = batch.set_column(at, "lang", pa.array([names[k] for k, _, _ in labelled], batch.schema.field(at).type))
            yield batch.filter(pa.array([k >= 0 and share >= least_score for k, share, _ in labelled], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _label_texts(model: LanguageModel, penalty: float, data: np.ndarray, bounds: np.ndarray):
    """(language, share, spans) of every text."""
    texts, kinds = len(bounds) - 1, len(model.languages)
    letters = find_letters(data, bounds)
    if not kinds or not len(letters.at):
        yield from ((-1, 0.0, []) for _ in range(texts))
        return
    scores = np.add.reduceat(model.scores[letters.grams], letters.word_starts, axis=0)
    allowed = model.uses[letters.scripts[letters.word_starts]]
    # A script that no language uses narrows nothing.
    scores[~allowed & allowed.any(axis=1, keepdims=True)] -= 1e4
    labels = best_path(scores, letters.first_word, penalty)

    text = np.repeat(np.arange(texts), np.diff(letters.first_word))
    sizes = np.diff(np.append(letters.word_starts, len(letters.at)))
    held = np.bincount(text * kinds + labels, sizes, texts * kinds).reshape(texts, kinds)
    text_starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    new = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])]))
    begins = letters.at[letters.word_starts[new]] - text_starts[text[new]]
    ends = letters.at[np.append(letters.word_starts[new[1:]], len(letters.at)) - 1] + 1 - text_starts[text[new]]
    cuts = np.searchsorted(text[new], np.arange(texts + 1))
    spans = list(zip(begins.tolist(), ends.tolist(), labels[new].tolist()))
    for row in range(texts):
        total = held[row].sum()
        winner = int(held[row].argmax()) if total else -1
        yield winner, float(held[row][winner] / total) if total else 0.0, spans[cuts[row]:cuts[row + 1]]
