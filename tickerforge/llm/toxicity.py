"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target, negation, report or other.
Three transducers pass the symbols on with a factor each. One raises what is
aimed at a target, one lowers what is negated, one lowers what is reported
speech. They are composed into one, which runs over each clause that holds an
insult or a threat. The insult stems, their weights and the curve from the
sum of all clauses to a probability are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerforge.llm.numbering import in_share
from tickerforge.session import materialize, run_path, ship_package

# Function words of English, German, French and Spanish.
TARGETS = "you your yours u du dich dir ihr euch dein tu toi vous ton votre te tú ti usted ustedes vosotros".split()
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie niemals pas jamais aucun nunca jamás tampoco".split()
REPORTS = "said says wrote quoted claimed sagte schrieb behauptete dit écrit affirmait dijo escribió afirmó".split()
# Verb stems with the endings that they take.
THREATS = {
    "kill hurt destroy murder": " s ed ing",
    "töt umbring verletz": "en e est st t et te ten end",
    "tu bless": "er e es ons ez ent é ée és ant erai era erons eront",
    "détrui": "re t s sons sez sent sant rai ra rons ront",
    "mat": "ar o a as an amos ó aron ado ando aré ará aremos arán",
    "her destru": "ir ido iendo iré irá iremos irán",
}
# In the unit of the learned weights: log of a likelihood ratio.
THREAT_WEIGHT = 1.0

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
# What follows a colon may be what someone said, so a clause goes on there.
CLAUSE_END = re.compile(r"[.!?;\n]")
SYMBOLS = ("insult", "threat", "target", "negation", "report", "other")
SHORTEST_STEM = 4
LETTERS = [chr(c) for c in range(0x250) if chr(c).islower()]


def threat_words() -> list[str]:
    """Every form of the threatening verbs."""
    return [stem + ending for stems, endings in THREATS.items() for stem in stems.split()
            for ending in endings.split(" ")]


class Transducer(NamedTuple):
    """``arcs[state, symbol]`` is the next state, the symbol passed on and a factor."""

    start: object
    arcs: dict

    def compose(self, after: Transducer) -> Transducer:
        """The transducer that passes the output of this one to ``after``."""
        start = (self.start, after.start)
        arcs, open_states = {}, [start]
        while open_states:
            state = open_states.pop()
            for symbol in SYMBOLS:
                if (state, symbol) in arcs:
                    continue
                first, passed, factor = self.arcs[state[0], symbol]
                second, result, more = after.arcs[state[1], passed]
                arcs[state, symbol] = ((first, second), result, factor * more)
                open_states.append((first, second))
        return Transducer(start, arcs)


def scope(opener: str, reach: int, factor: float) -> Transducer:
    """Multiply insults and threats up to ``reach`` words after ``opener``."""
    arcs = {}
    for left in range(reach + 1):
        for symbol in SYMBOLS:
            weighted = left and symbol in ("insult", "threat")
            arcs[left, symbol] = (reach if symbol == opener else max(0, left - 1), symbol, factor if weighted else 1.0)
    return Transducer(0, arcs)


GRAMMAR = scope("target", 4, 1.5).compose(scope("negation", 2, 0.4)).compose(scope("report", 12, 0.6))


class ToxicityModel(NamedTuple):
    """Weights of insult stems and of (1, evidence, log of the text length)."""

    insults: dict[str, float]
    curve: tuple[float, float, float]


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000) -> ToxicityModel:
    """Fit the lexicon and the curve to ``labels`` (``doc_id``, ``toxic``).

    Uses about ``max_documents`` labelled rows at most, chosen by a hash of
    ``doc_id``. Without labelled documents of both kinds nothing scores high.
    """
    ship_package(docs.sparkSession)
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = known.where(in_share("doc_id", share))
    sample = materialize(docs.select("doc_id", "text").join(chosen, "doc_id"),
                         run_path(docs.sparkSession, "labelled-texts"))
    insults = learn_insults(sample)
    rows = sample.mapInArrow(_evidence(insults), "evidence double, size double, toxic int").toArrow()
    evidence, size, toxic = (rows.column(c).to_numpy().astype(float) for c in ("evidence", "size", "toxic"))
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(insults, (-5.0, 1.0, 0.0))
    return ToxicityModel(insults, fit_curve(evidence, size, toxic))


def fit_curve(evidence: np.ndarray, size: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a small penalty on all weights."""
    inputs = np.stack([np.ones_like(evidence), evidence, size], axis=1)
    weights = np.zeros(3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - toxic) + 0.1 * weights
        curvature = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(3)
        weights -= np.clip(np.linalg.solve(curvature, slope), -2, 2)
    return tuple(weights.tolist())


def learn_insults(sample: DataFrame, least_documents: int = 5, least_precision: float = 0.5) -> dict[str, float]:
    """Word stems that mark toxic documents, with the log of their likelihood ratio.

    A stem needs ``least_documents`` toxic documents in which different words
    follow it, so that copies of one document count once.
    """
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    words = sample.mapInArrow(_words_in_context, "word string, follower long, toxic int").distinct()
    counted = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    stems = (counted.withColumn("size", F.explode(F.sequence(F.lit(SHORTEST_STEM), F.length("word"))))
             .groupBy(F.expr("left(word, size)").alias("stem"))
             .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
             .where((F.col("toxic") >= least_documents) & (F.col("toxic") >= least_precision * F.col("all"))))
    found = {row["stem"]: (row["toxic"], row["all"] - row["toxic"]) for row in stems.collect()}
    lexicon = {}
    for stem in sorted(found, key=len):
        if any(stem[:k] in lexicon for k in range(SHORTEST_STEM, len(stem))):
            continue
        # A longer stem that covers nearly all of this one says the same more exactly.
        while longer := [s for s in (stem + c for c in LETTERS) if s in found and found[s][0] >= 0.95 * found[stem][0]]:
            stem = longer[0]
        toxic, clean = found[stem]
        lexicon[stem] = math.log((toxic + 0.5) / (sizes.get(1, 0) + 1) / ((clean + 0.5) / (sizes.get(0, 0) + 1)))
    return {stem: weight for stem, weight in lexicon.items() if weight > 0}


def _evidence(insults: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(insults)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([scorer.evidence(t) for t in texts], pa.float64()),
                 pa.array([math.log1p(len(t)) for t in texts], pa.float64()), batch.column("toxic").cast(pa.int32())],
                ["evidence", "size", "toxic"])
    return run


def _words_in_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first use of every word of a text, with a hash of the word after it."""
    for batch in batches:
        rows = set()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = WORD.findall((text or "").lower())
            first = dict(zip(reversed(words), reversed([*words[1:], ""])))
            rows.update((word, _text_hash(after), int(toxic)) for word, after in first.items() if len(word) >= SHORTEST_STEM)
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int32()))], ["word", "follower", "toxic"])


def _text_hash(word: str) -> int:
    return int.from_bytes(word.encode()[:7], "little")


class Scorer:
    """Scores texts with a lexicon of insult stems and the grammar."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.sizes = sorted({len(s) for s in insults})
        threats = threat_words()
        self.kinds = {w: kind for kind, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS),
                                                  ("threat", threats)) for w in words}
        automaton = ahocorasick.Automaton()
        for word in (*insults, *threats):
            automaton.add_word(word, len(word))
        automaton.make_automaton()
        self.matches = automaton.iter

    def read(self, word: str) -> tuple[str, float]:
        """Symbol and weight of a word."""
        kind = self.kinds.get(word)
        if kind:
            return kind, THREAT_WEIGHT if kind == "threat" else 0.0
        for size in self.sizes:
            weight = self.insults.get(word[:size])
            if weight:
                return "insult", weight
        return "other", 0.0

    def clause(self, words: list[str]) -> float:
        """Sum of the weighted insults and threats of one clause."""
        state, total = GRAMMAR.start, 0.0
        for word in words:
            symbol, weight = self.read(word)
            state, _, factor = GRAMMAR.arcs[state, symbol]
            total += weight * factor
        return total

    def evidence(self, text: str) -> float:
        """Sum over the clauses that hold an insult or a threat."""
        text = text.lower()
        total, done = 0.0, 0
        for last, size in self.matches(text):
            at = last - size + 1
            if at < done or at and text[at - 1].isalpha():
                continue
            start = done
            for end in CLAUSE_END.finditer(text, done, at):
                start = end.end()
            end = CLAUSE_END.search(text, at)
            done = end.end() if end else len(text)
            total += self.clause(WORD.findall(text, start, done))
        return total


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text: ``doc_id``, ``score`` (0 to 1) and ``predicted``.

    One row per input row; ``predicted`` is 1 from a score of 0.5 on. A null
    or empty text scores like any text without insults or threats.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scorer = Scorer(model.insults)
        for batch in batches:
            inputs = np.array([(1.0, scorer.evidence(text), math.log1p(len(text))) for text in
                               (value.as_py() or "" for value in batch.column("text"))]).reshape(-1, 3)
            scores = 1 / (1 + np.exp(-np.clip(inputs @ np.array(model.curve), -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
