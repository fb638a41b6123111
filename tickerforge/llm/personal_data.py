"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is written by the book. Loose patterns then propose
spans around everything similar in the rest of the text, several for one place,
and boosted trees choose among them by format and context.

The trees learn from the corpus itself. Strict finds are the examples, also in
other common spellings. Counter-examples are proposals that are part of a
longer word or code, look like a date, or follow a sign such as a currency.
Other proposals are neither: a card number with a wrong check digit may well
be a slip of the pen. Per kind, the threshold is the lowest score that keeps the wanted
precision on texts set aside.

Everything is a column expression on one row, the trees included. Judging a
corpus therefore moves no text between machines.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerforge.session import materialize, run_path, shared_dir

# In the order in which spans are reported.
KINDS = ["email", "ip", "card", "phone"]
# Quantifiers are possessive and starts are fixed, so that no text takes more than linear time.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_AT = r"(?:\x20?[(\[]at[)\]]\x20?|\x20?@\x20?)"
_DOT = r"(?:\x20?[(\[]dot[)\]]\x20?|\x20dot\x20|\.)"
# Addresses with spelled-out signs or letters beyond ASCII, and seven digits or more.
LOOSE = {
    "address": rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++(?:{_AT}[\p{{L}}\p{{N}}-]++(?:{_DOT}[\p{{L}}\p{{N}}-]++)++"
               r"|\x20at\x20[\p{L}\p{N}-]++(?:\x20dot\x20[\p{L}\p{N}-]++)++)",
    "number": r"(?<![0-9])[+(]{0,2}[0-9](?:[\x20()./-]{0,3}[0-9]){6,}+(?![\p{L}\p{N}._%+-]*+\x20?(?:@|[(\[]?at\b))",
}
# Every match contains one of these; most texts have none and are not searched.
HINTS = {STRICT["email"]: ["@"], STRICT["phone"]: ["+"], LOOSE["address"]: ["@", "at)", "at]", " dot "]}
CUES = {
    "address": r"(?i)e-?mail|contact|write|kontakt|correo|courriel",
    "number": r"(?i)\b(?:tel|phone|call|fax|mobile|cell|whatsapp|telefon|handy|anruf|llam|appel|portable)",
    "payment": r"(?i)card|visa|master|amex|credit|karte|tarjeta|carte",
    "other": r"(?i)(?:\b(?:no|nr|id|isbn|version|order|invoice|art)\b[.:#\s]*|[$€£#=\"])$",
}
JOINED = r"[\p{L}\p{N}_]"
DATE = r"^(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-]|[./-](?:19|20)[0-9]{2}$"
BLOCK = 500
SPAN = "struct<start: bigint, end: bigint, found: string, before: string, after: string>"


class PersonalDataModel(NamedTuple):
    """Boosted trees as (weight, tree) and the lowest accepted score of each kind.

    A tree is a number, or (feature, limit, tree up to the limit, tree above it).
    """

    trees: list[tuple[float, tuple | float]]
    thresholds: dict[str, float]


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computed once however often ``body`` uses it.

    Columns that build on each other would otherwise be copied into one
    another when the plan is optimised, and grow with every step.
    """
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """Sums of the first 1, 2, ... elements of an array of longs that is not empty.

    Summed in blocks, as growing one array by each element takes quadratic time.
    """
    def sums(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")),
                           lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def joined(blocks: Column) -> Column:
        return with_value(sums(F.transform(blocks, lambda block: F.element_at(block, -1))), lambda before: F.flatten(
            F.transform(blocks, lambda block, b: F.transform(
                F.slice(block, 2, BLOCK), lambda total: total + F.get(before, b)))))

    return with_value(numbers, lambda all_numbers: with_value(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(all_numbers) - 1) / BLOCK).cast("int")),
                    lambda b: sums(F.slice(all_numbers, b * BLOCK + 1, BLOCK))), joined))


def _find(text: Column, pattern: str) -> Column:
    """All matches with ``start``, ``end`` (code points), ``found`` and the text ``before`` and ``after``."""
    def spans(found: Column) -> Column:
        return with_value(F.split(text, pattern, -1), lambda around: with_value(
            running_totals(F.transform(found, lambda m, i: (F.length(m) + F.length(F.get(around, i))).cast("long"))),
            lambda ends: F.transform(found, lambda m, i: F.struct(
                (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("found"),
                F.right(F.get(around, i), F.lit(30)).alias("before"),
                F.left(F.get(around, i + 1), F.lit(10)).alias("after")))))

    none = F.array().cast(f"array<{SPAN}>")
    found = with_value(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda found: F.when(F.size(found) > 0, spans(found)).otherwise(none))
    if pattern not in HINTS:
        return found
    return F.when(reduce(Column.__or__, [text.contains(hint) for hint in HINTS[pattern]]), found).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of 13 to 19 digits ends with its right check digit."""
    def worth(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda done, i: done + worth(i))
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def accepted(kind: str, found: Column) -> Column:
    """Whether a match of the strict pattern is valid."""
    if kind == "ip":
        return found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return passes_luhn(_digits(found))
    return F.length(_digits(found)).between(9, 15) if kind == "phone" else F.lit(True)


def _strict_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and per kind an array of valid strict matches."""
    text = F.coalesce("text", F.lit(""))
    found = with_value(text, lambda t: F.struct(*[
        F.filter(_find(t, STRICT[kind]), lambda s: accepted(kind, s["found"])).alias(kind) for kind in KINDS]))
    return docs.select("doc_id", text.alias("text"), found.alias("_strict")).select("doc_id", "text", "_strict.*")


def _without_strict(text: Column) -> Column:
    """The text with a zero character for each one that is in a strict span."""
    def hide(rest: Column, kind: Column) -> Column:
        def hidden(m: Column) -> Column:
            valid = reduce(lambda other, k: F.when(kind["name"] == k, accepted(k, m)).otherwise(other), KINDS, F.lit(False))
            return F.when(valid, F.repeat(F.lit("\0"), F.length(m))).otherwise(m)

        found = F.transform(F.regexp_extract_all(rest, kind["pattern"], F.lit(0)), hidden)
        return F.array_join(F.zip_with(F.split(rest, kind["pattern"], -1), found,
                                       lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    patterns = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(STRICT[k]).alias("pattern")) for k in KINDS])
    return F.aggregate(patterns, text, hide)


def _with_places(rows: DataFrame) -> DataFrame:
    """Add ``places``: for each loose match outside strict spans, an array of proposed spans."""
    some = sum((F.size(kind) for kind in KINDS), F.lit(0)) > 0
    rest = F.when(some, _without_strict(F.col("text"))).otherwise(F.col("text"))
    return rows.withColumn("places", with_value(rest, lambda text: F.concat(
        F.transform(_find(text, LOOSE["address"]), lambda s: F.array(s)),
        F.transform(_find(text, LOOSE["number"]), _proposals))))


def _kind(found: Column) -> Column:
    return F.when(found.rlike(r"\p{L}|@"), "email").when(F.length(_digits(found)) > 12, "card").otherwise("phone")


def _proposals(span: Column) -> Column:
    """A run of digits as a whole, and without its first or its last group."""
    def cut(start: Column | int, size: Column) -> Column:
        found = F.substring(span["found"], start if isinstance(start, Column) else F.lit(start), size)
        first = span["start"] + (start - 1)
        return F.struct(first.cast("long").alias("start"), (first + size).cast("long").alias("end"), found.alias("found"),
                        F.right(F.concat(span["before"], F.left(span["found"], F.lit(0) + start - 1)), F.lit(30)).alias("before"),
                        F.left(F.concat(F.substring(span["found"], F.lit(0) + start + size, F.lit(10)), span["after"]),
                               F.lit(10)).alias("after"))

    length = F.length(span["found"])
    head = F.length(F.regexp_extract(span["found"], r"^[+(]*[0-9]+[^0-9]+", 0))
    tail = F.length(F.regexp_extract(span["found"], r"[^0-9]+[0-9]+$", 0))
    cuts = F.array_distinct(F.array(cut(1, length), cut(head + 1, length - head), cut(1, length - tail)))
    return F.filter(cuts, lambda c: F.length(_digits(c["found"])).between(7, 19))


def _features(span: Column) -> Column:
    """Format and context of a span as numbers."""
    found, digits = span["found"], F.length(_digits(span["found"]))

    def count(pattern: str) -> Column:
        return F.length(found) - F.length(F.regexp_replace(found, pattern, ""))

    values = [digits, F.length(found) - digits, count(r"\x20"), count(r"\."), count("-"), count("[()]"), count("/"),
              count(r"\p{L}"), found.startswith("+"), found.contains("@"),
              F.length(F.regexp_replace(found, "[0-9]+", "0")) - F.length(F.regexp_replace(found, "[0-9]+", "")),
              found.rlike(DATE), span["before"].rlike(f"{JOINED}$"), span["after"].rlike(f"^{JOINED}"),
              span["before"].rlike(r"[0-9][\x20()./-]*$"), span["after"].rlike(r"^[\x20()./-]*[0-9]"),
              *[span["before"].rlike(cue) for cue in CUES.values()]]
    return F.array(*[value.cast("double") for value in values])


def _respelled(kind: str, found: Column) -> list[Column]:
    """The ways in which people also write a strict find."""
    if kind == "email":
        return [F.regexp_replace(F.regexp_replace(found, "@", f" {at} "), r"\.", dot)
                for at, dot in (("(at)", "."), ("(at)", " (dot) "), ("at", " dot "))]
    if kind == "phone":
        return [F.regexp_replace(found, r"^\+[0-9]{1,3}[\x20-]*", ""), F.translate(found, "+()", "")]
    return [F.rtrim(F.regexp_replace(_digits(found), "([0-9]{4})", "$1 "))] if kind == "card" else []


def _examples(docs: DataFrame) -> DataFrame:
    """``kind``, ``label`` (1: personal), ``features`` and ``aside`` (kept for the thresholds)."""
    rows = _with_places(_strict_spans(docs)).withColumn("aside", F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    spans = []
    for kind in KINDS:
        spellings = F.transform(kind, lambda s: F.array(
            s, *[F.struct(s["start"], s["end"], other.alias("found"), s["before"], s["after"])
                 for other in _respelled(kind, s["found"])]))
        spans.append(F.transform(F.flatten(spellings), lambda s: F.struct(
            F.lit(kind).alias("kind"), F.lit(1.0).alias("label"), s.alias("span"))))
    others = F.filter(F.flatten("places"), lambda s: s["before"].rlike(f"{JOINED}$") | s["after"].rlike(f"^{JOINED}")
                      | s["found"].rlike(DATE) | s["before"].rlike(CUES["other"]))
    spans.append(F.transform(others, lambda s: F.struct(
        _kind(s["found"]).alias("kind"), F.lit(0.0).alias("label"), s.alias("span"))))
    return rows.select("aside", F.inline(F.concat(*spans))).select("kind", "label", "aside", _features(F.col("span")).alias("features"))


def _nodes(node) -> tuple | float:
    """A fitted tree as nested tuples."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    return node.split().featureIndex(), float(node.split().threshold()), _nodes(node.leftChild()), _nodes(node.rightChild())


def _score(features: Column, trees: list) -> Column:
    """Probability that the trees give to a span with these features."""
    def value(tree) -> Column:
        if isinstance(tree, float):
            return F.lit(tree)
        feature, limit, low, high = tree
        return F.when(F.get(features, F.lit(feature)) <= limit, value(low)).otherwise(value(high))

    return 1 / (1 + F.exp(-2 * sum((weight * value(tree) for weight, tree in trees), F.lit(0.0))))


def learn_personal_data(docs: DataFrame, precision: float = 0.95, rounds: int = 10,
                        least: int = 20) -> PersonalDataModel | None:
    """Fit the trees and thresholds on the strict finds of all documents.

    None if there are fewer than ``least`` examples or counter-examples; then
    only strict spans are reported.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    examples = materialize(_examples(docs), run_path(spark, "personal-data-examples"))
    counts = {row["label"]: row["count"] for row in examples.where("NOT aside").groupBy("label").count().collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < least:
        return None
    weight = F.when(F.col("label") == 1, counts[0.0] / counts[1.0]).otherwise(1.0)
    fitted = GBTClassifier(featuresCol="vector", weightCol="weight", maxIter=rounds, maxDepth=4, stepSize=0.3, seed=1).fit(
        examples.where("NOT aside").select("label", array_to_vector("features").alias("vector"), weight.alias("weight")))
    trees = [(w, _nodes(tree._java_obj.rootNode())) for w, tree in zip(fitted.treeWeights, fitted.trees)]
    # At most a thousand different scores for each kind.
    scored = examples.where("aside").groupBy("kind", F.floor(_score(F.col("features"), trees) * 1000).alias("score")).agg(
        F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("score")).collect()
    thresholds = {}
    for kind in KINDS:
        right = total = 0
        for row in (row for row in scored if row["kind"] == kind):
            right, total = right + row["right"], total + row["all"]
            if right < precision * total:
                # Just above the scores that bring too many wrong spans.
                thresholds[kind] = max(0.5, thresholds.get(kind, row["score"] / 1000 + 0.001))
            else:
                thresholds.pop(kind, None)
        if total:
            thresholds.setdefault(kind, 0.5)
    return PersonalDataModel(trees, thresholds)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, model: PersonalDataModel | None) -> DataFrame:
    """All personal data of every text.

    Returns one row per input row: ``doc_id``, ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone`` (strict spans), ``strict_spans`` and ``spans``
    with those that the model adds. Spans are ``kind:start:end`` in code
    points, end exclusive, joined by commas. A null text has none.
    """
    rows = _strict_spans(docs)
    strict = F.concat(*[F.transform(kind, lambda s: F.struct(F.lit(i).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
                        for i, kind in enumerate(KINDS)])
    added = F.slice(strict, 1, 0)
    if model:
        rows = _with_places(rows)
        scored = F.transform("places", lambda place: F.transform(
            F.transform(place, lambda s: F.struct(s.alias("span"), _features(s).alias("features"))),
            lambda s: F.struct(_score(s["features"], model.trees).alias("score"), (s["span"]["end"] - s["span"]["start"]).alias("size"),
                               _kind(s["span"]["found"]).alias("kind"), s["span"]["start"].alias("start"), s["span"]["end"].alias("end"))))
        rows = rows.withColumn("best", F.transform(scored, F.array_max))
        least = F.create_map(*[F.lit(x) for kind in KINDS for x in (kind, float(model.thresholds.get(kind, 2)))])

        def selected(s: Column) -> Column:
            return s["score"] >= F.element_at(least, s["kind"])

        added = F.transform(F.filter("best", selected), lambda s: F.struct(
            (F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]) - 1).cast("int").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
                       _joined(strict).alias("strict_spans"), _joined(F.concat(strict, added)).alias("spans"))
