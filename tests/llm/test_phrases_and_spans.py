import collections
import os
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickerforge.llm import line_quality
from tickerforge.llm.alignment import align_tokens, score_links
from tickerforge.llm.collocations import Summary, _count, _merge_counts, mine_collocations
from tickerforge.llm.language_spans import train_language_model
from tickerforge.llm.numbering import in_share
from tickerforge.llm.personal_data import KINDS, STRICT, _examples, find_personal_data, learn_personal_data, running_totals
from tickerforge.llm.prefix_counts import byte_letters
from tickerforge.session import materialize, run_path

ODD = [None, "", " \n\t", "one", "x" * 50_000, "a, b; c"]


def _phrases_by_loop(rows, threshold):
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        inside = {p[i:i + m] for p, a in found.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                  if a >= f[p[i:i + m]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:20], 1)]
    return sorted(result)


def test_a_task_passes_each_phrase_on_once():
    everything = SimpleNamespace(value=np.full(1 << 13, 255, np.uint8))
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "und"]), pa.array(["One two three", "one, two"])], ["lang", "text"])
    sent = list(_count((everything, everything), 3)(iter([batch] * 50)))
    parts = [part for rows in sent for part in rows.column("part").to_pylist()]
    assert len(parts) == len(set(parts)) <= 10
    counts = pa.Table.from_batches(_merge_counts(iter(sent * 2))).to_pylist()
    assert {(r["lang"], r["phrase"]): r["f"] for r in counts} == {
        ("en", ""): 300, ("en", "one"): 100, ("en", "two"): 100, ("en", "three"): 100, ("en", "one two"): 100,
        ("en", "two three"): 100, ("en", "one two three"): 100, ("und", ""): 200, ("und", "one"): 100, ("und", "two"): 100}


def test_phrases_equal_a_plain_loop(spark):
    rng = random.Random(1)
    words = ["alpha", "Beta", "beta", "é", "gamma", "delta,", "eps.", "z\tz", "q  r"]
    rows = [(lang, " ".join(rng.choices(words, [9, 8, 7, 6, 5, 4, 3, 2, 1], k=60))) for lang in ["en", None, "fr"] for _ in range(40)]
    rows += [("en", text) for text in ODD] + [("en", "a a a a a a")] * 9
    docs = spark.createDataFrame(rows, "lang string, text string").withColumnRenamed("lang", "lang")
    got = sorted(map(tuple, mine_collocations(docs, threshold=12, top=20).collect()))
    assert got == _phrases_by_loop(rows, 12) and len(got) > 30
    assert mine_collocations(docs.limit(0)).count() == 0


def test_summary_never_loses_a_frequent_key():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 100_000, 60_000).astype(np.uint32)
    keys[rng.choice(len(keys), 900, replace=False)] = np.repeat(np.arange(9, dtype=np.uint32), 100)
    for counters in (8, 700):
        summary = Summary(threshold=100, counters=counters)
        for part in np.split(keys, 30):
            summary.merge(part, np.ones(len(part), np.int64))
        assert set(range(9)) <= set(summary.survivors().tolist())
    assert len(summary.keys) <= 700 < len(np.unique(keys)), "enough counters stay as they are"


def test_alignment_equals_a_plain_loop(spark, tokenizers):
    paths = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = [*ODD, "Unaligned tokenization, isn't it?", "日本語 😀", "<s> a</s><|endoftext|>", "a▁b", " two  spaces ", "tokenization it"]
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    letters = byte_letters()
    expected, counts = {}, collections.Counter()
    for i, text in enumerate(texts):
        whole = f" {text}".encode() if text else b""
        sides = []
        for ids, spell in ((a.encode(f" {text}").ids, lambda t: bytes(letters[c] for c in a.id_to_token(t))),
                           (b.encode(text or ""), lambda t: bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t)
                            else b.id_to_piece(t).replace("▁", " ").encode())) if text else ():
            sides.append([(t, spell(t)) for t in ids])
        if not text or any(b"".join(s for _, s in side) != whole for side in sides):
            expected[i] = (0, 0, "", [])
            continue
        ends = [dict(zip(np.cumsum([len(s) for _, s in side]).tolist(), range(len(side)))) for side in sides]
        groups, links, last = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            at = ends[0][end] + 1, ends[1][end] + 1
            groups.append("|".join(",".join(str(t) for t, _ in side[x:y]) for side, x, y in zip(sides, last, at)))
            links.append((sides[0][at[0] - 1][0], sides[1][at[1] - 1][0]))
            last = at
        counts.update(links)
        expected[i] = (len(sides[0]), len(sides[1]), ";".join(groups), links)
    best = collections.Counter()
    for (_, right), n in counts.items():
        best[right] = max(best[right], n)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    aligned = materialize(align_tokens(docs, *paths), run_path(spark, "test-alignment"))
    for row in score_links(aligned).collect():
        n_a, n_b, groups, links = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.groups, row.n_links) == (n_a, n_b, groups, len(links))
        # Every token after the first starts one more overlap, unless both sides start one.
        assert row.n_overlaps == (n_a + n_b - row.n_groups if n_a else 0)
        assert row.n_best == sum(counts[p] == best[p[1]] for p in links) and row.count_sum == sum(counts[p] for p in links)
    assert score_links(aligned.limit(0)).count() == 0


def _luhn(digits):
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _strict_by_loop(text):
    spans = []
    for kind in KINDS:
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(spans)


def test_personal_data(spark):
    """All personal data here is made up for the test."""
    rng = random.Random(3)
    texts = [*ODD, "a.b@c.de_f@g.h.i @x.y a@b", "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.4", "é +1 (555) 010-9999, +12 3", "4111 1111-1111 1111 0",
             "4111111111111111", "1 " * 3000 + "+49 30 123456", "9" * 3000, "a." * 3000 + "@b.c", "😀x@y.zz 1.1.1.1x"]
    texts += ["".join(rng.choices("12.3+4 ()-@ab", k=60)) for _ in range(150)]
    for _ in range(90):
        texts.append(f"call me at +1 (555) {rng.randint(100, 999)}-{rng.randint(1000, 9999)} today or write n{rng.randint(0, 99)}@mail.example")
        texts.append(f"token x{rng.randint(10 ** 8, 10 ** 9)}f and y{rng.randint(10 ** 7, 10 ** 8)}c")
    texts += ["call me at (555) 987-6543 today", "token x987654321f and", "write jo (at) mail (dot) example"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    model = learn_personal_data(docs)
    got = {r.doc_id: r for r in find_personal_data(docs, model).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].strict_spans == _strict_by_loop(text), text
        assert set(filter(None, got[i].strict_spans.split(","))) <= set(got[i].spans.split(","))
    last = len(texts) - 1
    assert got[last - 2].spans == "phone:11:25" and got[last - 1].spans == "" and got[last].spans == "email:6:32"
    assert learn_personal_data(docs.limit(0)) is None and find_personal_data(docs.limit(0), model).count() == 0


def test_running_totals_of_long_arrays(spark):
    from pyspark.sql import functions as F
    numbers = F.transform(F.sequence(F.lit(1), F.col("id") * 700 + 1), lambda x: x.cast("long"))
    for row in spark.range(4).select(numbers.alias("x"), running_totals(numbers).alias("total")).collect():
        assert row.total == np.cumsum(row.x).tolist()


def test_tiny_samples_still_find_rows(spark):
    ids = spark.range(3_000_000)
    assert 0 < ids.where(in_share("id", 3e-6)).count() < 40
    docs = spark.createDataFrame([(i, "some words", "en") for i in range(9)], "doc_id long, text string, lang string")
    with pytest.raises(ValueError, match="out of 9 labelled"):
        train_language_model(docs, max_documents=0)


def test_clashing_columns_pass_the_quality_stage(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(1, text, "s", 5, 6, 7)], "doc_id long, text string, source string, _id int, row int, key int")
    assert [tuple(r) for r in line_quality.clean_documents(docs).collect()] == [(1, text, "s", 5, 6, 7)]
    assert set(STRICT) == set(KINDS)


def test_personal_data_is_learned_from_every_document(spark):
    """All personal data here is made up for the test."""
    docs = spark.range(130_000).selectExpr("id AS doc_id", """CASE id % 4000
        WHEN 0 THEN concat('call +1 (555) 010-', 1000 + id div 4000)
        WHEN 1 THEN concat('token x98765', 1000 + id div 4000, 'f') ELSE 'plain' END AS text""")
    found = {r.label: r["count"] for r in _examples(docs).where("NOT aside").groupBy("label").count().collect()}
    assert learn_personal_data(docs, rounds=1, least=min(found[0.0], found[1.0])) is not None
