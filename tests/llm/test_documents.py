import collections
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tickerforge.llm.components import connected_components
from tickerforge.llm.jaccard_join import _chain, _index, keep_one_of_each_group, near_duplicate_groups
from tickerforge.llm.language_spans import best_path, identify_languages, keep_identified, train_language_model
from tickerforge.llm.line_quality import clean_documents, judge_documents
from tickerforge.llm.partition_signatures import signatures
from tickerforge.llm.sharding import assign_shards
from tickerforge.llm.toxicity import Scorer, fit_curve, learn_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string"


def _near_copies():
    """Made-up documents: copies with a few changed words, and odd rows."""
    rng = random.Random(1)
    texts = [None, "", " \n", "one", "ONE", "one two", "x y z"]
    for size in (12, 40, 90, 400):
        for _ in range(4):
            base = [f"w{rng.randint(0, 5000)}" for _ in range(size)]
            texts.append(" ".join(base))
            for changes in (0, 1, 1, 2, 4, 9):
                copy = list(base)
                for _ in range(changes):
                    copy[rng.randrange(size)] = f"v{rng.randint(0, 5000)}"
                texts.append(" ".join(copy).upper())
    return texts


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(spark, words, percent):
    texts = _near_copies()
    sets = []
    for text in texts:
        found = WORD.findall((text or "").lower())
        runs = zip(*(found[k:] for k in range(words))) if len(found) >= words else [tuple(found)] * bool(found)
        sets.append(set(runs))
    component, links = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    got = sorted(near_duplicate_groups(docs, words, percent).collect())
    assert [tuple(r) for r in got] == [(i, len(sets[i]), links[i], component[i]) for i in range(len(texts))]
    kept = {r.doc_id for r in keep_one_of_each_group(docs, words, percent).collect()}
    assert kept == set(component)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(2)
    for size in (1, 5, 9, 10, 33, 150, 1000):
        for _ in range(30):
            first = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            second = first.copy()
            # As many differences as the threshold allows.
            removed = (100 - percent) * len(first) // 100
            second = np.delete(second, rng.choice(len(second), removed, replace=False))
            assert len(np.intersect1d(signatures(first, percent), signatures(second, percent)))


def test_signature_index_is_small():
    texts = [t for t in _near_copies() if t and len(t.split()) > 80]
    batches = [pa.RecordBatch.from_arrays([pa.array(texts[k::2])], ["text"]) for k in range(2)]
    entries = list(_index(5, 80, 8)(batches))
    held = sum(len(b) for batch in entries for b in batch.column("nodes").to_pylist()) // 6
    assert held > 4000
    assert sum(batch.nbytes for batch in entries) < 13 * held
    # Both batches hold copies of the same texts.
    assert sum(batch.num_rows for batch in _chain(iter(entries))) > 0


def test_components_equal_union_find(spark):
    rng = random.Random(4)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(220)] + [(400, k) for k in range(401, 440)]
    parent = {n: n for e in edges for n in e}
    for a, b in edges * 10:
        parent[a] = parent[b] = min(parent[a], parent[b])
    while any(parent[n] != parent[parent[n]] for n in parent):
        parent = {n: parent[parent[n]] for n in parent}
    got = connected_components(spark.createDataFrame([*edges, (None, 3), (7, 7)], "a long, b long"))
    loops = {a for a, b in edges if a == b} - {n for a, b in edges if a != b for n in (a, b)}
    assert {r.node: r.component for r in got.collect()} == {n: c for n, c in parent.items() if n not in loops}


def test_quality_measures_and_boilerplate(spark):
    rng = random.Random(6)
    footer = "All rights reserved by the example site"
    rows = [(i, "\n".join([" ".join(f"t{rng.randint(0, 9999)}" for _ in range(30)), footer]), "host") for i in range(40)]
    rows += [(100 + i, f"{footer}\n{footer.upper()}\n" + " ".join(f"u{rng.randint(0, 99)}" for _ in range(7)), "host")
             for i in range(3)]
    rows += [(200, None, None), (201, "", "host"), (202, "a b c d e f g h i " * 9 + "\n#x\n#x", "host")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        windows = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert got[0].kept and not got[0].removed_lines, "the first document keeps the line"
    assert got[1].kept and got[1].removed_words == 7
    assert not got[101].kept and not got[101].base_failed
    cleaned = {r.doc_id: r.text for r in clean_documents(docs).collect()}
    assert footer in cleaned[0] and footer not in cleaned[1] and 101 not in cleaned


def test_a_kept_document_has_every_boilerplate_line(spark):
    """Made-up documents: the first ones with a shared line are rejected or at risk."""
    rng = random.Random(9)

    def prose(size):
        return " ".join(f"t{rng.randint(0, 99999)}" for _ in range(size))

    footer, menu, passage = "all rights reserved", prose(40), [prose(30), prose(30)]
    rows = [(0, footer, "a"), (1, f"{menu}\n{footer}\n{prose(5)}", "a")]
    rows += [(i, f"{prose(90)}\n{menu}\n{footer}", "a") for i in range(2, 40)]
    # Every document of this host consists mostly of the passage, and the first has only half of it.
    rows += [(100, f"{passage[0]}\n{prose(3)}", "b")]
    rows += [(i, "\n".join([*passage, prose(3)]), "b") for i in range(101, 140)]
    docs = spark.createDataFrame(rows, SCHEMA)
    cleaned = {r.doc_id: r.text.split("\n") for r in clean_documents(docs).collect()}
    assert [i for i in cleaned if footer in cleaned[i]] == [2] == [i for i in cleaned if menu in cleaned[i]]
    assert [[i for i in cleaned if part in cleaned[i]] for part in passage] == [[100], [101]]
    assert set(cleaned) == {*range(2, 40), 100, 101}


def test_boilerplate_in_large_and_small_hosts(spark):
    """Made-up documents: 21 of 3000 share a long line, 3 of 6 any line; 2 of 6, 20 of 3000 or 99 with a short one may."""
    def text(i, *lines):
        return "\n".join([" ".join(f"w{i}x{k}" for k in range(30)), *lines])

    rows = [(i, text(i, *["Licensed for any use."] * (i < 21), *["You are welcome here."] * (i < 20), *["so it is"] * (i < 99)), "large") for i in range(3000)]
    notice = " ".join(f"n{k}" for k in range(60))
    rows += [(i, text(i, notice), "large") for i in range(3000, 3030)] + [(3030, notice, "large")]
    rows += [(i, text(i, *["footer"] * (i < 5003), *["quotation"] * (i < 5002)), "small") for i in range(5000, 5006)]
    cleaned = {r.doc_id: r.text.split("\n") for r in clean_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    found = {line: [i for i in sorted(cleaned) if line in cleaned[i]] for line in ("Licensed for any use.", "You are welcome here.", "so it is", "footer", "quotation")}
    assert found == {"Licensed for any use.": [0], "You are welcome here.": [*range(20)], "so it is": [*range(99)], "footer": [5000], "quotation": [5000, 5001]}
    assert cleaned[3029] == [text(3029)]
    assert {i for i, *_ in rows} - set(cleaned) == {3030}, "only the text without a line of its own is rejected"


def test_viterbi_equals_brute_force():
    rng = np.random.default_rng(7)
    lengths = [3, 0, 6, 1, 5]
    first = np.concatenate([[0], np.cumsum(lengths)])
    scores = rng.normal(size=(first[-1], 3)).astype(np.float32)
    labels = best_path(scores, first, 0.7)
    for start, end in zip(first[:-1], first[1:]):
        def value(path):
            return sum(scores[start + k, p] for k, p in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(value, itertools.product(range(3), repeat=end - start)))
        assert value(labels[start:end].tolist()) == pytest.approx(best, abs=1e-4)


ENGLISH = "the weather was fine and they walked along the river with their children while others were reading"
GERMAN = "das wetter war schön und sie gingen mit ihren kindern am fluss entlang während andere gelesen haben"


def test_languages_and_spans(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.sample(text.split(), 12)), lang) for i in range(60)
            for text, lang in [((ENGLISH, "en"), (GERMAN, "de"))[i % 2]]]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [ENGLISH, GERMAN, f"{ENGLISH}. {GERMAN}", None, "", "123 !?", "слово"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(identify_languages(docs, model, penalty=4.0).collect())
    assert [r.lang_pred for r in got[:2]] == ["en", "de"]
    assert [(r.lang_pred, r.score, r.spans) for r in got[3:6]] == [("und", 0.0, [])] * 3
    assert [texts[2][s.start:s.end] for s in got[2].spans] == [ENGLISH, GERMAN]
    assert {r.doc_id for r in keep_identified(docs, model).collect()} == {0, 1, 2, 6}


def test_shards_move_only_to_the_new_one(spark):
    docs = spark.createDataFrame([(i, "é" * (i % 5) if i % 7 else None, "s") for i in range(4000)], SCHEMA)
    got = assign_shards(docs, [1.0, 1.0, 2.0]).toPandas()
    assert set(got.grown_shard[got.grown_shard != got["shard"]]) == {3}
    share = got.groupby("shard").size() / len(got)
    assert share.tolist() == pytest.approx([0.25, 0.25, 0.5], abs=0.03)
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert got.set_index("doc_id")["size"].loc[[0, 1]].tolist() == [16, 18]


def test_grammar_weighs_context():
    scorer = Scorer({"fool": 2.0})
    plain = scorer.evidence("a fool walks here")
    assert scorer.evidence("you are a fool") > plain
    assert scorer.evidence("this is not a fool") < plain
    assert scorer.evidence("he said the man is a fool") < plain
    assert scorer.evidence("not now. a fool") == plain
    assert scorer.evidence("harmless") == scorer.evidence("") == 0


def test_grammar_reads_threats_and_quotations():
    """Made-up threats and insults."""
    scorer = Scorer({"fool": 2.0})
    for threat in ("i will be killing you", "they killed you", "er tötet dich", "il te blessera", "te mato"):
        assert scorer.evidence(threat) > 0
    assert scorer.evidence("her skill in blending materials") == 0
    assert scorer.evidence("he said: you fool") < scorer.evidence("you fool")
    assert scorer.evidence('she wrote: "they will hurt you"') < scorer.evidence("they will hurt you")
    assert scorer.evidence("he said nothing. you fool") == scorer.evidence("you fool")


def test_toxicity_learned_from_labels(spark):
    rng = random.Random(9)

    def text(words):
        return " ".join(rng.choice(words) for _ in range(30))

    # Made-up insults: a stem with changing endings.
    neutral = [f"n{chr(97 + a)}{chr(97 + b)}ord" for a in range(20) for b in range(20)]
    rows = [(i, text(neutral + ["grumpfel" + e for e in ("a", "en", "ist", "os")] * (30 * (i % 4 == 0))), "s")
            for i in range(400)]
    docs = spark.createDataFrame(rows + [(400, None, "s"), (401, "", "s")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    assert len(got) == 402
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(300, 400))
    assert all(0 <= r.score < 0.5 for r in (got[400], got[401]))


def test_curve_separates():
    evidence = np.array([0.0, 0.0, 5.0, 6.0] * 20)
    bias, slope, _ = fit_curve(evidence, np.ones(80), (evidence > 1).astype(float))
    assert slope > 0 > bias
