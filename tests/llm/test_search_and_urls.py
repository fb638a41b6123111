import os

import numpy as np
import pytest

from tickerforge.llm import queries
from tickerforge.llm.jaccard_join import near_duplicate_groups
from tickerforge.llm.language_spans import identify_languages, train_language_model
from tickerforge.llm.line_quality import clean_documents, judge_documents
from tickerforge.llm.packing import pack_documents
from tickerforge.llm.redirects import judge_pages, page_links
from tickerforge.llm.sharding import assign_shards
from tickerforge.llm.toxicity import learn_toxicity, score_toxicity
from tickerforge.llm.vector_search import quantise, top_products


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(700, 8)), 1)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0, None] * 4), (903, [float("nan")] * 8), (904, [float("inf")] * 8),
           (1000, [0.5, 0.5]), (1001, [1.0, 1.0])]
    table = quantise(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = top_products(table, table.where("vec_id % 100 = 0"), k=10).toPandas()
    whole = np.floor(vectors.astype(np.float32).astype(np.float64) * 1024).astype(np.int64)
    for query in range(0, 700, 100):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:10]
        own = got[got.query_id == query].sort_values("rank")
        assert own.vec_id.tolist() == order
        assert own.score.tolist() == scores[order].tolist()
    assert got[got.query_id == 1000][["vec_id", "score"]].values.tolist() == [[1001, 2 * 512 * 1024]]


def test_queries_need_not_be_among_the_vectors(spark):
    schema = "vec_id long, vector array<double>"
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], schema)
    queries = spark.createDataFrame([(100 + i, [1000.0 + i, 0.0]) for i in range(20)], schema)
    got = top_products(vectors, queries, k=3).toPandas()
    assert got.groupby("query_id").vec_id.apply(list).to_dict() == {100 + i: [29, 28, 27] for i in range(20)}


def test_repeated_queries_count_once(spark):
    schema = "vec_id long, vector array<double>"
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], schema)
    queries = spark.createDataFrame([(5, [5.0, 1.0])] * 3, schema)
    assert [tuple(r)[:3] for r in top_products(vectors, queries, k=4).orderBy("rank").collect()] == [
        (5, 1, 29), (5, 2, 28), (5, 3, 27), (5, 4, 26)]


def test_block_spreads_to_aliases_but_not_over_an_allow(spark):
    def canonical(url):
        return f"<head><link rel='canonical' href='{url}'></head>"

    pages = [(1, "http://bad.net/", None), (2, "http://a.org/x", canonical("http://b.org/y")),
             (3, "http://b.org/y#top", '<meta http-equiv="refresh" content="0; url=http://www.bad.net/z">'),
             (4, "http://good.org/fr/1", canonical("http://a.org/x")), (5, "http://c.org/x", canonical("/x2")),
             (6, None, None), (7, "no scheme", ""), (8, "HTTP://Sub.Example.NET/en/?q", None), (9, "http://bad.net", None)]
    rules = spark.createDataFrame(queries.URL_RULES, "rule string, verdict string")
    got = {r.page_id: r for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                             rules).collect()}
    assert {k: r.verdict for k, r in got.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow",
                                                      6: "allow", 7: "allow", 8: "allow", 9: "allow"}
    assert (got[8].host, got[8].path, got[8].rule) == ("sub.example.net", "/en/", "example.net/en/")
    assert (got[2].rule, got[6].host, got[6].path) == (None, "", "")


def test_relative_link_targets(spark):
    """Made-up pages; targets are resolved as a browser does."""
    page = "http://a.com/b/c/d?q"
    targets = {"next.html": "http://a.com/b/c/next.html", "?id=2": "http://a.com/b/c/d?id=2", "../x": "http://a.com/b/x",
               "./": "http://a.com/b/c/", "..": "http://a.com/b/", "../../../g?y=../z": "http://a.com/g?y=../z",
               "/e/../f": "http://a.com/f", "//b.org/x": "http://b.org/x", "https://b.org": "https://b.org", "#top": page}
    pages = [(i, page, f'<link rel="canonical" href="{t}">') for i, t in enumerate(targets)]
    pages.append((99, "http://a.com", '<meta http-equiv="refresh" content="0; url=next.html">'))
    found = page_links(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted(r.target for r in found) == sorted([*targets.values(), "http://a.com/next.html"])
    pages = [(1, "http://a.com/b/old", '<link rel="canonical" href="../bad/x">'), (2, "http://a.com/bad/x", "")]
    judged = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                         spark.createDataFrame([("a.com/bad/", "block")], "rule string, verdict string"))
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "block"}


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, 1.0, 2)] * 2 + [(1, "a b", "x", None, None, None)] * 2])
def test_empty_and_repeated_rows_with_clashing_columns(spark, tokenizers, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score double, shard int")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [near_duplicate_groups(docs), judge_documents(docs), assign_shards(docs, [1.0, 1.0]),
               identify_languages(docs, train_language_model(docs)), score_toxicity(docs, learn_toxicity(docs, labels)),
               pack_documents(docs, os.path.join(tokenizers, "word_bpe_49k.json"))]
    assert [r.count() for r in results] == [len(rows)] * len(results)
    assert clean_documents(docs).columns == docs.columns
