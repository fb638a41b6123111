"""The corpus jobs and the pipeline over a folder of small made-up tables."""

import hashlib
import random
import zlib

import pytest
import tiktoken
from tickerforge.llm import queries
from tickerforge.llm.byte_bpe import read_ranks
from tickerforge.llm.chunks import SPLIT_PATTERN

ENGLISH = "the river and a house with many people that were walking over this old bridge in their town".split()
GERMAN = "der fluss und ein haus mit vielen menschen die über diese alte brücke in ihrer stadt gingen".split()
SHORT, JUNK, NEAR_COPY, LONG = 60, 61, 62, 63


def _text(rng, words, size):
    """Common words, each followed by one that hardly repeats."""
    return " ".join(f"{rng.choice(words)} {rng.choice(words)}{rng.choice('abcdefgh')}{rng.choice('klmnop')}"
                    for _ in range(size // 2))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(3)
    rows = [(i, _text(rng, GERMAN if i % 2 else ENGLISH, 80), "de" if i % 2 else "en") for i in range(60)]
    rows += [(SHORT, "too short", "en"), (JUNK, "again and again " * 200, "en"),
             (NEAR_COPY, rows[0][1] + " end", "en"), (LONG, _text(rng, ENGLISH, 40_000), "en"),
             (64, None, None), (65, "", "en"), (66, " \n", None), (67, "123 456", None)]
    path = tmp_path_factory.mktemp("tables")
    # The last columns have names that jobs might use for their own.
    docs = spark.createDataFrame([(*r, f"src{r[0] % 2}", r[0], "x", 1) for r in rows],
                                 "doc_id long, text string, lang string, source string, _id long, node string, size int")
    docs.write.parquet(f"{path}/documents.parquet")
    docs.selectExpr("doc_id", "1 quality", "cast(doc_id % 3 = 0 as int) toxic").write.parquet(f"{path}/labels.parquet")
    return str(path), {r[0]: r[1] for r in rows}


EXPECTED = {
    "document_toxicity": ["doc_id", "held_out", "score", "predicted"],
    "near_copies": ["doc_id", "n_shingles", "component_id"],
    "document_languages": ["doc_id", "held_out", "lang_pred", "score"],
    "sharded_documents": ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    "document_quality": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept"],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_one_row_per_document(spark, folder, job):
    path, texts = folder
    result = getattr(queries, job)(spark, path)
    assert result.columns[:len(EXPECTED[job])] == EXPECTED[job]
    got = {r.doc_id: r for r in result.collect()}
    assert result.count() == len(texts) and set(got) == set(texts)
    for i, text in texts.items():
        row, data = got[i], (text or "").encode()
        if "held_out" in row:
            assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        if job == "sharded_documents":
            assert (row.size, row.text_crc32) == (len(data) + 16, zlib.crc32(data))
        if job == "document_languages":
            assert row.lang_pred == ("und" if i in (64, 65, 66, 67) else "de" if i < 60 and i % 2 else "en")
        if job == "document_quality":
            assert row.n_words == len((text or "").split()) and row.kept == (i < 60 or i in (NEAR_COPY, LONG))


def test_digests_equal_the_library(spark, folder, tokenizers):
    path, texts = folder
    with open(f"{tokenizers}/byte_bpe_50k.tiktoken", "rb") as file:
        ranks = read_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in queries.encoded_digests(spark, path).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
