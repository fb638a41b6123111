"""The corpus jobs over a folder of tables, with their production settings.

Each function takes the session and the folder that holds the tables.
Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.llm import (alignment, byte_bpe, collocations, jaccard_join, language_spans, line_quality, packing,
                             personal_data, prefix_counts, redirects, sharding, toxicity, vector_search)
from tickerforge.session import materialize, run_path
from tickerforge.sources.tables import table_path

SHARDS = 40
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, never used for learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def _led_by(table: DataFrame, *columns: str) -> DataFrame:
    """The table with these columns first."""
    return table.select(*columns, *[c for c in table.columns if c not in columns])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the URL rules and its aliases."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return redirects.judge_pages(spark.read.parquet(table_path(folder, "pages")), rules)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 4096 tokens with little padding."""
    return packing.pack_documents(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and whether it exceeds 512 tokens."""
    return prefix_counts.count_tokens(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), budget=512)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out())
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return _led_by(scored.withColumn("held_out", held_out()), "doc_id", "held_out")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 closest embeddings of every hundredth one, by inner product."""
    vectors = vector_search.quantise(spark.read.parquet(table_path(folder, "embeddings")))
    return vector_search.top_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    groups = jaccard_join.near_duplicate_groups(_documents(spark, folder), words=3, percent=90)
    return _led_by(groups, "doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from the labelled ones."""
    docs = _documents(spark, folder)
    model = language_spans.train_language_model(docs.where(~held_out()))
    found = language_spans.identify_languages(docs, model).withColumn("held_out", held_out())
    return _led_by(found, "doc_id", "held_out", "lang_pred", "score")


def encoded_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the decoded bytes, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_documents(spark, folder), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document over 40 equal shards."""
    placed = sharding.assign_shards(_documents(spark, folder), [1.0] * SHARDS).withColumn("law", F.lit("key"))
    return _led_by(placed, "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return _led_by(line_quality.judge_documents(_documents(spark, folder)), "doc_id", "n_words", "word_chars",
                   "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most closely tied phrases of each language, of at least 100 occurrences."""
    return collocations.mine_collocations(_documents(spark, folder), threshold=100, longest=5, top=2000)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    aligned = alignment.align_tokens(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"),
                                     tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    stored = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), run_path(spark, "token-links"))
    return alignment.score_links(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, by strict rules and by a model learned from them."""
    docs = _documents(spark, folder)
    found = personal_data.find_personal_data(docs, personal_data.learn_personal_data(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("strict_spans").cast("binary"), 256).alias("base_sha256"), "spans")
