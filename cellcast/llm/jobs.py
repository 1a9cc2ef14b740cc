"""Corpus jobs over the tables of a folder, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm import bpe, host_rules, mixing, passages, quality, repeats, set_join, shards, toxicity, url_reputation, vector_join
from cellcast.sources.tables import read_table

#: Documents with a toxicity or quality score from here on count as class 1.
SCORE_CUT = 0.3

URL_RULES = [
    url_reputation.UrlRule("allow", "org/"),
    url_reputation.UrlRule("block", "example.org/es/"),
    url_reputation.UrlRule("block", "example.org/en/1"),
    url_reputation.UrlRule("allow", "com/fr/"),
    url_reputation.UrlRule("block", "com/de/"),
]

#: Weights of sources in code point order, repeating.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def _fold(folds: int) -> Column:
    """A fixed random fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight contiguous shards of near-equal size."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shards.byte_shards(rows, "size", ["doc_id", "text_crc32"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return _judged(found, _fold(4) == 2)


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    others = [c for c in scored.columns if c not in ("doc_id", "score")]
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= SCORE_CUT).cast("int").alias("predicted"), *others)


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules for every document and its source."""
    return host_rules.judge_by_host(read_table(spark, folder, "documents"), "text", "source", ["doc_id"])


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their 3-word shingles."""
    return set_join.similar_texts(read_table(spark, folder, "documents"), width=3, percent=90)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's url; labels of the document with the page's id tell bad pages."""
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(F.col("quality") == 1, 0)
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return url_reputation.judge_urls(read_table(spark, folder, "pages"), labels, URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    settings = bpe.load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.token_digests(read_table(spark, folder, "documents"), "text", settings, ["doc_id"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return _judged(quality.score_quality(docs, quality.fit_quality(docs, labels)), _fold(5) == 0)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.95."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vector_join.similar_vectors(rows, cosine=0.95)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have, as a digest."""
    found = repeats.cut_repeats(read_table(spark, folder, "documents"), length=50)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
