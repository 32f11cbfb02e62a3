"""The operators applied to whole tables of a folder, with production settings.

Each function takes ``(spark, tables_dir)``, reads ``<tables_dir>/<table>.parquet``
and returns one row per document or vector.  Large results of an operator, such
as spans or token ids, are reduced to digests that are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe, exact_dups, importance, langid, license_scan, line_dups, mixing, quality, secret_scan, simhash, vector_dups,
)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
KEEP_QUALITY = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _share(id_col: str, parts: int) -> Column:
    """Stable part number of a row, from the checksum of its id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % parts


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts per pattern, a digest of their places, and all spans as text."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != secret_scan.ENTROPY)

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secret_scan.PATTERNS), F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count(secret_scan.ENTROPY),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language per document; a fifth of the documents is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _share("doc_id", 5) == 0
    model = langid.fit_languages(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), langid.language(model, F.col("text")).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return vector_dups.vector_groups(_table(spark, tables_dir, "embeddings"), cosine=0.9)


def simhash_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over three-word shingles differs in two bits or fewer."""
    return simhash.simhash_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document so that sources share all words by weights 1, 2, 3."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"), weights=(1, 2, 3), most_repeats=3)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences recognised in each document."""
    return license_scan.find_licenses(_table(spark, tables_dir, "documents"))


def fit_document_quality(spark: SparkSession, tables_dir: str, docs: DataFrame) -> quality.ByteConvNet:
    """Quality network learned from the labels of ``docs``, without the quarter held out for tests."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    learned = labels.where(_share("doc_id", 4) != 2).join(docs.select("doc_id", "text"), "doc_id")
    return quality.fit_quality(learned)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score per document; a quarter of the documents is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    net = fit_document_quality(spark, tables_dir, docs)
    scored = docs.select(
        "doc_id", (_share("doc_id", 4) == 2).alias("held_out"), quality.quality_score(net, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= KEEP_QUALITY).cast("int"))


def exact_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text, ignoring the case of A-Z."""
    return exact_dups.exact_duplicates(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them.

    ``vocabulary`` is a rank file; by default the multilingual one in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    return token_digests(spark, _table(spark, tables_dir, "documents"), vocabulary)


def token_digests(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """:func:`document_tokens` for given documents."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return bpe.Tokenizer(spark, path).round_trip(docs)


def shared_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of each document, and a digest of its text without lines that a later document keeps."""
    docs = _table(spark, tables_dir, "documents")
    bitmaps = line_dups.keep_bitmaps(docs, least_chars=40, least_docs=5)
    return line_dups.apply_bitmaps(docs, bitmaps).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark; every document with its weight and score."""
    docs, target = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return importance.draw_like_target(docs, target, longest=1, buckets=10_000, least_words=20, percent=10, seed=2024)
