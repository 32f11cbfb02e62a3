"""A training corpus from raw documents, in five stages.

Low-quality documents go, then exact copies, then near copies; sources are
mixed to their target weights, and what remains is encoded as tokens.  Each
stage takes the documents that its predecessor wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import queries
from ledgerline.llm.exact_dups import exact_duplicates
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.quality import quality_score
from ledgerline.llm.scratch import Scratch
from ledgerline.llm.simhash import simhash_groups


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality network accepts; all of them if no label could be learned.

    An empty or null text is scored as one empty chunk.  Repeated rows are
    scored alike.
    """
    net = queries.fit_document_quality(spark, tables_dir, docs)
    if not net.has_learned:
        return docs
    return docs.where(quality_score(net, F.col("text")) >= queries.KEEP_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal texts: the one with the largest id.

    Rows with a null id are kept.  Rows that repeat an id stay or go together.
    """
    return _without(docs, exact_duplicates(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest id.

    Rows with a null id are kept.  Rows that repeat an id stay or go together.
    """
    groups = simhash_groups(docs, shingle_words=3, max_distance=2)
    return _without(docs, groups.where("doc_id <> component_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once, or up to three times."""
    mixed = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("repeats").alias("repeats"))
    copies = _packed(docs).join(mixed.where("repeats > 0"), F.col("id").eqNullSafe(F.col("mixed_id")))
    return copies.select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of every remaining document, one row per copy."""
    return queries.token_digests(spark, docs)


def _packed(docs: DataFrame) -> DataFrame:
    """Each row as ``id`` and ``row``, so that no column of the documents can clash with a join."""
    return docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    ids = dropped.select(F.col("doc_id").alias("id")).distinct()
    return _packed(docs).join(ids, "id", "left_anti").select("row.*")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.store(stage(spark, docs, tables_dir), name)
    return docs
