"""The corpus pipeline over a small made-up corpus, and reference SQL for its queries."""

import random

import duckdb

import corpus_pipeline
from ledgerline.llm import queries, queries_sql


def test_pipeline_keeps_one_of_each_group(spark, tmp_path):
    pick = random.Random(8)
    words = [f"{a}{b}" for a in ("sto", "ri", "lan") for b in ("ne", "ver", "tern")]
    texts = [" ".join(pick.choices(words, k=120)) for _ in range(60)]
    junk = [t.upper().replace(" ", "!! ") for t in texts[:30]]
    rows = [(i, t, "s", "clash") for i, t in enumerate([*texts, *junk, texts[0], texts[0].title(), None, ""])]
    spark.createDataFrame(rows, "doc_id long, text string, source string, id string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    found = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "source", "id"]
        found[name] = {r.doc_id for r in docs.collect()}
    assert not found["quality"] & set(range(60, 90))
    assert found["quality"] >= set(range(60))
    assert found["exact_copies"] >= set(range(1, 60)) | {91}
    assert 0 not in found["exact_copies"]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_quality_stage_without_labels_keeps_all(spark, tmp_path):
    docs = spark.createDataFrame([(1, "stone river"), (2, ""), (None, None)], "doc_id long, text string")
    for name, labels in {"none": [], "null": [(1, None)], "other": [(77, 0)]}.items():
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.keep_good_quality(spark, docs, f"{tmp_path}/{name}").count() == 3


def test_exact_groups_match_reference_sql(spark, tiny):
    found = {tuple(r) for r in queries.exact_document_groups(spark, tiny).collect()}
    sql = queries_sql.EXACT_DOCUMENT_GROUPS_SQL.replace("FROM documents", f"FROM '{tiny}/documents.parquet'")
    assert found == set(duckdb.sql(sql).fetchall())
