"""Stages of the corpus pipeline on rows whose doc_id is missing or shared."""

from __future__ import annotations

import corpus_pipeline
from wayfare.llm.tables import staged

SCHEMA = "doc_id long, text string"
A, B, C = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")


def kept(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_one_row_of_each_group_of_near_copies_stays(spark, fresh_dir):
    rows = [(5, A), (5, A), (3, f"{A} end"), (None, B), (None, f"{B} end"), (None, C), (9, C), (8, "apart"), (8, "from it"), (None, None)]
    docs = staged(spark, spark.createDataFrame(rows, SCHEMA).coalesce(1))
    expected = [(3, f"{A} end"), (None, B), (9, C), (8, "apart"), (8, "from it"), (None, None)]
    assert kept(corpus_pipeline.drop_near_duplicates(spark, docs, fresh_dir)) == sorted(expected, key=str)


def test_only_rows_with_a_benchmark_passage_go(spark, fresh_dir):
    spark.createDataFrame([(1, A)], "item_id long, text string").write.parquet(f"{fresh_dir}/benchmark.parquet")
    rows = [(5, f"{B} {A}"), (5, B), (None, A), (None, C), (None, None)]
    docs = staged(spark, spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert kept(corpus_pipeline.drop_contaminated(spark, docs, fresh_dir)) == sorted([(5, B), (None, C), (None, None)], key=str)


def test_documents_keep_columns_of_any_name(spark, fresh_dir):
    """Columns with the names that the stages use themselves, on rows that all stages keep."""
    spark.createDataFrame([(1, "p q r s t " * 12)], "item_id long, text string").write.parquet(f"{fresh_dir}/benchmark.parquet")
    rows = [(1, A, 7, "f", 3, 4), (2, B, None, None, None, None)]
    docs = staged(spark, spark.createDataFrame(rows, "doc_id long, text string, row_key long, _file string, index int, component_id long"))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        found = stage(spark, docs, fresh_dir)
        assert found.columns == docs.columns and kept(found) == sorted(rows, key=str)


def test_all_stages_in_a_row(spark, fresh_dir):
    """Invented documents: insults, a near copy, a benchmark question and a made-up credential."""
    insult = "you stupid worthless idiot"
    texts = [f"{x} {insult if x % 2 else 'a kind word for all'} {x * 7} end" for x in range(400)]
    special = [(1000, A), (1001, f"{A} more"), (1002, f"{B} What is the capital of France? {C}"), (1003, "my password = hunter22 ok"), (1004, None)]
    docs = [(k, t) for k, t in enumerate(texts[:40])] + special
    labels = [(k, k % 2) for k in range(400)]
    spark.createDataFrame([(k, t, len(t or "")) for k, t in docs + [(k, t) for k, t in enumerate(texts) if k >= 40]], "doc_id long, text string, n_chars long").write.parquet(f"{fresh_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{fresh_dir}/labels.parquet")
    spark.createDataFrame([(1, "what is the capital of france")], "item_id long, text string").write.parquet(f"{fresh_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{fresh_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(spark, stage(spark, docs, fresh_dir))
        assert docs.columns == ["doc_id", "text", "n_chars"], name
    found = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {k for k in found if k < 1000} == set(range(0, 400, 2))
    assert {k: t for k, t in found.items() if k >= 1000} == {1000: A, 1003: "my [secret] ok", 1004: None}
    packed = corpus_pipeline.run(spark, fresh_dir)
    assert {r["doc_id"] for r in packed.collect()} == set(found)
