"""The corpus pipeline on the small tables: every stage's decisions hold in what it returns."""

import os

import corpus_pipeline
from delaymart.llm import secret_scan


def test_stages_take_effect(spark, small_root, tmp_path):
    docs = spark.read.parquet(os.path.join(small_root, "documents.parquet"))
    columns, results = docs.columns, {"": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small_root).write.parquet(str(tmp_path / name))
        before, docs = docs, spark.read.parquet(str(tmp_path / name))
        results[name] = docs
        if name != "tokens":
            assert docs.columns == columns
            assert docs.join(before, "doc_id", "left_anti").isEmpty()
    counts = {name: df.count() for name, df in results.items()}
    assert counts[""] > counts["near_duplicates"] and counts["decontamination"] == counts["secrets"] == counts["tokens"] > 0.5 * counts[""]
    items = [r.text for r in spark.read.parquet(os.path.join(small_root, "benchmark.parquet")).collect()]
    kept = results["secrets"].collect()
    assert not any(item in r.text for r in kept for item in items)
    assert not any(secret_scan.base_spans(r.text) for r in kept) and all(r.n_chars == len(r.text) for r in kept)
    assert all(r.round_trip for r in results["tokens"].collect())


def test_odd_rows_and_empty_table(spark, odd_root):
    docs = spark.read.parquet(os.path.join(odd_root, "documents.parquet"))
    for start in (docs.limit(0), docs):
        for name, stage in corpus_pipeline.STAGES:
            start = stage(spark, start, odd_root)
            start = spark.createDataFrame(start.collect(), start.schema)
