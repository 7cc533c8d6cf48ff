"""Budgets and selections of the source mix against its rules, and the pipeline on odd documents."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tribo.llm.source_mix import mix

COLUMNS = "doc_id long, text string, lang string, source string, epochs int"


def corpus(spark, sizes: dict[tuple[str, str], int]):
    """Documents of ten tokens each."""
    rows = [(1000 * k + i, "x" * 40, lang, source, 1) for k, ((lang, source), n) in enumerate(sizes.items()) for i in range(n)]
    return spark.createDataFrame(rows, COLUMNS)


def taken(rows) -> dict:
    return {(r.lang, r.source): r.n for r in rows.groupBy("lang", "source").agg(F.count("*").alias("n")).collect()}


def test_shortages_go_to_siblings_before_ancestors(spark):
    docs = corpus(spark, {("en", "a"): 100, ("en", "b"): 10, ("de", "c"): 100})
    found = taken(mix(docs, "'all'", {"lang": {"en": 1, "de": 1}, "source": {"a": 1, "b": 1, "c": 1}}, share=100 / 210, max_epochs=1))
    assert found == {("en", "a"): 40, ("en", "b"): 10, ("de", "c"): 50}
    docs = corpus(spark, {("en", "a"): 10, ("en", "b"): 10, ("de", "c"): 100})
    found = taken(mix(docs, "'all'", {"lang": {"en": 1, "de": 1}}, share=100 / 120, max_epochs=1))
    assert found == {("en", "a"): 10, ("en", "b"): 10, ("de", "c"): 80}


def test_epochs_repeat_whole_leaves_and_the_seed_fixes_the_rest(spark):
    docs = corpus(spark, {("en", "a"): 20, ("de", "b"): 100})
    pick = lambda seed: mix(docs, "'all'", {"lang": {"en": 1, "de": 1}}, share=100 / 120, max_epochs=3, seed=seed)
    rows = pick(1).collect()
    assert taken(pick(1)) == {("en", "a"): 50, ("de", "b"): 50}
    assert sorted(rows) == sorted(pick(1).collect()) and sorted(rows) != sorted(pick(2).collect())
    copies = [sum(r.doc_id == i for r in rows) for i in range(20)]
    assert sorted(copies) == [2] * 10 + [3] * 10


def test_odd_rows(spark):
    rows = [(None, None, None, None, 1), (1, "", "en", None, 1), (2, "abcd " * 9, "en", "a", 1), (2, "abcd " * 9, "en", "a", 1)]
    docs = spark.createDataFrame(rows, COLUMNS)
    everything = mix(docs, "'all'", max_epochs=1)
    assert everything.count() == 4 and everything.columns[:5] == docs.columns
    assert mix(docs.limit(0)).count() == 0


def test_pipeline_stages_on_odd_documents(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tokens = corpus_pipeline.run(spark, root)
    assert tokens.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert 0.6 * docs.count() < tokens.count() < docs.count() and tokens.where("n_tokens < 1").count() == 0
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).count() == 0
