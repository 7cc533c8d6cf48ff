"""Held-out accuracy of the quality classifier and of language identification, and their odd rows."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tribo.llm import language_id, quality_compression

ODD = "doc_id long, text string, lang string, score int"
ODD_ROWS = [(1, None, "en", 0), (2, "", None, 0), (None, "some words", "en", 1), (2, "", None, 0), (3, "123 456", "xx", 1)]


def test_quality_of_unseen_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    scores = quality_compression.quality_scores(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").toPandas()
    good = rows["quality"] == 1
    ranks, n = rows["score"].rank(), good.sum()
    area = (ranks[good].sum() - n * (n + 1) / 2) / (n * (~good).sum())
    assert area > 0.97 and ((rows["predicted"] == 1) == good).mean() > 0.93
    assert rows["score"].between(0, 1).all()


def test_quality_without_usable_labels(spark):
    docs = spark.createDataFrame(ODD_ROWS, ODD)
    for labels in ([], [(3, 1), (3, 1)], [(None, 0), (9, None)], [(3, 1), (1, 0)]):
        model = quality_compression.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        rows = quality_compression.score_quality(docs, model).collect()
        assert len(rows) == len(ODD_ROWS) and all(0 <= r.score <= 1 for r in rows)
    assert quality_compression.score_quality(docs.limit(0), model).count() == 0


def test_language_of_unseen_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    named = language_id.document_languages(spark, root).where("held_out")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    right = named.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD_ROWS, ODD)
    model = language_id.fit(docs)
    found = [(r.doc_id, r.lang_pred) for r in language_id.identify(docs, model).collect()]
    assert found == [(1, "und"), (2, "und"), (None, "en"), (2, "und"), (3, "und")]
    assert language_id.identify(docs, language_id.fit(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_relatives_are_told_apart_after_the_family(spark):
    words = {"en": "the house and water with", "de": "das haus und wasser mit", "fr": "la maison et eau avec", "es": "la casa y agua con", "zz": "qox wuv zyx jaq"}
    rows = [(i, f"{text} {i}", lang, 0) for lang, text in words.items() for i in range(30)]
    model = language_id.fit(spark.createDataFrame(rows, ODD))
    assert set(model.members) == {"germanic", "romance", "zz"}
    assert all(model.predict(text)[0] == lang for lang, text in words.items())


def test_every_language_is_learned(spark):
    draw = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = {f"x{i}": ["".join(draw.choices(letters, k=6)) for _ in range(4)] for i in range(450)}  # made-up languages of four words
    rows = [(i, " ".join(draw.choices(w, k=12)), lang, 0) for lang, w in words.items() for i in range(6)]
    model = language_id.fit(spark.createDataFrame(rows, ODD))
    assert len(model.members) == 450
    assert sum(model.predict(" ".join(w))[0] == lang for lang, w in words.items()) > 440


def test_a_machine_is_trained_in_little_memory():
    draw = np.random.default_rng(1)
    y = np.repeat([1.0, -1.0], 600)
    x = draw.random((len(y), language_id.FEATURES), np.float32) / 64
    x[:, 0] += (y > 0) / 4
    tracemalloc.start()
    weights = language_id.separate(x, y)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights.shape == (language_id.FEATURES + 1,) and (np.sign(x @ weights[:-1] + weights[-1]) == y).mean() > 0.95
    assert peak < 3 * len(y) ** 2 * 8
