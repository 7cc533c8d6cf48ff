"""Sampled Shapley values against the average over all orders and background rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from tribo.plans import bearings, drivers

NAMES = ["a", "b", "c"]


def model(x):
    return x[0] * x[1] + 3 * max(x[2], 0.5)


def score(df):
    x = vector_to_array("features")
    curved = x[0] * x[1] + 3 * F.greatest(x[2], F.lit(0.5))
    return df.withColumn("curved", curved).withColumn("straight", x[0] - 2 * x[2])


def test_drivers_explain_the_gap_between_train_and_test(spark, data_dir, tmp_path):
    features = bearings._features(spark, os.path.join(data_dir, "sf0.01")).cache()
    found = drivers.rank_drivers(features, f"{tmp_path}/values").toPandas()
    assert len(found) == 18 and found.groupby("model")["rank"].apply(lambda r: sorted(r) == list(range(1, 10))).all()
    for name, rows in found.groupby("model"):
        gap = rows.test_score.iloc[0] - rows.train_score.iloc[0]
        scale = 1.0 if name == "degradation" else features.agg(F.max("rul")).first()[0]
        assert abs(rows.mean_phi.sum() - gap) <= 0.02 * scale
        assert list(rows.sort_values("rank")["mean_abs"]) == sorted(rows["mean_abs"], reverse=True)
    assert spark.read.parquet(f"{tmp_path}/values").count() == 18 * features.where("split = 'test'").count()
    assert drivers.rank_drivers(features.where("split = 'train'"), f"{tmp_path}/none").count() == 0
