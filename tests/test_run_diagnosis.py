"""Diagnosis of machine runs: what each model may know, and how well it must judge."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tribo.plans import machines, run_diagnosis

JUDGED = ["prob_pct", "pred_label", "risk", "pred_type"]


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    return machines.readings(spark, os.path.join(data_dir, "sf0.01")).cache()


def test_risk_levels(spark):
    rows = spark.createDataFrame([(p,) for p in (0.0, 0.2999, 0.3, 0.5499, 0.55, 0.7499, 0.75, 1.0, None)], "p double")
    assert [r[0] for r in rows.select(run_diagnosis.risk_level(F.col("p"))).collect()] == [
        "normal", "normal", "caution", "caution", "danger", "danger", "urgent", "urgent", None,
    ]


def test_it_ranks_failures_and_tells_their_types_apart(spark, data_dir):
    found = run_diagnosis.machine_run_diagnosis(spark, os.path.join(data_dir, "sf0.1")).toPandas()
    failed = found.sort_values("prob_pct", ascending=False, kind="stable")["failure"].to_numpy()
    precision = (failed.cumsum() / range(1, len(failed) + 1))[failed == 1].mean()
    assert len(found) >= 1000 and precision > 2 * failed.mean()
    recall = (found.pred_type == found.failure_type).groupby(found.failure_type).mean()
    assert recall.mean() > 1.5 / len(recall)
