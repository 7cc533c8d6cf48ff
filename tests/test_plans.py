"""Jobs whose values no SQL statement fixes: what must hold for their rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tribo.operators.sampling import FAILURE_TYPES
from tribo.plans import bearings, daily, diagnosis, machines, models


@pytest.fixture(scope="module")
def root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def test_evidence_names_the_most_similar_cases(spark, tmp_path, root):
    cases = "array(named_struct('unit', 'low', 'rul', 1D, 'similarity', 10D), named_struct('unit', 'none', 'rul', 1D, 'similarity', CAST(NULL AS DOUBLE)), named_struct('unit', 'top', 'rul', 1D, 'similarity', 90D), named_struct('unit', 'mid', 'rul', 1D, 'similarity', 50D))"
    diagnosis.requests(spark, root).limit(3).withColumn("cases", F.expr(cases)).write.parquet(f"{tmp_path}/diagnosis_requests.parquet")
    for row in diagnosis.evidence_context(spark, str(tmp_path)).collect():
        assert row.context.index("- top") < row.context.index("- mid") < row.context.index("- low") and "- none" not in row.context


def test_augmented_readings_do_not_contradict_themselves(spark, root):
    rows = machines.bootstrap_jitter(spark, root).select("machine_failure", "failure_type", *FAILURE_TYPES).toPandas()
    flagged = rows[list(FAILURE_TYPES)].eq(1)
    first = flagged.idxmax(axis=1).map(FAILURE_TYPES).where(flagged.any(axis=1), "No Failure")
    assert (rows["failure_type"] == first).all() and (rows["machine_failure"] == flagged.any(axis=1)).all()


def test_splits_hold_out_the_same_share_of_each_class(spark, root):
    labels = machines.dedupe_readings(spark, root).select("reading_id", "machine_failure")
    split = machines.stratified_split(spark, root)
    rows = split.join(labels, "reading_id").toPandas()
    surplus = rows.groupby("machine_failure")["split"].apply(lambda s: (s == "test").sum() - 0.2 * len(s))
    assert surplus.abs().max() <= 0.5 + 1e-9 and len(rows) == labels.count()
    assert split.exceptAll(machines.stratified_split(spark, root)).count() == 0
    folds = machines.stratified_folds(spark, root).join(labels, "reading_id").groupBy("machine_failure", "fold").count().toPandas()
    assert folds.groupby("machine_failure")["count"].agg(lambda n: n.max() - n.min()).max() <= 1


def test_vif_equals_least_squares(spark, root):
    found = {r.feature: r.vif for r in bearings.vif(spark, root).collect()}
    table = bearings.bearing_feature_build(spark, root).select(*found).toPandas().astype(float)
    x = table.fillna(table.median()).to_numpy()
    for i, name in enumerate(found):
        if found[name] is not None and np.isfinite(found[name]):
            others = np.column_stack([np.delete(x, i, 1), np.ones(len(x))])
            rest = x[:, i] - others @ np.linalg.lstsq(others, x[:, i], rcond=None)[0]
            assert found[name] == pytest.approx(x[:, i].var() / rest.var(), rel=0.02)


def test_publishing_again_replaces_the_forecast(spark, root, tmp_path):
    forecast = daily.forecast_recursive(spark, root)
    first = daily.publish(forecast, f"{tmp_path}/forecast").count()
    assert daily.publish(forecast.where("horizon <= 2"), f"{tmp_path}/forecast").count() == first * 2 / 7
    assert daily.published(spark, f"{tmp_path}/forecast").selectExpr("max(horizon)").first()[0] == 2


def test_a_reading_scores_the_same_alone(spark, root, tmp_path):
    everything = {r.reading_id: r.pred_proba for r in models.machine_batch_scoring(spark, root).collect()}
    late = machines.readings(spark, root).where("type = 'H' OR recorded_at > '2024-06-20'")
    late.write.parquet(f"{tmp_path}/machine_readings.parquet")
    alone = models.machine_batch_scoring(spark, str(tmp_path)).collect()
    assert alone and all(everything[r.reading_id] == r.pred_proba for r in alone)
