"""Fitted models: what must hold whatever their values are."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tribo.operators.clean import SENSORS
from tribo.plans import bearings, machines, models


@pytest.fixture(scope="module")
def root(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def test_stacked_and_noisy_readings(spark, small):
    raw = machines.readings(spark, small)
    counts = {r.source: r["count"] for r in machines.union_sources(spark, small).groupBy("source").count().collect()}
    assert counts == {"real": raw.count(), "augmented": machines.complete_readings(raw).count()}
    both = machines.add_noise(spark, small).dropDuplicates(["reading_id"]).toPandas().merge(
        machines.complete_readings(raw).toPandas(), on="reading_id", suffixes=("", "_raw")
    )
    for sensor in SENSORS:
        ratio = (both[sensor] / both[f"{sensor}_raw"].where(both[f"{sensor}_raw"] != 0)).dropna()
        assert ratio.mean() == pytest.approx(1, abs=0.01) and ratio.std() == pytest.approx(0.075, rel=0.1)


def test_classifiers_beat_chance_on_unseen_readings(spark, small):
    for fit in (models.fit_logistic, models.fit_forest):
        (row,) = fit(spark, small).collect()
        assert row.auc > 0.7 and 0 < row.f1 <= 1
    assert models.fit_logistic(spark, small).first().auc == pytest.approx(models.fit_logistic(spark, small).first().auc, abs=0.005)


def test_cross_validation_summarises_its_folds(spark, small):
    found = models.cross_validate(spark, small).toPandas().set_index("model")
    folds = found.loc[[f"fold_{i}" for i in range(5)]]
    assert len(found) == 8 and found.auc["mean"] == pytest.approx(folds.auc.mean()) and found.auc["std"] == pytest.approx(folds.auc.std(ddof=0))


def test_learning_curve_and_penalty_path(spark, small):
    curve = models.learning_curve(spark, small).toPandas()
    assert list(curve.train_rows) == sorted(curve.train_rows) and len(curve) == 5
    path = models.l1_path(spark, small, Cs=(0.01, 1.0)).toPandas()
    strong, weak, ridge = path.nonzero
    assert list(path.penalty) == ["l1", "l1", "l2"] and strong < weak <= ridge


def test_registered_model_is_the_active_one(spark, small):
    active = models.register_model(spark, small).toPandas()
    again = models.register_model(spark, small).toPandas()
    assert len(active) == len(again) == 1 and again.version[0] > active.version[0] and again.features[0] == ",".join(models.FEATURES)


def test_bearing_models_judge_unseen_units(spark, root):
    assert models.degradation_model_training(spark, root).first().auc > 0.8
    life = models.rul_model_training(spark, root).first()
    assert life.n > 0 and np.isfinite(life.rmse)
    found = models.diagnose_batch(spark, root).toPandas()
    assert found.prob_pct.between(0, 100).all() and (found.rul_pred >= 0).all() and ((found.prob_pct >= 50.05) <= (found.label == 1)).all()


def test_kept_bearing_features_are_not_collinear(spark, root):
    factors = {r.feature: r.vif for r in bearings.vif(spark, root).collect()}
    low = {f for f, v in factors.items() if v is not None and v < 10}
    kept = {r.feature for r in bearings.select_by_vif(spark, root).collect()}
    assert kept and (kept == low or not any(v is not None and np.isfinite(v) for v in factors.values()))


def test_failure_table_is_stored_once(spark, small):
    assert all("failure-table" in path for path in models.failure_table(spark, small).inputFiles())
