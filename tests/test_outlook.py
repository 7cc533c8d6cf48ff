"""The failure outlook against chance."""

from __future__ import annotations

import os

from tribo.plans import outlook


def test_risk_ranks_the_machines_that_fail(spark, data_dir):
    found = outlook.machine_failure_outlook(spark, os.path.join(data_dir, "sf0.1")).toPandas()
    assert found.risk.between(0, 1).all() and found[found.failed.isna()].day.nunique() == 1
    past = found.dropna().sort_values("risk", ascending=False, kind="stable")
    failed = past.failed.to_numpy()
    precision = (failed.cumsum() / range(1, len(failed) + 1))[failed == 1].mean()
    assert len(past) >= 1000 and precision > 1.5 * failed.mean()
