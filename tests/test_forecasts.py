"""Errors of past forecasts against a plain replay with numpy."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tribo.plans import daily


def test_backtest_equals_a_plain_replay(spark, data_dir):
    rows = daily.prepared(daily.daily(spark, os.path.join(data_dir, "sf0.1")))
    series = {plant: days.sort_values("day") for plant, days in rows.toPandas().groupby("plant")}
    lagged, targets = [], []
    for days in series.values():
        power = days.power.to_numpy()[: int(len(days) * 0.8)]
        lagged += [[*power[i - 7 : i][::-1], 1.0] for i in range(7, len(power))]
        targets += list(power[7:])
    beta = np.linalg.lstsq(np.array(lagged), np.array(targets), rcond=None)[0]
    errors = defaultdict(list)
    for plant, days in series.items():
        power, actual = days.power.to_numpy(), dict(zip(pd.to_datetime(days.day), days.power))
        for i in range(max(int(len(days) * 0.8), 6), len(days)):
            history = list(power[i - 6 : i + 1])
            for h in range(1, 8):
                history.append(float(np.dot(beta, [*history[-7:][::-1], 1.0])))
                due = actual.get(pd.to_datetime(days.day.iloc[i]) + pd.Timedelta(days=h))
                if due is not None:
                    errors[plant, h].append((abs(history[-1] - due), abs(power[i] - due)))
    found = daily.backtest(rows).toPandas()
    assert len(found) == len(errors) and found.mae.mean() < found.naive_mae.mean()
    for r in found.itertuples():
        mine = np.array(errors[r.plant, r.horizon])
        assert r.pairs == len(mine) and (r.mae, r.naive_mae) == pytest.approx(tuple(mine.mean(0)), rel=1e-6)


def test_no_days(spark, data_dir):
    assert daily.backtest(daily.prepared(daily.daily(spark, os.path.join(data_dir, "sf0.01")).limit(0))).count() == 0
