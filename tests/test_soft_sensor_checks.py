import math
import os

import numpy as np
import pandas as pd
import pytest

from sensorscope.operators.comoments import of_rows
from sensorscope.plans import soft_sensor_checks as checks


def _usable(folder, table, columns):
    rows = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    return rows.dropna(subset=list(columns))


def _expected(train, test, inputs, target):
    """Plain least squares on the rows themselves."""
    out = {"n_train": len(train), "n_test": len(test), "rmse": None, "bias": None, "rmse_mean": None}
    y = test[target].to_numpy()
    if len(train):
        out["rmse_mean"] = math.sqrt(np.mean((train[target].mean() - y) ** 2))
        design = np.column_stack([np.ones(len(train)), train[list(inputs)] - train[list(inputs)].mean()])
        if np.linalg.matrix_rank(design / np.maximum(1e-300, np.abs(design).max(axis=0))) == design.shape[1]:
            b = np.linalg.lstsq(design, train[target].to_numpy(), rcond=None)[0]
            error = np.column_stack([np.ones(len(test)), test[list(inputs)] - train[list(inputs)].mean()]) @ b - y
            out |= {"rmse": math.sqrt(np.mean(error**2)), "bias": error.mean()}
    return out


def _compare(got, expected):
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        for name, value in row.items():
            if value is None:
                assert got[key][name] is None, (key, name, got[key])
            else:
                assert math.isclose(got[key][name], value, rel_tol=1e-6, abs_tol=1e-9), (key, name, got[key][name], value)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_weeks_and_series_equal_plain_fits(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    weeks, series = {}, {}
    for dataset, table, key, inputs, target in checks.SETUPS:
        rows = _usable(source, table, [*inputs, target])
        for name in rows[key].unique():
            series[dataset, name] = _expected(rows[rows[key] != name], rows[rows[key] == name], inputs, target)
        timed = rows.dropna(subset=["Timestamp"])
        monday = timed["Timestamp"].dt.to_period("W").dt.start_time
        for week in monday.unique():
            label = f"{week:%Y-%m-%d}/{week + pd.Timedelta(days=6):%Y-%m-%d}"
            weeks[dataset, label] = _expected(timed[monday < week], timed[monday == week], inputs, target)
    got = checks.soft_sensor_weekly_retraining(spark, source).collect()
    _compare({(r["dataset"], r["week"]): r.asDict() for r in got}, weeks)
    got = checks.soft_sensor_unseen_series(spark, source).collect()
    _compare({(r["dataset"], r["series"]): r.asDict() for r in got}, series)


def test_tied_inputs_settle_no_fit():
    draw = np.random.default_rng(1)
    x = draw.normal(5, 1, (50, 3))
    x[:, 1] = 2 * x[:, 0] + 1
    assert checks.fitted(of_rows(x)) is None and checks.fitted(of_rows(x[:, [0, 2]])) is not None
    assert checks.fitted(of_rows(np.column_stack([np.full(50, 0.1), x[:, 2]]))) is None

