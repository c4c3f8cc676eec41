import math
import os

import numpy as np
import pytest

from sensorscope.context import stage
from sensorscope.operators.sweep import BELOW, UP_TO, VALUE, count_values


def _points(spark, x, y, pair=0):
    n = len(x)
    rows = [(pair, n, int(a), int(b)) for a, b in zip(x, y)]
    return spark.createDataFrame(rows, "pair int, n long, x long, y long")


def _sample(spark, n=3000, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n)
    y = 0.8 * x + 0.6 * rng.normal(size=n)
    q = np.round(rng.normal(size=n), 1)
    stuck = np.where(rng.random(n) < 0.5, 0.14, np.round(rng.normal(0.2, 0.05, n), 3))
    gappy = np.where(rng.random(n) < 0.1, np.nan, x)
    rows = [(f"r{i}", float(x[i]), float(y[i]), float(q[i]), float(stuck[i]), float(gappy[i])) for i in range(n)]
    return spark.createDataFrame(rows, "key string, x double, y double, q double, s double, g double")


def test_counts_below_bounds_equal_plain_counts(spark):
    rng = np.random.default_rng(9)
    # one value makes up half of a group
    values = [(g, int(v), VALUE, i) for g in (0, 1) for i, v in enumerate(np.where(rng.random(400) < 0.5, 5, rng.integers(0, 12, 400)))]
    bounds = [(g, int(v), kind, i) for g in (0, 1, 2) for kind in (BELOW, UP_TO) for i, v in enumerate(rng.integers(-2, 14, 60))]
    rows = spark.createDataFrame(values + bounds, "group int, at long, kind int, id long")
    got = {(r["group"], r["kind"], r["id"]): r["count"] for r in count_values(rows, groups=3, partitions=7).collect()}
    for g, at, kind, i in bounds:
        assert got[g, kind, i] == sum(v < at + (kind == UP_TO) for group, v, _, _ in values if group == g)
    assert len(got) == len(bounds)
