"""Line charts, drift, unusual states and the training table, against SQL or plain row-by-row versions."""

import datetime as dt
import itertools
import math
import os
import statistics

import numpy as np
import pandas as pd
import pytest

from sensorscope.context import stage
from sensorscope.plans import drift, line_charts, soft_sensor_checks, training_table, unusual_states
from sensorscope.plans.soft_sensor import SRU_INPUTS
from sensorscope.sources.tables import SRU_TARGET
from tests.oracle import assert_same, duck

MINUTE = dt.timedelta(minutes=1)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_charts_and_drift_equal_sql(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    points = line_charts.line_chart_points(spark, source)
    assert_same(points, duck(line_charts.LINE_CHART_POINTS_SQL, source), ["dataset", "series", "variable", "pixel"])
    moved = drift.weekly_distribution_drift(spark, source)
    assert_same(moved, duck(drift.WEEKLY_DISTRIBUTION_DRIFT_SQL, source), ["dataset", "variable", "week"])


def test_pixels_of_long_and_single_charts(spark):
    times = [dt.datetime(1000, 1, 1), dt.datetime(2500, 6, 1), dt.datetime(9999, 1, 1)]
    rows = [("long", t, 1.0) for t in times] + [("one", times[0], v) for v in (3.0, 2.0)]
    points = line_charts.chart_points(spark.createDataFrame(rows, "c string, Timestamp timestamp_ntz, value double"), ["c"]).collect()
    middle = 1200 * (times[1] - times[0]) // (times[2] - times[0])
    assert sorted((r["c"], r["pixel"], r["n"], r["last_value"]) for r in points) == [
        ("long", 0, 1, 1.0), ("long", middle, 1, 1.0), ("long", 1199, 1, 1.0), ("one", 0, 2, 2.0)
    ]


def test_drift_of_many_periods(spark):
    draw = np.random.default_rng(3)
    groups = {(v, f"{w:03}"): draw.integers(w, w + 9, draw.integers(1, 12)).tolist() for v in "ab" for w in range(0, 45, 1 + (v == "b"))}
    rows = [(*key, float(x)) for key, xs in groups.items() for x in xs]
    found = drift.drift_from_earlier(spark.createDataFrame(rows, "v string, week string, value double"), ["v"]).collect()
    assert len(found) == len(groups)
    for r in found:
        own = groups[r["v"], r["week"]]
        earlier = [x for (v, w), xs in groups.items() if v == r["v"] and w < r["week"] for x in xs]
        share = lambda xs, limit: sum(x <= limit for x in xs) / len(xs)
        expected = max(abs(share(own, x) - share(earlier, x)) for x in own + earlier) if earlier else None
        assert (r["n"], r["n_earlier"]) == (len(own), len(earlier)) and r["ks"] == pytest.approx(expected)
    nothing = spark.createDataFrame([], "v string, week string, value double")
    assert drift.drift_from_earlier(nothing, ["v"]).count() == 0


def test_values_are_stored_once_however_many_weeks_there_are(spark, monkeypatch):
    stored = []

    def counting(df, name):
        out = stage(df, name)
        stored.append(out.count())
        return out

    for module in ("plans.drift", "operators.sweep"):
        monkeypatch.setattr(f"sensorscope.{module}.stage", counting)
    rows = [("v", f"{week:02}", float(value)) for week in range(60) for value in range(week, week + 100)]
    found = drift.drift_from_earlier(spark.createDataFrame(rows, "v string, week string, value double"), ["v"])
    assert found.count() == 60
    # besides the values at most a row per week and partition, and the weeks themselves
    assert sum(stored) < 6000 + 60 * 10


def test_distances_equal_those_from_each_covariance(spark, odd_dir):
    found = unusual_states.unusual_operating_states(spark, odd_dir).toPandas()
    for dataset, table, _, variables in unusual_states.SETUPS:
        names = sorted(variables)
        x = pd.read_parquet(os.path.join(odd_dir, f"{table}.parquet"), columns=names).dropna().to_numpy()

        def distance(keep):
            off = x[:, keep] - x[:, keep].mean(axis=0)
            return np.einsum("ij,jk,ik->i", off, np.linalg.inv(np.cov(off.T)), off)

        every = list(range(len(names)))
        whole = distance(every)
        without = np.stack([distance([k for k in every if k != j]) for j in every])
        limit = np.quantile(whole, 0.75) + 1.5 * np.subtract(*np.quantile(whole, [0.75, 0.25]))
        got = found[found["dataset"] == dataset].sort_values("distance")
        order = np.argsort(whole)
        np.testing.assert_allclose(got["distance"], whole[order], rtol=1e-7)
        assert got["unusual"].sum() == (whole > limit).sum()
        assert sorted(got["variable"]) == sorted(names[j] for j in without.argmin(axis=0))


def test_tied_or_constant_variables_have_no_distances(spark):
    rows = spark.createDataFrame([(float(x), 2.0 * x, float(x * x % 7), 5.0) for x in range(30)], "a double, b double, c double, d double")
    assert unusual_states.distances(rows.select("a", "b", "c"), ["a", "b", "c"]).count() == 0
    assert unusual_states.distances(rows.select("c", "d"), ["c", "d"]).count() == 0
    assert unusual_states.distances(rows, ["a", "c"]).columns == ["b", "d", "distance", "variable"]


def _prepared(rows, inputs):
    """The training rows of one run, one value at a time; ``rows`` maps times to lists of input values."""
    times = sorted(rows)
    every = list(times)
    for a, b in itertools.pairwise(times):
        if b - a <= 10 * MINUTE:
            every += itertools.takewhile(lambda t: t < b, (a + k * MINUTE for k in range(1, 11)))
    out = {t: [None] * inputs + [0] for t in every}
    for k in range(inputs):
        stored = [(t, rows[t][k]) for t in times if not math.isnan(rows[t][k])]
        kept = {}
        for t, v in stored:
            near = [w for u, w in stored if abs(u - t) <= 15 * MINUTE]
            m = statistics.median(near)
            if abs(v - m) <= 3 * 1.4826 * statistics.median(abs(w - m) for w in near):
                kept[t] = v
        for t in every:
            if t in kept:
                out[t][k] = kept[t]
                continue
            before, after = max((u for u in kept if u < t), default=None), min((u for u in kept if u > t), default=None)
            if before and after and after - before <= 10 * MINUTE:
                out[t][k] = kept[before] + (t - before) / (after - before) * (kept[after] - kept[before])
                out[t][-1] += 1
    return out


def test_training_rows_equal_a_plain_version(spark):
    draw = np.random.default_rng(8)
    # made-up readings over a change of weeks, with spikes, missing values and absent minutes
    start, runs = dt.datetime(2024, 1, 7, 22, 0), {}
    for run in "ab":
        at = np.cumsum(draw.choice([1, 1, 1, 1, 2, 4, 10, 11], 150))
        values = draw.normal(5, 1, (len(at), 2)).round(2) + np.where(draw.random((len(at), 2)) < 0.05, 40, 0)
        values[draw.random(values.shape) < 0.2] = np.nan
        runs[run] = {start + int(m) * MINUTE + (run == "b") * dt.timedelta(seconds=7): v.tolist() for m, v in zip(at, values)}
    rows = [(run, t, *v, 1.0) for run, found in runs.items() for t, v in found.items()]
    table = spark.createDataFrame(rows, "run string, Timestamp timestamp_ntz, x double, y double, target double")
    prepared = training_table.prepare(table, "run", ["x", "y"], "target").cache()
    got = {(r["run"], r["Timestamp"]): r for r in prepared.collect()}
    expected = {(run, t): v for run, found in runs.items() for t, v in _prepared(found, 2).items()}
    assert got.keys() == expected.keys() and prepared.count() == len(expected)
    for (run, t), (x, y, n_filled) in expected.items():
        r = got[run, t]
        assert (r["x"], r["y"]) == (pytest.approx(x), pytest.approx(y)) and r["filled"].bit_count() == n_filled
        assert r["target"] == (1.0 if t in runs[run] else None)
    report = {(r["run"], r["input"]): r for r in training_table.repairs(prepared, "run", ["x", "y"]).collect()}
    for (run, name), r in report.items():
        own = [v["xy".index(name)] for (of, _), v in expected.items() if of == run]
        assert r["n_spikes"] > 0 and r["n_filled"] > 0 and r["n_missing"] == own.count(None)


def test_training_table_is_stored_with_its_report(spark, odd_dir):
    table = training_table.plant_training_table(spark, odd_dir)
    again = training_table.plant_training_table(spark, odd_dir)
    assert table.count() == again.count() == spark.table("sensorscope_training_plant").count()
    stored = pd.read_parquet(os.path.join(odd_dir, "sru_readings.parquet"))
    assert table.where(f"{SRU_TARGET} IS NOT NULL").count() == stored[SRU_TARGET].notna().sum()
    assert spark.table("sensorscope_training_plant_repairs").count() == stored["run"].nunique() * len(SRU_INPUTS)


def _error(rows, series, inputs, target):
    """Root mean squared error over all series, each estimated by the fit on the others."""
    total = 0.0
    for name in rows[series].unique():
        train, test = rows[rows[series] != name], rows[rows[series] == name]
        design = lambda part: np.column_stack([np.ones(len(part)), part[inputs] - rows[inputs].mean()])
        b = np.linalg.lstsq(design(train), train[target].to_numpy(), rcond=None)[0]
        total += ((design(test) @ b - test[target]) ** 2).sum()
    return math.sqrt(total / len(rows))


def test_inputs_are_added_by_their_use_on_unseen_series(spark, odd_dir):
    got = soft_sensor_checks.soft_sensor_input_selection(spark, odd_dir).toPandas()
    for dataset, table, series, inputs, target in soft_sensor_checks.SETUPS:
        rows = pd.read_parquet(os.path.join(odd_dir, f"{table}.parquet")).dropna(subset=[*inputs, target])
        steps = got[got["dataset"] == dataset].sort_values("step")
        chosen = []
        for step in steps.itertuples():
            errors = {c: _error(rows, series, [*chosen, c], target) for c in inputs if c not in chosen}
            assert step.input == min(errors, key=errors.get) and step.rmse == pytest.approx(errors[step.input], rel=1e-6)
            chosen.append(step.input)
        assert len(chosen) == len(inputs) and steps["chosen"].sum() == steps["rmse"].argmin() + 1


def test_selection_needs_two_series_and_skips_repeated_inputs(spark):
    draw = np.random.default_rng(2)
    rows = [(s, float(x), float(2 * x), float(z), float(x + 0.1 * z)) for s in "abc" for x, z in draw.normal(0, 1, (20, 2))]
    table = spark.createDataFrame(rows, "s string, a double, copy double, z double, y double")
    steps = soft_sensor_checks.select_inputs(table, "s", ["copy", "z", "a"], "y")
    assert [name for _, name, *_ in steps] == ["a", "z"] and all(chosen for *_, chosen in steps)
    assert soft_sensor_checks.select_inputs(table.where("s = 'a'"), "s", ["a", "z"], "y") == []
