import math

import numpy as np
import pytest

from sensorscope import context
from sensorscope.operators import distributions as D
from sensorscope.operators import quantiles
from sensorscope.plans import distributions
from tests.oracle import assert_same, duck

V = [1.0, 2.0, 2.0, 3.0, 3.0, 13.0]


def _long(spark, values, group="g"):
    return spark.createDataFrame([(group, v) for v in values], "variable string, value double")


def test_histogram_worked_examples(spark):
    three = D.histogram(_long(spark, V), ["variable"], bins=3).orderBy("bin").collect()
    assert [r["count"] for r in three] == [5, 0, 1]
    assert [r.lower for r in three] == [1, 5, 9]
    thirty = {r.bin: r["count"] for r in D.histogram(_long(spark, V), ["variable"]).collect()}
    assert {b: c for b, c in thirty.items() if c} == {0: 1, 2: 2, 5: 2, 29: 1}
    const = D.histogram(_long(spark, [2.0, 2.0]), ["variable"]).collect()
    assert {r.bin: r["count"] for r in const if r["count"]} == {15: 2}
    assert min(r.lower for r in const) == 1.5


def test_histogram_matches_numpy_at_edges(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.normal(0.05, 0.03, 3000), 2).tolist()
    got = D.histogram(_long(spark, values), ["variable"]).orderBy("bin").collect()
    expected, _ = np.histogram(values, bins=30)
    assert [r["count"] for r in got] == expected.tolist()


def test_density_worked_example(spark):
    rows = D.density(_long(spark, V), ["variable"]).orderBy("point").collect()
    assert len(rows) == 200
    assert math.isclose(rows[0].x, 1.0) and math.isclose(rows[-1].x, 13.0)
    assert math.isclose(rows[0].density, 0.096387292, rel_tol=1e-7)
    assert math.isclose(rows[-1].density, 0.021629945, rel_tol=1e-7)
    h = 3.125249884
    x = np.array(V)
    g = rows[57].x
    brute = np.exp(-0.5 * ((g - x) / h) ** 2).sum() / (len(x) * h * math.sqrt(2 * math.pi))
    assert math.isclose(rows[57].density, brute, rel_tol=1e-9)
    assert math.isclose(rows[57].scaled_count, brute * 6 * 12 / 30, rel_tol=1e-9)


def test_density_skips_constant(spark):
    assert D.density(_long(spark, [2.0, 2.0, 2.0]), ["variable"]).count() == 0
    assert D.density(_long(spark, [2.0]), ["variable"]).count() == 0


def test_box_worked_example(spark):
    r = D.box_stats(_long(spark, V), ["variable"]).first()
    assert (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.n_outliers) == (6, 2, 2.5, 3, 1, 3, 1)
    out = D.outliers(_long(spark, V), ["variable"]).collect()
    assert [o.value for o in out] == [13.0]


@pytest.mark.parametrize(
    "job, sql, key",
    [
        ("variable_histogram", "VARIABLE_HISTOGRAM_SQL", ["dataset", "variable", "bin"]),
        ("weekly_box_stats", "WEEKLY_BOX_STATS_SQL", ["dataset", "variable", "week"]),
        ("station_weekly_box_stats", "STATION_WEEKLY_BOX_STATS_SQL", ["station", "variable", "week"]),
        ("distinct_weeks", "DISTINCT_WEEKS_SQL", ["dataset", "variable", "week"]),
        ("weekly_outliers", "WEEKLY_OUTLIERS_SQL", ["dataset", "series", "Timestamp", "variable", "value"]),
    ],
)
def test_jobs_match_sql(spark, odd_dir, job, sql, key):
    got = getattr(distributions, job)(spark, odd_dir)
    assert_same(got, duck(getattr(distributions, sql), odd_dir), key)


def test_series_counts_match_sql(spark, odd_dir):
    got = distributions.variable_series(spark, odd_dir)
    expected = duck(distributions.VARIABLE_SERIES_SQL, odd_dir)
    assert got.count() == len(expected)


def test_empty_columns_and_validation(spark, odd_dir):
    empty = {(r.dataset, r.column_name) for r in distributions.empty_columns(spark, odd_dir).collect()}
    assert ("water_quality", "NO3") in empty
    checks = {(r.dataset, r.check_name): r.passed for r in distributions.validate_readings_table(spark, odd_dir).collect()}
    assert checks[("sru", "time_column")] and checks[("water_quality", "numeric_data")]


def _rank_range(sorted_values, v):
    """1-based lowest and highest rank that value ``v`` occupies in ``sorted_values``."""
    lo = int(np.searchsorted(sorted_values, v, side="left")) + 1
    hi = int(np.searchsorted(sorted_values, v, side="right"))
    return lo, hi


def test_approx_box_stats_rank_error_and_consistent_outliers(spark):
    rng = np.random.default_rng(3)
    groups = {
        "hot": np.round(rng.lognormal(0, 1, 60_000), 3),  # one group holding most rows
        "ties": np.repeat([1.0, 2.0, 2.0, 7.0], 500),
        "small": np.array([5.0, 1.0, 9.0, 3.0, 100.0]),
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "variable string, value double").repartition(8)
    got = {r.variable: r for r in D.approx_box_stats(df, ["variable"], accuracy=1000).collect()}
    for g, vals in groups.items():
        s = np.sort(vals)
        n = len(s)
        r = got[g]
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in set(s.tolist())
            lo, hi = _rank_range(s, q)
            exact = p * (n - 1) + 1
            assert lo - max(0.01 * n, 1) <= exact <= hi + max(0.01 * n, 1), (g, p, q, lo, hi, exact)
        iqr = r.q3 - r.q1
        assert r.n_outliers == int(((s < r.q1 - 1.5 * iqr) | (s > r.q3 + 1.5 * iqr)).sum())


def test_approx_weekly_box_stats_groups_match_exact(spark, odd_dir):
    exact = {(r.dataset, r.variable, r.week): r for r in distributions.weekly_box_stats(spark, odd_dir).collect()}
    approx = {(r.dataset, r.variable, r.week): r for r in distributions.approx_weekly_box_stats(spark, odd_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(approx[k].n == exact[k].n for k in exact)
    assert approx and all(a.q1 <= a.median <= a.q3 for a in approx.values())


def test_values_are_counted_once_for_a_box(spark):
    seen = spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    long = spark.range(1000).selectExpr("id % 3 AS k", "CAST(id % 100 AS DOUBLE) AS value").mapInArrow(counting, "k long, value double")
    assert D.box_stats(long, ["k"]).count() == 3
    assert seen.value == 1000


def test_finding_outliers_stores_no_row_per_value(spark, monkeypatch):
    stored = {}

    def counted(df, name):
        table = context.stage(df, name)
        stored[name] = table.count()
        return table

    for module in (D, quantiles):
        monkeypatch.setattr(module, "stage", counted, raising=False)
    values = np.random.default_rng(8).standard_t(3, 20_000)
    values[:6000] = values[0]  # a stuck sensor
    got = D.outliers(spark.createDataFrame([("g", float(v)) for v in values], "variable string, value double").repartition(4), ["variable"])
    q1, q3 = np.quantile(values, [0.25, 0.75])
    outside = values[(values < q1 - 1.5 * (q3 - q1)) | (values > q3 + 1.5 * (q3 - q1))]
    np.testing.assert_array_equal(np.sort([r.value for r in got.collect()]), np.sort(outside))
    assert stored and max(stored.values()) < 10


@pytest.mark.parametrize("curve", [D.histogram, D.density])
def test_curves_pass_over_the_values_twice(spark, curve):
    seen = spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    long = spark.range(1000).selectExpr("id % 3 AS k", "CAST(id AS DOUBLE) AS value").mapInArrow(counting, "k long, value double")
    assert len(curve(long, ["k"]).collect()) in (3 * 30, 3 * 200)
    assert seen.value == 2000


def test_density_equals_the_sum_of_all_kernels(spark):
    values = np.concatenate([np.random.default_rng(9).normal(300, 0.2, 5000), [290.0, 301.5, 301.5]])
    rows = D.density(_long(spark, values.tolist()), ["variable"]).orderBy("point").collect()
    h = values.std(ddof=1) * len(values) ** -0.2
    z = (np.linspace(values.min(), values.max(), 200)[:, None] - values) / h
    expected = np.exp(-0.5 * z**2).sum(axis=1) / (len(values) * h * math.sqrt(2 * math.pi))
    np.testing.assert_allclose([r.density for r in rows], expected, rtol=1e-9, atol=1e-60)
