import numpy as np
import pandas as pd

from sensorscope.operators.quantiles import quantiles_from_counts


def test_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(5)
    rows = []
    # "hot" holds a third of all readings; "tiny" one reading; "flat" a single repeated value
    for g, n in (("hot", 6000), ("a", 4000), ("b", 2000), ("tiny", 1), ("flat", 50)):
        vals = np.round(rng.normal(size=n), 2) if g != "flat" else np.full(n, 1.5)
        rows += [(g, float(v)) for v in vals]
    pdf = pd.DataFrame(rows, columns=["g", "value"])
    counts = spark.createDataFrame(pdf).groupBy("g", "value").count().withColumnRenamed("count", "cnt")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r.g: r for r in quantiles_from_counts(counts, ["g"], probs).collect()}
    assert set(got) == set(pdf.g)
    for g, grp in pdf.groupby("g"):
        r = got[g]
        assert r.n == len(grp)
        for i, p in enumerate(probs):
            assert np.isclose(r[f"q{i}"], np.percentile(grp["value"], p * 100), rtol=1e-12, atol=1e-12), (g, p)


def test_quantiles_without_groups_equal_spark_percentile(spark):
    from pyspark.sql import functions as F

    df = spark.range(1001).select((F.col("id") % 37 * 0.1).alias("value"))
    counts = df.groupBy("value").agg(F.count(F.lit(1)).alias("cnt"))
    got = quantiles_from_counts(counts, [], [0.25, 0.5, 0.75]).first()
    exp = df.agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")).first().q
    assert got.n == 1001
    assert [got.q0, got.q1, got.q2] == exp


def test_values_of_any_size_and_null_groups_are_selected_exactly(spark):
    rng = np.random.default_rng(6)
    values = np.concatenate([rng.normal(size=3000) * 10.0 ** rng.integers(-300, 300, 3000), 1 + rng.random(3000) * 1e-9, [0.0, 1e308, -1e308, np.inf]])
    rows = [(None if k % 2 else "x", float(v)) for k, v in enumerate(values)]
    counts = spark.createDataFrame(rows, "g string, value double").groupBy("g", "value").count()
    probs = [0.0, 0.1, 0.37, 0.5, 0.93]
    got = {r.g: r for r in quantiles_from_counts(counts, ["g"], probs, weight="count").collect()}
    for g, own in (("x", values[::2]), (None, values[1::2])):
        assert got[g].n == len(own)
        np.testing.assert_allclose([got[g][f"q{i}"] for i in range(len(probs))], np.quantile(own, probs), rtol=1e-12)
