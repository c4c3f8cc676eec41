import math

from sensorscope.operators.profile import profile
from sensorscope.plans import profiling
from tests.oracle import assert_same, duck


def test_worked_example(spark):
    df = spark.createDataFrame(
        [(1.0,), (2.0,), (2.0,), (3.0,), (3.0,), (13.0,), (None,), (float("nan"),)], "v double"
    )
    r = profile(df, ["v"]).first()
    assert r.Mean == 4 and r.Variance == 20 and r.Mode == 2 and r.Median == 2.5
    assert math.isclose(r.Kurtosis, 8.433, rel_tol=1e-9)
    assert math.isclose(r.Skewness, 2.294205745, rel_tol=1e-9)
    assert (r.Range, r.Min, r.Max) == (12, 1, 13)


def test_small_samples(spark):
    const = profile(spark.createDataFrame([(2.0,)] * 4, "v double"), ["v"]).first()
    assert const.Variance == 0 and const.Kurtosis is None and const.Skewness is None
    two = profile(spark.createDataFrame([(1.0,), (3.0,)], "v double"), ["v"]).first()
    assert math.isclose(two.Kurtosis, 1.0) and two.Skewness == 0
    one = profile(spark.createDataFrame([(5.0,), (None,)], "v double"), ["v"]).first()
    assert one.Variance is None and one.Median == 5 and one.Mode == 5


def test_mode_smallest_on_tie(spark):
    df = spark.createDataFrame([(3.0,), (1.0,), (3.0,), (1.0,), (2.0,)], "v double")
    assert profile(df, ["v"]).first().Mode == 1.0


def test_empty_variable_has_no_row(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, float("nan"))], "a double, b double")
    assert [r.variable for r in profile(df, ["a", "b"]).collect()] == ["a"]


def test_variable_profile_matches_sql(spark, sf001):
    got = profiling.variable_profile(spark, sf001)
    expected = duck(profiling.VARIABLE_PROFILE_SQL, sf001)
    assert_same(got, expected, ["variable"], rel=1e-6)


def test_profile_datasets_skips_bad_input(spark, sf001):
    got = profiling.profile_datasets(spark, sf001, datasets=("water_quality", "no_such_dataset", "sru_untimed"))
    assert {r.dataset for r in got.select("dataset").distinct().collect()} == {"water_quality", "sru_untimed"}


def test_raw_workbooks_to_profile_matches_sql(spark, odd_dir):
    got = profiling.raw_workbooks_to_profile(spark, odd_dir)
    expected = duck(profiling.RAW_WORKBOOKS_TO_PROFILE_SQL, odd_dir)
    assert_same(got, expected, ["variable"], rel=1e-6)


def test_rerun_keeps_earlier_result_readable(spark, odd_dir):
    first = profiling.variable_profile(spark, odd_dir)
    expected = sorted(first.collect())
    second = profiling.variable_profile(spark, odd_dir)
    assert sorted(first.collect()) == expected == sorted(second.collect())
    assert first.inputFiles() and not set(first.inputFiles()) & set(second.inputFiles())
