import csv
import datetime as dt
import io
import math
import re

import pandas as pd
import pytest

from sensorscope.operators.ordinal import with_ordinal
from sensorscope.plans import timeaxis
from tests.oracle import assert_same, duck


def test_ordinal_within_groups_spans_partitions(spark):
    rows = [("a", i) for i in range(500)] + [("b", i) for i in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "g string, k long")
    got = with_ordinal(df, ["k"], group=["g"], name="i", base=0, partitions=7).collect()
    for r in got:
        expected = r.k if r.g == "a" else r.k // 3
        assert r.i == expected


def test_minute_axis_example(spark):
    df = spark.createDataFrame([("f", i + 2) for i in range(10_000)] + [("g", 5)], "source_file string, line_no long")
    timed = timeaxis.add_time_axis(df, "source_file", "line_no")
    last = timed.where("source_file = 'f'").orderBy("line_no", ascending=False).first()
    assert last.Timestamp == dt.datetime(2008, 11, 10, 22, 39)
    assert timed.where("source_file = 'g'").first().Timestamp == dt.datetime(2008, 11, 4)


@pytest.mark.parametrize(
    "job, sql, key",
    [
        ("add_minute_timestamps", "ADD_MINUTE_TIMESTAMPS_SQL", ["source_file", "line_no"]),
        ("sort_by_time", "SORT_BY_TIME_SQL", ["position"]),
        ("repeated_instants", "REPEATED_INSTANTS_SQL", ["station", "Timestamp"]),
    ],
)
def test_jobs_match_sql(spark, odd_dir, job, sql, key):
    got = getattr(timeaxis, job)(spark, odd_dir)
    assert_same(got, duck(getattr(timeaxis, sql), odd_dir), key)
NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _python_parse(lines: pd.DataFrame):
    """Independent parser with the standard csv module, for comparison."""
    out = {}
    for path, grp in lines.groupby("path"):
        grp = grp.sort_values("line_no")
        header = grp.iloc[0].line.lstrip("﻿").rstrip("\r").split(",")
        for r in grp.iloc[1:].itertuples():
            fields = next(csv.reader(io.StringIO(r.line.rstrip("\r"))), [""])
            out[(path, r.line_no)] = (header, fields)
    return out


def test_ordinal_splits_a_value_held_by_a_third_of_the_rows(spark):
    from pyspark.sql import functions as F

    n = 3000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(5.0)).otherwise(F.col("id").cast("double")).alias("v"),
        F.col("id"),
    )
    out = with_ordinal(df, ["v"], name="pos", partitions=8)
    parts = out.withColumn("p", F.spark_partition_id())
    hot = parts.where("v = 5.0").select("p").distinct().count()
    assert hot > 1  # the hot value is spread over several tasks
    rows = out.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, n + 1))
    values = [r.v for r in rows]
    assert values == sorted(values)
    assert sorted(r.id for r in rows) == list(range(n))
