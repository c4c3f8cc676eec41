"""What jobs leave in their output folders, and profiles kept as value counts."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from sensorscope.context import output_path
from sensorscope.operators.profile import profile, profile_from_counts
from sensorscope.operators.reshape import drop_columns
from sensorscope.plans import cleaning, distributions, timeaxis
from sensorscope.sources.sinks import read_latest, write_table


def _last_run(spark, *parts):
    return sorted(glob.glob(os.path.join(output_path(spark, *parts).removeprefix("file:"), "run-*")))[-1]


def _files(folder, column):
    """Header and rows of the CSV files of each value of a partition column, in file order."""
    found = {}
    for path in sorted(glob.glob(f"{folder}/**/{column}=*/*.csv", recursive=True)):
        with open(path, newline="", encoding="utf-8") as lines:
            header, *rows = csv.reader(lines)
        name = os.path.basename(os.path.dirname(path))
        assert found.setdefault(name, (header, []))[0] == header
        found[name][1].extend(rows)
    return found


@pytest.mark.parametrize("job, folder, column", [
    (timeaxis.add_minute_timestamps, ("timed_exports",), "source_file"),
])
def test_timed_exports_begin_with_the_time_and_keep_file_order(spark, odd_dir, job, folder, column):
    rows = job(spark, odd_dir)
    files = _files(_last_run(spark, *folder), column)
    assert len(files) == rows.select(column).distinct().count()
    assert sum(len(r) for _, r in files.values()) == rows.count()
    for header, lines in files.values():
        assert header == ["Timestamp", *timeaxis.SRU_VARIABLES]
        assert [r[0] for r in lines] == sorted(r[0] for r in lines)


def test_first_sheet_files_hold_sheet_cells_only(spark, odd_dir):
    rows = cleaning.workbook_first_sheet_to_csv(spark, odd_dir)
    files = _files(_last_run(spark, "first_sheet_csv"), "stem")
    kept = rows.groupBy("stem").agg(F.count("*").alias("n"), F.count("Cl").alias("Cl"), F.count("NO3").alias("NO3")).collect()
    assert len(files) == len(kept)
    for r in kept:
        header, lines = files[f"stem={r['stem']}"]
        assert header == ["Timestamp", "ph", "Temp", "Cond", "DO", "Turbidity", *(c for c in ("Cl", "NO3") if r[c])]
        assert len(lines) == r["n"]


def test_a_rerun_replaces_what_readers_see(spark, odd_dir):
    once = cleaning.cleaned_table_by_week(spark, odd_dir).count()
    cleaning.cleaned_table_by_week(spark, odd_dir)
    table = read_latest(spark, output_path(spark, "cleaned", "by_week"))
    assert table.count() == once
    week = table.first()["week"]
    assert {r["week"] for r in table.where(F.col("week") == week).select("week").distinct().collect()} == {week}
    with pytest.raises(Exception):
        read_latest(spark, output_path(spark, "never written"))


@pytest.mark.parametrize("values", [[0.003] * 3, [0.1] * 7, [1.5], [1.0, 2.0], [1.0, 2.0, 4.0], [1.0, 2.0, 2.0, 9.0, 0.5]])
def test_profile_from_counts_equals_profile(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    counts = rows.select(F.lit("x").alias("variable"), F.col("x").alias("value")).groupBy("variable", "value").count()
    one, other = profile(rows, ["x"]).first().asDict(), profile_from_counts(counts).first().asDict()
    assert {k: v and round(v, 9) for k, v in one.items() if k != "variable"} == {
        k: other[k] and round(other[k], 9) for k in one if k != "variable"
    }


def test_named_columns_go(spark, odd_dir):
    assert distributions.drop_named_columns(spark, odd_dir).columns == ["station", "ph", "Temp", "Cond", "DO", "Turbidity"]
    with pytest.raises(ValueError, match="PH"):
        drop_columns(spark.createDataFrame([(1,)], "ph int"), ["PH"], strict=True)


def test_a_plain_table_name_shows_the_last_run_only(spark):
    path = output_path(spark, "made up", "table")
    first = write_table(spark.createDataFrame([(1, "a"), (2, "b")], "id int, week string"), path, partition_by=["week"])
    second = write_table(spark.createDataFrame([(3, "c", 0.5)], "id int, week string, more double"), path, partition_by=["week"])
    assert [tuple(r) for r in spark.table("sensorscope_made_up_table").select("id", "week", "more").collect()] == [(3, "c", 0.5)]
    assert first.count() == 2 and second.count() == 1
