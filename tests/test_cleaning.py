import datetime as dt

import pytest
from sensorscope.plans import cleaning
from tests.oracle import assert_same, duck

RAW_SCHEMA = (
    "delivery_id bigint, source_file string, sheet_name string, sheet_index int, row_no bigint, "
    "Timestamp string, ph string, Temp string, Cond string, DO string, Turbidity string, Cl string, NO3 string"
)


def _raw(spark):
    # Made-up sheet rows for the test: sheet a carries Cl, sheet b lacks it.
    rows = [
        (1, "x/a.xlsx", "a", 0, 2, "05-03-2024 07:09", "7,125", "20", "210", "6.5", "0.9", "", None),
        (1, "x/a.xlsx", "a", 0, 3, "45292.5", "7.2", "20", "210", "6.5", "0.9", "1", None),
        (1, "x/a.xlsx", "a", 0, 4, "31-02-2024 00:00", "7,1", "20", "210", "6.5", "0.9", "", None),
        (1, "x/a.xlsx", "b", 1, 2, " 2-1-2024 0:05 ", "7,13", "20", "210", "6.5", "0.9", None, None),
        (1, "x/a.xlsx", "b", 1, 3, "45293", "NA", "20", "210", "6.5", "0.9", None, None),
        (1, "x/a.xlsx", "b", 1, 4, "", "7,14", "20", "210", "6.5", "0.9", None, None),
        (2, "y/b.xlsx", "c", 0, 2, "1e18", "7", "20", "210", "6.5", "0.9", None, None),
        (2, "y/b.xlsx", "c", 0, 3, "15-08-2023 16:36:00", "7", "20", "210", "6.5", "0.9", None, None),
        (2, "y/b.xlsx", "c", 0, 4, "45153.6951388889", "7.1d", "20", "210", "6.5", "0.9", None, None),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.mark.parametrize(
    "job, sql, key",
    [
        ("clean_workbook_readings", "CLEAN_WORKBOOK_READINGS_SQL", ["position"]),
        ("workbook_cleaning_audit", "WORKBOOK_CLEANING_AUDIT_SQL", ["delivery_id"]),
        ("timestamp_format_counts", "TIMESTAMP_FORMAT_COUNTS_SQL", ["delivery_id"]),
        ("serial_conversion_examples", "SERIAL_CONVERSION_EXAMPLES_SQL", ["delivery_id", "example"]),
        ("workbook_sheet_inventory", "WORKBOOK_SHEET_INVENTORY_SQL", ["delivery_id", "sheet_index"]),
    ],
)
def test_jobs_match_sql(spark, odd_dir, job, sql, key):
    got = getattr(cleaning, job)(spark, odd_dir)
    assert_same(got, duck(getattr(cleaning, sql), odd_dir), key)


@pytest.mark.parametrize(
    "job, sql, key",
    [
        ("repair_workbook_timestamps", "REPAIR_WORKBOOK_TIMESTAMPS_SQL", ["delivery_id", "sheet_index", "row_no", "Timestamp", "ph"]),
        ("rejected_workbook_rows", "REJECTED_WORKBOOK_ROWS_SQL", ["delivery_id", "sheet_index", "row_no", "Timestamp"]),
    ],
)
def test_row_level_jobs_match_sql(spark, odd_dir, job, sql, key):
    got = getattr(cleaning, job)(spark, odd_dir)
    expected = duck(getattr(cleaning, sql), odd_dir)
    assert got.count() == len(expected)
    assert_same(got, expected, key)


def test_cleaned_table_by_week_round_trip(spark, odd_dir):
    stored = cleaning.cleaned_table_by_week(spark, odd_dir)
    cleaned = cleaning.cleaned_readings(spark, odd_dir)
    assert stored.count() == cleaned.count()
    week = stored.select("week").first().week
    one = stored.where(stored.week == week).count()
    assert one == cleaned.where(cleaning.week_label("Timestamp") == week).count()
