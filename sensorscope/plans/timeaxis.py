"""Time-axis jobs: a one-minute axis for untimed exports, global time order, repeated instants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import output_path
from sensorscope.functions.parsing import clean_double
from sensorscope.functions.timestamps import minutes_after, week_label
from sensorscope.operators.distributions import box_stats
from sensorscope.operators.ordinal import with_ordinal
from sensorscope.operators.reshape import to_long
from sensorscope.sources.sinks import write_csv
from sensorscope.sources.tables import SRU_VARIABLES, TIME_COLUMN, WQ_READINGS, read_table

# Untimed plant exports hold one row a minute from this instant.
AXIS_START = "2008-11-04 00:00:00"


def add_time_axis(df: DataFrame, file_col: str, order_col: str, start: str = AXIS_START) -> DataFrame:
    """Give each file's rows ``start + i`` minutes, i their 0-based rank by ``order_col``.

    Ranks come from :func:`with_ordinal`, which numbers rows per file without
    holding any file in a single task.
    """
    ranked = with_ordinal(df, [order_col], group=[file_col], name="_i", base=0)
    return ranked.withColumn(TIME_COLUMN, minutes_after(start, F.col("_i"))).drop("_i")


def write_per_file(df: DataFrame, file_col: str, order_col: str, path: str) -> None:
    """One CSV folder per source file, rows in file order, Timestamp first, no index column."""
    cols = [c for c in df.columns if c not in (file_col, order_col)]
    ordered = df.repartitionByRange(file_col, order_col).sortWithinPartitions(file_col, order_col)
    write_csv(ordered.select(file_col, *cols), path, partition_by=[file_col])


def timed_sru_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_table(spark, source_dir, "sru_raw_rows")
    timed = add_time_axis(raw, "source_file", "line_no")
    return timed.select("source_file", "line_no", TIME_COLUMN, *SRU_VARIABLES)


def add_minute_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Give untimed plant exports a one-minute time axis and store one CSV per source file."""
    timed = timed_sru_rows(spark, source_dir)
    write_per_file(
        timed.select("source_file", TIME_COLUMN, *SRU_VARIABLES, "line_no"),
        "source_file", "line_no", output_path(spark, "timed_exports"),
    )
    return timed


def timestamped_sru_weekly_boxes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly box statistics of untimed plant exports once they have their time axis."""
    timed = timed_sru_rows(spark, source_dir).withColumn("week", week_label(TIME_COLUMN))
    return box_stats(to_long(timed, ["week"], SRU_VARIABLES), ["variable", "week"])


def sort_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Water-quality readings numbered by time (NULL last), then station and readings."""
    df = read_table(spark, source_dir, "wq_readings").select("station", TIME_COLUMN, *WQ_READINGS)
    order = [F.col(TIME_COLUMN).asc_nulls_last(), F.col("station").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in WQ_READINGS
    ]
    return with_ordinal(df, order, name="position").select("position", "station", TIME_COLUMN, *WQ_READINGS)


def repeated_instants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station times occurring more than once, with how many distinct rows they hold.

    Two aggregates: rows are first grouped by every column (Spark's grouping treats
    NULL as equal to NULL and NaN as equal to NaN), then the distinct rows are counted
    per station and time.
    """
    df = read_table(spark, source_dir, "wq_readings").where(F.col(TIME_COLUMN).isNotNull())
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = rows.groupBy("station", TIME_COLUMN).agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per.where(F.col("n_rows") > 1).select(
        "station", TIME_COLUMN, F.col("n_rows").cast("bigint").alias("n_rows"), F.col("n_distinct").cast("bigint").alias("n_distinct")
    )


# DuckDB SQL of add_minute_timestamps.
ADD_MINUTE_TIMESTAMPS_SQL = """
SELECT source_file, line_no,
       TIMESTAMP '2008-11-04 00:00:00' + to_minutes(CAST(row_number() OVER (PARTITION BY source_file ORDER BY line_no) - 1 AS BIGINT)) AS "Timestamp",
       "FT501", "FT503", "FT506", "FT517", "FT530", "FT532", "FT533", "TI516", "TI522", "TI539", "AI508"
FROM sru_raw_rows
"""

# DuckDB SQL of sort_by_time.
SORT_BY_TIME_SQL = """
SELECT row_number() OVER (ORDER BY "Timestamp" NULLS LAST, station NULLS LAST, "ph" NULLS LAST, "Temp" NULLS LAST,
                                   "Cond" NULLS LAST, "DO" NULLS LAST, "Turbidity" NULLS LAST) AS position,
       station, "Timestamp", "ph", "Temp", "Cond", "DO", "Turbidity"
FROM wq_readings
"""

# DuckDB SQL of repeated_instants.
REPEATED_INSTANTS_SQL = """
SELECT station, "Timestamp", CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (ph, "Temp", "Cond", "DO", "Turbidity", "NO3")) AS BIGINT) AS n_distinct
FROM wq_readings WHERE "Timestamp" IS NOT NULL
GROUP BY station, "Timestamp" HAVING count(*) > 1
"""
