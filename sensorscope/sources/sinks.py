"""Writers for cleaned tables, statistics tables and CSV exports.

Every store goes to a new folder ``<path>/run-<UTC time>-<id>``, written with
``mode("error")``: a run never replaces or removes what an earlier run stored, and
the DataFrame a job returns keeps reading its own run even if the job runs again.
The run folders sort by time; ``read_latest`` reads the last complete one.  A table below the
output root can also be read by name: ``spark.table("sensorscope_cleaned_readings")`` is what the
last run stored below ``cleaned/readings``.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from sensorscope.context import output_root

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def run_folder() -> str:
    """A new, time-ordered folder name for one store."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def _run_path(path: str, run: str | None) -> str:
    return f"{path.rstrip('/')}/{run or run_folder()}"


def table_name(spark: SparkSession, path: str) -> str | None:
    """The name by which the table below ``path`` is found in the catalog; None outside the output root."""
    root = output_root(spark).rstrip("/") + "/"
    return "sensorscope_" + re.sub(r"\W+", "_", path.removeprefix(root).strip("/")).lower() if path.startswith(root) else None


def write_table(df: DataFrame, path: str, partition_by=None, run: str | None = None) -> DataFrame:
    """Store ``df`` as Parquet in a new run folder below ``path`` and return the stored table.

    Once it is complete the table's name in the catalog moves to this run; earlier runs stay where they are.
    """
    target = _run_path(path, run)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    spark = df.sparkSession
    if name := table_name(spark, path):
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{target}`")
    return spark.read.parquet(target)


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The table as the last complete run stored it; earlier runs below ``path`` are not read."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    runs = sorted(s.getPath().toString() for s in files.listStatus(folder) if s.getPath().getName().startswith("run-"))
    complete = [r for r in runs if files.exists(spark._jvm.org.apache.hadoop.fs.Path(r, "_SUCCESS"))]
    if not complete:
        raise FileNotFoundError(f"no complete run below {path}")
    return spark.read.parquet(complete[-1])


def write_csv(df: DataFrame, path: str, partition_by=None, run: str | None = None) -> str:
    """CSV with a header row and no index column in a new run folder; returns that folder.

    Times are written as ``yyyy-MM-dd HH:mm:ss``.
    """
    target = _run_path(path, run)
    writer = (
        df.write.mode("error")
        .option("header", True)
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .option("timestampFormat", CSV_TIME_FORMAT)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(target)
    return target


def write_stats(df: DataFrame, path: str) -> DataFrame:
    """Store a statistics table (one row per variable, ``variable`` first).

    One run folder holds it as Parquet for typed reuse and as a single CSV file for
    people; both are small, so the CSV goes through one task.
    """
    run = run_folder()
    stored = write_table(df, f"{path}/parquet", run=run)
    write_csv(stored.coalesce(1), f"{path}/csv", run=run)
    return stored
