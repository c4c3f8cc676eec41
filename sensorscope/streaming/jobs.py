"""Streaming and incremental jobs.

Every job keeps its progress in a checkpoint folder below the output root, keyed by
the source folder, so a stopped job resumes where it stopped:

* Structured Streaming jobs read the tables as file streams and run with an
  ``availableNow`` trigger (drain what has arrived, then stop).  Their
  ``foreachBatch`` sinks write each micro-batch to ``batch=<id>/attempt=<start>``
  with ``mode("error")``; nothing stored is ever replaced or removed.  A batch
  replayed after a failure reads the same input offsets, so readers keep only the
  last attempt of each batch and never see a copy.
* Stateful jobs keep value counts in the state store (complete output mode); the
  exact statistics are recomputed from those counts after each batch, and the
  latest batch's table is the current one.
* Jobs that revise earlier output (weekly outlier flags, per-file time axes, corrected
  estimates) keep the rows of a group together, so a batch reads back only the groups it
  touched.  It stores their new output; readers take, for each group, that of the last
  batch that touched it.
* Only a folder that is not there yet counts as "nothing stored"; one that can't be read stops the job.
* Late rows are never dropped: no watermark limits the state.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorscope.context import join_small, output_path
from sensorscope.functions.parsing import clean_double
from sensorscope.functions.timestamps import MINUTE, microseconds, week_label
from sensorscope.operators import cleaning as C
from sensorscope.operators.distributions import box_stats_from_counts, outliers
from sensorscope.operators.profile import profile_from_counts
from sensorscope.operators.regression import prediction
from sensorscope.operators.reshape import to_long
from sensorscope.plans.soft_sensor import MODEL_SCHEMA, SRU_INPUTS, soft_sensor_linear_ai508
from sensorscope.plans.timeaxis import add_time_axis
from sensorscope.sources import csv_lines as L
from sensorscope.sources.tables import SRU_TARGET, SRU_VARIABLES, TIME_COLUMN, double_columns, table_path


#: Folders over which the groups of a revising job are spread.
PARTS = 256
#: Errors of this long before a reading correct its estimate.
CORRECTED_BY = 60 * MINUTE


def _on_file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _is_dir(spark: SparkSession, path: str) -> bool:
    files, p = _on_file_system(spark, path)
    return files.getFileStatus(p).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    files, p = _on_file_system(spark, path)
    return files.exists(p)


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table as a file stream: a folder of Parquet files, or a single Parquet file."""
    path = table_path(source_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path if _is_dir(spark, path) else path + "*")


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder holding a job's checkpoint and outputs for one source folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, "streams", job, digest)


def drain(writer, checkpoint: str) -> None:
    """Run a stream until everything that has arrived is processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def attempt_id() -> str:
    """A time-ordered id for one start of a streaming or incremental job."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_batch(df: DataFrame, root: str, batch_id: int, attempt: str, key: str | None = None) -> None:
    """Store one batch's output in its own new folder; a replay gets another attempt folder.

    With ``key`` the rows of a group share one of ``PARTS`` folders.
    """
    target = f"{root}/batch={batch_id}/attempt={attempt}"
    if key:
        df.withColumn("part", _part(key)).hint("rebalance", "part").write.mode("error").partitionBy("part").parquet(target)
    else:
        df.write.mode("error").parquet(target)


def _part(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def _stored(spark: SparkSession, root: str, schema: T.StructType | str, parted: bool = False) -> DataFrame:
    """Everything stored below ``root``, all attempts, with ``batch`` and ``attempt``."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else T.StructType(list(schema.fields))
    for name, kind in [("batch", T.LongType()), ("attempt", T.StringType())] + [("part", T.IntegerType())] * parted:
        fields = fields.add(name, kind)
    if not _exists(spark, root):
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).option("basePath", root).parquet(root)


def _last_attempts(stored: DataFrame) -> DataFrame:
    last = stored.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return join_small(stored, last, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Rows of every stored batch, each batch taken from its last attempt only."""
    return _last_attempts(_stored(spark, root, schema))


def read_latest(spark: SparkSession, root: str, key: str, schema: str) -> DataFrame:
    """For each ``key`` value, the results stored by the last batch (last attempt) that touched it."""
    touched = _stored(spark, f"{root}/touched", f"{key} string")
    last = touched.groupBy(key).agg(F.max(F.struct("batch", "attempt")).alias("_m")).select(
        key, F.col("_m.batch").alias("batch"), F.col("_m.attempt").alias("attempt")
    )
    return _stored(spark, f"{root}/results", schema).join(last, [key, "batch", "attempt"], "left_semi").drop("batch", "attempt")


def revise(rows: DataFrame, base: str, key: str, compute: Callable[[DataFrame], DataFrame]) -> None:
    """Drain a stream whose groups must be computed anew whenever rows of theirs arrive.

    ``compute`` gets all rows so far of the groups that a batch touched; its result must have the column ``key``.
    """
    attempt, schema = attempt_id(), rows.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        write_batch(batch, f"{base}/rows", batch_id, attempt, key)
        touched = batch.select(key).distinct()
        parts = [r[0] for r in touched.select(_part(key)).distinct().collect()]
        stored = _last_attempts(_stored(spark, f"{base}/rows", schema, parted=True).where(F.col("part").isin(parts))).drop("part")
        write_batch(compute(join_small(stored, touched, key, "left_semi")), f"{base}/results", batch_id, attempt)
        write_batch(touched, f"{base}/touched", batch_id, attempt)
        batch.unpersist()

    drain(rows.writeStream.foreachBatch(handle), f"{base}/checkpoint")


def stream_workbook_cleaning(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Clean sheet rows as they arrive; append clean rows and quarantine rejected ones."""
    base = job_dir(spark, "workbook_cleaning", source_dir)
    rows = stream_table(spark, source_dir, "wq_sheet_rows", max_files)
    attempt = attempt_id()

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(C.clean_rows(batch), f"{base}/cleaned", batch_id, attempt)
        write_batch(C.rejected_rows(batch), f"{base}/rejected", batch_id, attempt)
        batch.unpersist()

    drain(rows.writeStream.foreachBatch(handle), f"{base}/checkpoint")
    schema = C.clean_rows(spark.read.parquet(table_path(source_dir, "wq_sheet_rows"))).schema
    return read_batches(spark, f"{base}/cleaned", schema).select(*C.CLEAN_COLUMNS)


def stream_csv_ingest(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Parse CSV files as they land (each file whole); keep malformed lines and processed paths."""
    base = job_dir(spark, "csv_ingest", source_dir)
    lines = stream_table(spark, source_dir, "csv_text_lines", max_files)
    attempt = attempt_id()

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(L.typed_lines(batch), f"{base}/readings", batch_id, attempt)
        write_batch(L.malformed_lines(batch), f"{base}/malformed", batch_id, attempt)
        write_batch(batch.select("path").distinct(), f"{base}/files", batch_id, attempt)
        batch.unpersist()

    drain(lines.writeStream.foreachBatch(handle), f"{base}/checkpoint")
    schema = L.typed_lines(spark.read.parquet(table_path(source_dir, "csv_text_lines"))).schema
    return read_batches(spark, f"{base}/readings", schema).select("path", "line_no", *L.TYPED_COLUMNS)


def _stats_from_state(spark, source_dir, job, long_stream, keys, compute):
    base = job_dir(spark, job, source_dir)
    counts = long_stream.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("count"))
    attempt = attempt_id()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(compute(batch), f"{base}/stats", batch_id, attempt)

    drain(counts.writeStream.outputMode("complete").foreachBatch(handle), f"{base}/checkpoint")
    stored = spark.read.option("basePath", f"{base}/stats").parquet(f"{base}/stats").withColumn("attempt", F.col("attempt").cast("string"))
    last = stored.agg(F.max(F.struct("batch", "attempt")).alias("m")).first()["m"]
    return stored.where((F.col("batch") == last["batch"]) & (F.col("attempt") == last["attempt"])).drop("batch", "attempt")


def stream_variable_profile(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the water-quality profile current; the statistics table is rewritten after each batch."""
    df = stream_table(spark, source_dir, "wq_readings", max_files)
    long = to_long(df, [], double_columns(df))
    return _stats_from_state(spark, source_dir, "variable_profile", long, ["variable"], lambda c: profile_from_counts(c))


def stream_weekly_box_stats(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Maintain weekly box statistics; late readings update their (past) week."""
    df = stream_table(spark, source_dir, "wq_readings", max_files).where(F.col(TIME_COLUMN).isNotNull())
    long = to_long(df.withColumn("week", week_label(TIME_COLUMN)), ["week"], double_columns(df))
    keys = ["variable", "week"]
    return _stats_from_state(
        spark, source_dir, "weekly_box_stats", long, keys,
        lambda c: box_stats_from_counts(c.withColumnRenamed("count", "cnt"), keys),
    )


def stream_weekly_outliers(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Flag readings beyond their week's fences as readings arrive, revising weeks that change.

    The weeks that a batch touches get new fences from all their readings so far, which also
    withdraws flags that no longer hold.
    """
    base = job_dir(spark, "weekly_outliers", source_dir)
    df = stream_table(spark, source_dir, "wq_readings", max_files).where(F.col(TIME_COLUMN).isNotNull())
    long = to_long(df.withColumn("week", week_label(TIME_COLUMN)).withColumnRenamed("station", "series"),
                   ["series", TIME_COLUMN, "week"], double_columns(df))
    columns = ["series", TIME_COLUMN, "variable", "week", "value", "fence_low", "fence_high"]

    revise(long, base, "week", lambda weeks: outliers(weeks, ["variable", "week"]).select(*columns))
    return read_latest(
        spark, base, "week",
        "series string, Timestamp timestamp_ntz, variable string, week string, value double, fence_low double, fence_high double",
    ).select(*columns)


def stream_add_minute_timestamps(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Assign the one-minute axis to untimed rows as they arrive; files that get more rows are numbered anew."""
    base = job_dir(spark, "add_minute_timestamps", source_dir)
    rows = stream_table(spark, source_dir, "sru_raw_rows", max_files)
    columns = ["source_file", "line_no", TIME_COLUMN, *SRU_VARIABLES]

    revise(rows, base, "source_file", lambda files: add_time_axis(files, "source_file", "line_no").select(*columns))
    schema = "source_file string, line_no bigint, Timestamp timestamp_ntz, " + ", ".join(f"{v} double" for v in SRU_VARIABLES)
    return read_latest(spark, base, "source_file", schema).select(*columns)


def stream_soft_sensor_estimates(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Estimate AI508 as plant readings arrive, corrected by the mean error of the hour before.

    The linear model is fitted and stored before the first start; later starts keep it, so that all
    estimates are of one model.  Rows that lack an input have no estimate.  Rows are grouped by run and day;
    the last hour of a day also belongs to the next one, so a late row revises every estimate it bears on.
    """
    base = job_dir(spark, "soft_sensor_estimates", source_dir)
    model = read_batches(spark, f"{base}/model", MODEL_SCHEMA).collect()
    if not model:
        write_batch(soft_sensor_linear_ai508(spark, source_dir).repartition(1), f"{base}/model", 0, attempt_id())
        model = read_batches(spark, f"{base}/model", MODEL_SCHEMA).collect()
    terms = {r["term"]: r["coefficient"] for r in model}
    settled = terms["intercept"] is not None
    estimate = prediction(terms["intercept"], SRU_INPUTS, [terms[c] for c in SRU_INPUTS]) if settled else F.lit(None).cast("double")

    rows = stream_table(spark, source_dir, "sru_readings", max_files)
    rows = rows.select("run", TIME_COLUMN, *[clean_double(v).alias(v) for v in SRU_VARIABLES]).dropna(subset=list(SRU_INPUTS))
    at, day = microseconds(TIME_COLUMN), 24 * 60 * MINUTE
    rows = rows.select("run", TIME_COLUMN, at.alias("at"), estimate.alias("model_estimate"), (F.col(SRU_TARGET) - estimate).alias("error"))
    own = F.floor(F.col("at") / day)
    rows = rows.withColumn("own", own).withColumn("day", F.explode(F.array_distinct(F.array(own, F.floor((F.col("at") + CORRECTED_BY) / day)))))
    rows = rows.withColumn("run_day", F.concat_ws("/", "run", "day"))

    def correct(days: DataFrame) -> DataFrame:
        before = Window.partitionBy("run_day").orderBy("at").rangeBetween(-CORRECTED_BY, -1)
        corrected = days.withColumn("n_errors", F.count("error").over(before)).withColumn("mean_error", F.avg("error").over(before))
        return corrected.where(F.col("own").eqNullSafe(F.col("day"))).select(
            "run_day", "run", TIME_COLUMN, "model_estimate", "n_errors",
            (F.col("model_estimate") + F.coalesce("mean_error", F.lit(0.0))).alias("estimate"),
        )

    revise(rows, base, "run_day", correct)
    schema = "run_day string, run string, Timestamp timestamp_ntz, model_estimate double, n_errors bigint, estimate double"
    return read_latest(spark, base, "run_day", schema).drop("run_day")


def incremental_workbook_ingest(spark: SparkSession, source_dir: str, deliveries_per_run: int | None = None,
                                chunk: int = 1_000) -> DataFrame:
    """Clean newly delivered workbooks in arrival order, resumable without loss or repeats.

    Deliveries not yet in the ledger are taken in ``delivered_at`` order (ties by
    ``delivery_id``) in chunks.  A chunk's cleaned rows go to a new folder named after
    its first and last delivery and this run's attempt; only then are the chunk's
    deliveries, their audit rows and the attempt added to the ledger.  A stop between
    the two steps leaves the chunk pending; the rerun writes it under a new attempt,
    and only attempts recorded in the ledger are read.
    ``deliveries_per_run`` limits one run (the rest waits for the next run).
    """
    base = job_dir(spark, "incremental_workbook_ingest", source_dir)
    deliveries = spark.read.parquet(table_path(source_dir, "workbook_deliveries")).select("delivery_id", "delivered_at")
    raw = spark.read.parquet(table_path(source_dir, "wq_sheet_rows"))
    ledger_path = f"{base}/ledger"
    if _exists(spark, ledger_path):
        done = spark.read.parquet(ledger_path).select("delivery_id")
    else:
        done = spark.createDataFrame([], "delivery_id bigint")
    pending = deliveries.join(done, "delivery_id", "left_anti").orderBy("delivered_at", "delivery_id")
    # One row per pending delivery: bounded by the delivery count, not by readings.
    todo = [(r.delivery_id, r.delivered_at) for r in pending.collect()]
    if deliveries_per_run is not None:
        todo = todo[:deliveries_per_run]
    attempt = attempt_id()
    for start in range(0, len(todo), chunk):
        part = todo[start:start + chunk]
        ids = [d for d, _ in part]
        rows = raw.where(F.col("delivery_id").isin(ids))
        name = f"{ids[0]}-{ids[-1]}"
        C.clean_rows(rows).write.mode("error").parquet(f"{base}/cleaned/chunk={name}/attempt={attempt}")
        audit = C.cleaning_audit(rows)
        entries = spark.createDataFrame(part, "delivery_id bigint, delivered_at timestamp_ntz").join(audit, "delivery_id", "left")
        entries = entries.withColumn("chunk", F.lit(name)).withColumn("attempt", F.lit(attempt))
        entries.repartition(1).write.mode("append").parquet(ledger_path)  # one file, so a chunk is recorded whole or not at all
    if not _exists(spark, ledger_path):  # nothing delivered yet
        return spark.createDataFrame([], C.clean_rows(raw).schema)
    cleaned = spark.read.option("basePath", f"{base}/cleaned").parquet(f"{base}/cleaned")
    recorded = spark.read.parquet(ledger_path).select("chunk", "attempt").distinct()
    # only chunks recorded in the ledger count, so a half-written chunk never shows
    cleaned = cleaned.withColumn("chunk", F.col("chunk").cast("string")).withColumn("attempt", F.col("attempt").cast("string"))
    cleaned = join_small(cleaned, recorded, ["chunk", "attempt"], "left_semi")
    return cleaned.select(*C.CLEAN_COLUMNS)
