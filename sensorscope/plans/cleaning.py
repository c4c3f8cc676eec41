"""Workbook cleaning jobs: from decoded sheet rows to a typed, sorted readings table.

The cleaning job reads every sheet row of every delivery (``wq_sheet_rows``), repairs
the time cells, drops incomplete rows, numbers the survivors by time and stores the
table.  Alongside it stores the per-delivery audit, the time-format counts, three
logged serial conversions per delivery and the quarantined rows, so every input row
is accounted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorscope.context import join_small, output_path, stage
from sensorscope.functions.timestamps import week_label
from sensorscope.operators import cleaning as C
from sensorscope.operators.ordinal import with_ordinal
from sensorscope.sources.sinks import run_folder, write_csv, write_table
from sensorscope.sources.tables import WQ_OPTIONAL, WQ_READINGS, read_table
from sensorscope.sources.workbooks import readable_rows, sheet_rows

ORDER = ("Timestamp", "delivery_id", "sheet_index", "row_no")


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "wq_sheet_rows")


def cleaned_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows that survive cleaning, without a position (lazy, nothing stored)."""
    return C.clean_rows(_raw(spark, source_dir))


def serial_examples(raw: DataFrame, per_delivery: int = 3) -> DataFrame:
    """First day-serial time cells of each delivery in source order, with their conversion.

    ``row_number() <= k`` lets Spark limit each group on the map side before the
    shuffle, so a large delivery never reaches one task whole.
    """
    serial = C.typed_with_cells(raw).where(F.col("time_kind") == "serial")
    w = Window.partitionBy("delivery_id").orderBy("sheet_index", "row_no")
    return serial.withColumn("example", F.row_number().over(w)).where(F.col("example") <= per_delivery).select(
        "delivery_id", F.col("example").cast("int").alias("example"), "sheet_index", "row_no",
        F.col("raw_timestamp").alias("serial_text"), F.date_format("Timestamp", "yyyy-MM-dd HH:mm:ss").alias("converted"),
    )


def clean_workbook_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean all delivered sheet rows, number them by time and store the table and its reports.

    Writes ``cleaned/readings`` (``read_latest`` reads the last run only), ``cleaned/rejected``,
    ``cleaned/audit``, ``cleaned/timestamp_formats`` and ``cleaned/serial_examples``
    under the output root, and returns the stored readings table.  Cells are parsed once; all tables come
    from the typed rows.
    """
    typed = stage(C.typed_with_cells(_raw(spark, source_dir)), "typed-rows")
    numbered = with_ordinal(typed.where(C.complete()).select(*C.CLEAN_COLUMNS), ORDER, name="position")
    stored = write_table(numbered.select("position", *C.CLEAN_COLUMNS), output_path(spark, "cleaned", "readings"))
    write_table(C.rejected_rows(typed), output_path(spark, "cleaned", "rejected"))
    write_table(C.cleaning_audit(typed), output_path(spark, "cleaned", "audit"))
    write_table(C.timestamp_format_counts(typed), output_path(spark, "cleaned", "timestamp_formats"))
    write_table(serial_examples(typed), output_path(spark, "cleaned", "serial_examples"))
    return stored


def workbook_files_to_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read workbook files from their bytes, clean all their sheet rows and number them by time.

    Stores the readings, the files that cannot be read, and sheets, rows read and rows dropped per file
    below ``workbook_files`` under the output root, and returns the stored readings.
    """
    decoded = stage(sheet_rows(read_table(spark, source_dir, "workbook_files")), "sheet_rows")
    files = decoded.where(F.col("row_no").isNull())
    raw = readable_rows(decoded).withColumnRenamed("file_id", "delivery_id")
    numbered = with_ordinal(C.clean_rows(raw), ORDER, name="position").withColumnRenamed("delivery_id", "file_id")
    columns = ["file_id" if c == "delivery_id" else c for c in C.CLEAN_COLUMNS]
    stored = write_table(numbered.select("position", *columns), output_path(spark, "workbook_files", "readings"))
    unread = files.where(F.col("problem").isNotNull()).select("file_id", "path", "problem")
    write_table(unread, output_path(spark, "workbook_files", "unreadable"))
    counts = C.cleaning_audit(raw).select(F.col("delivery_id").alias("file_id"), "rows_in", "rows_dropped")
    audit = files.where(F.col("problem").isNull()).select("file_id", "path", "n_sheets").join(counts, "file_id", "left")
    write_table(audit.fillna(0, ["rows_in", "rows_dropped"]), output_path(spark, "workbook_files", "audit"))
    return stored


def station_history_from_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """One prepared history per station; what was delivered last replaces what earlier deliveries said.

    Of the cleaned rows of one station and time the one delivered last counts whole: by delivery time, then
    delivery, sheet and row number.  ``n_rows`` says how many there were.  The order in which deliveries are
    read makes no difference.  Rows of deliveries that are not listed are left out.
    """
    listed = read_table(spark, source_dir, "workbook_deliveries").select("delivery_id", "station", "delivered_at")
    rows = join_small(C.clean_rows(_raw(spark, source_dir)), listed, "delivery_id")
    last = F.max_by(F.struct(*WQ_READINGS, "delivery_id"), F.struct("delivered_at", "delivery_id", "sheet_index", "row_no"))
    merged = rows.groupBy("station", "Timestamp").agg(last.alias("last"), F.count(F.lit(1)).alias("n_rows"))
    return write_table(merged.select("station", "Timestamp", "last.*", "n_rows"), output_path(spark, "prepared", "station_history"))


def workbook_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: sheets, rows in, rows dropped and kept, optional columns dropped and kept."""
    return C.cleaning_audit(_raw(spark, source_dir))


def timestamp_format_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: day-serial cells, other cells and rows whose time cannot be repaired."""
    return C.timestamp_format_counts(_raw(spark, source_dir))


def serial_conversion_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery, the first three day-serial time cells with their converted text."""
    return serial_examples(_raw(spark, source_dir))


def repair_workbook_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sheet row typed, before any row is dropped."""
    return C.typed_rows(_raw(spark, source_dir), optional=WQ_OPTIONAL).select(
        "delivery_id", "sheet_index", "row_no", "time_kind", "Timestamp", *WQ_READINGS, *WQ_OPTIONAL
    )


def rejected_workbook_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows cleaning drops, with the reason; stored as a quarantine table beside the cleaned one."""
    return write_table(C.rejected_rows(_raw(spark, source_dir)), output_path(spark, "cleaned", "rejected"))


def workbook_sheet_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sheet of every delivery in order, with row counts and optional-column flags."""
    raw = _raw(spark, source_dir)
    sheets = raw.groupBy("delivery_id", "sheet_index").agg(
        F.max("sheet_name").alias("sheet_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("Cl").isNotNull()).alias("has_cl"),
        F.max(F.col("NO3").isNotNull()).alias("has_no3"),
    )
    deliveries = read_table(spark, source_dir, "workbook_deliveries").select("delivery_id", "path", "station")
    out = join_small(sheets, deliveries, on="delivery_id", how="left")
    return out.select("delivery_id", "sheet_index", "path", "station", "sheet_name", "n_rows", "has_cl", "has_no3")


def first_sheet_rows(raw: DataFrame) -> DataFrame:
    """Rows of each delivery's first sheet (smallest sheet_index), tagged with the file stem."""
    firsts = raw.groupBy("delivery_id").agg(F.min("sheet_index").alias("sheet_index"))
    rows = join_small(raw, firsts, ["delivery_id", "sheet_index"])
    stem = F.regexp_replace(F.regexp_extract("source_file", r"([^/\\]+)$", 1), r"\.[^.]*$", "")
    return rows.withColumn("stem", stem)


def workbook_first_sheet_to_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each delivery's first sheet to CSV text, one output folder per file stem.

    Cells stay as text.  An optional column is kept for a stem only if one of its
    deliveries has a value in it; otherwise it is NULL (and empty in the CSV).
    """
    first = stage(first_sheet_rows(_raw(spark, source_dir)), "first-sheets")
    kept = stage(first.groupBy("stem").agg(*[F.max(F.col(c).isNotNull()).alias(f"_keep_{c}") for c in WQ_OPTIONAL]), "kept-columns")
    rows = join_small(first, kept, "stem")
    cols = [F.when(F.col(f"_keep_{c}"), F.col(c)).alias(c) for c in WQ_OPTIONAL]
    run = run_folder()
    headers = [[c for c in WQ_OPTIONAL if r[f"_keep_{c}"]] for r in kept.drop("stem").distinct().collect()]
    for names in headers:  # files with equal headers are written together
        own = rows.where(F.forall(F.array(*[F.col(f"_keep_{c}") == (c in names) for c in WQ_OPTIONAL]), lambda same: same))
        own = own.repartitionByRange("stem", "delivery_id", "row_no").sortWithinPartitions("stem", "delivery_id", "row_no")
        write_csv(own.select("stem", "Timestamp", *WQ_READINGS, *names), output_path(spark, "first_sheet_csv"),
                  partition_by=["stem"], run="/".join([run, "-".join(["columns", *names])]))
    return rows.select("stem", "delivery_id", "row_no", "Timestamp", *WQ_READINGS, *cols)


def cleaned_table_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cleaned rows partitioned by week label and return the stored table.

    ``read_latest`` on the table's folder reads the last run only, so a rerun replaces what readers see.
    """
    rows = cleaned_readings(spark, source_dir).withColumn("week", week_label("Timestamp"))
    stored = write_table(rows, output_path(spark, "cleaned", "by_week"), partition_by=["week"])
    return stored.select("week", *C.CLEAN_COLUMNS)


# DuckDB SQL of the typing rules: one row per sheet row with its repaired time and readings.
TYPED_SHEET_ROWS_SQL = r"""
WITH cells AS (
  SELECT *, trim("Timestamp") AS t FROM wq_sheet_rows
),
kinds AS (
  SELECT *,
    regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_num,
    CASE WHEN regexp_full_match(t, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(t, '%d-%m-%Y %H:%M') END AS text_ts
  FROM cells
),
typed AS (
  SELECT delivery_id, sheet_index, row_no, "Timestamp" AS raw_time,
    CASE WHEN t IS NULL OR t = '' THEN 'missing'
         WHEN is_num AND CAST(t AS DOUBLE) BETWEEN -81182 AND 132320 THEN 'serial'
         WHEN is_num THEN 'serial_out_of_range'
         WHEN text_ts IS NOT NULL THEN 'text' ELSE 'unparsed' END AS time_kind,
    CASE WHEN is_num THEN
           CASE WHEN CAST(t AS DOUBLE) BETWEEN -81182 AND 132320
                THEN TIMESTAMP '1899-12-30' + to_milliseconds(CAST(round(CAST(t AS DOUBLE) * 86400000) AS BIGINT)) END
         ELSE text_ts END AS ts,
    is_num,
    """ + ",\n    ".join(
    f"""CASE WHEN regexp_full_match(replace(trim("{c}"), ',', '.'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(replace(trim("{c}"), ',', '.') AS DOUBLE) END AS "{c}\""""
    for c in ("ph", "Temp", "Cond", "DO", "Turbidity", "Cl", "NO3")
) + """
  FROM kinds
)
"""

# DuckDB SQL of clean_workbook_readings.
CLEAN_WORKBOOK_READINGS_SQL = TYPED_SHEET_ROWS_SQL + """
SELECT row_number() OVER (ORDER BY ts, delivery_id, sheet_index, row_no) AS position,
       ts AS "Timestamp", "ph", "Temp", "Cond", "DO", "Turbidity", delivery_id, sheet_index, row_no
FROM typed
WHERE ts IS NOT NULL AND "ph" IS NOT NULL AND "Temp" IS NOT NULL AND "Cond" IS NOT NULL
  AND "DO" IS NOT NULL AND "Turbidity" IS NOT NULL
"""

# DuckDB SQL of workbook_cleaning_audit.
WORKBOOK_CLEANING_AUDIT_SQL = TYPED_SHEET_ROWS_SQL + """,
flags AS (
  SELECT delivery_id, sheet_index,
         ts IS NOT NULL AND "ph" IS NOT NULL AND "Temp" IS NOT NULL AND "Cond" IS NOT NULL
           AND "DO" IS NOT NULL AND "Turbidity" IS NOT NULL AS kept
  FROM typed
),
opt AS (
  SELECT delivery_id, CAST(max(CASE WHEN "Cl" IS NOT NULL THEN 1 ELSE 0 END)
                         + max(CASE WHEN "NO3" IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS columns_dropped
  FROM wq_sheet_rows GROUP BY delivery_id
)
SELECT f.delivery_id, count(DISTINCT sheet_index) AS n_sheets, count(*) AS rows_in,
       count(*) - count(*) FILTER (WHERE kept) AS rows_dropped, count(*) FILTER (WHERE kept) AS rows_out,
       any_value(o.columns_dropped) AS columns_dropped, CAST(6 AS BIGINT) AS columns_out
FROM flags f JOIN opt o USING (delivery_id)
GROUP BY f.delivery_id
"""

# DuckDB SQL of timestamp_format_counts.
TIMESTAMP_FORMAT_COUNTS_SQL = TYPED_SHEET_ROWS_SQL + """
SELECT delivery_id, count(*) FILTER (WHERE coalesce(is_num, false)) AS n_serial,
       count(*) FILTER (WHERE NOT coalesce(is_num, false)) AS n_text,
       count(*) FILTER (WHERE ts IS NULL) AS n_unparsed
FROM typed GROUP BY delivery_id
"""

# DuckDB SQL of serial_conversion_examples.
SERIAL_CONVERSION_EXAMPLES_SQL = TYPED_SHEET_ROWS_SQL + """
SELECT delivery_id, CAST(example AS INTEGER) AS example, sheet_index, row_no, serial_text, converted FROM (
  SELECT delivery_id, sheet_index, row_no, raw_time AS serial_text, strftime(ts, '%Y-%m-%d %H:%M:%S') AS converted,
         row_number() OVER (PARTITION BY delivery_id ORDER BY sheet_index, row_no) AS example
  FROM typed WHERE time_kind = 'serial')
WHERE example <= 3
"""

# DuckDB SQL of repair_workbook_timestamps.
REPAIR_WORKBOOK_TIMESTAMPS_SQL = TYPED_SHEET_ROWS_SQL + """
SELECT delivery_id, sheet_index, row_no, time_kind, ts AS "Timestamp",
       "ph", "Temp", "Cond", "DO", "Turbidity", "Cl", "NO3"
FROM typed
"""

# DuckDB SQL of rejected_workbook_rows.
REJECTED_WORKBOOK_ROWS_SQL = TYPED_SHEET_ROWS_SQL + """
SELECT delivery_id, sheet_index, row_no, raw_time AS "Timestamp",
       CASE WHEN ts IS NULL THEN 'time' ELSE 'reading' END AS reason,
       CAST(("ph" IS NULL)::INT + ("Temp" IS NULL)::INT + ("Cond" IS NULL)::INT + ("DO" IS NULL)::INT
            + ("Turbidity" IS NULL)::INT AS INTEGER) AS n_missing_readings
FROM typed
WHERE NOT (ts IS NOT NULL AND "ph" IS NOT NULL AND "Temp" IS NOT NULL AND "Cond" IS NOT NULL
           AND "DO" IS NOT NULL AND "Turbidity" IS NOT NULL)
"""

# DuckDB SQL of workbook_sheet_inventory.
WORKBOOK_SHEET_INVENTORY_SQL = """
SELECT s.delivery_id, s.sheet_index, d.path, d.station, s.sheet_name, s.n_rows, s.has_cl, s.has_no3
FROM (SELECT delivery_id, sheet_index, max(sheet_name) AS sheet_name, count(*) AS n_rows,
             bool_or("Cl" IS NOT NULL) AS has_cl, bool_or("NO3" IS NOT NULL) AS has_no3
      FROM wq_sheet_rows GROUP BY delivery_id, sheet_index) s
LEFT JOIN workbook_deliveries d USING (delivery_id)
"""

# DuckDB SQL of station_history_from_deliveries.
STATION_HISTORY_SQL = TYPED_SHEET_ROWS_SQL + """
SELECT station, ts AS "Timestamp", "ph", "Temp", "Cond", "DO", "Turbidity", delivery_id, n_rows
FROM (SELECT *, count(*) OVER (PARTITION BY station, ts) AS n_rows,
             row_number() OVER (PARTITION BY station, ts
                                ORDER BY delivered_at DESC, delivery_id DESC, sheet_index DESC, row_no DESC) AS age
      FROM typed JOIN workbook_deliveries USING (delivery_id)
      WHERE ts IS NOT NULL AND "ph" IS NOT NULL AND "Temp" IS NOT NULL AND "Cond" IS NOT NULL
        AND "DO" IS NOT NULL AND "Turbidity" IS NOT NULL)
WHERE age = 1
"""
