"""Distribution jobs: series, histograms, densities and weekly box plots per variable."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import output_path
from sensorscope.functions.timestamps import week_label, week_start
from sensorscope.operators import distributions as D
from sensorscope.operators.reshape import empty_columns as find_empty_columns
from sensorscope.operators.reshape import drop_columns, to_long
from sensorscope.plans.cleaning import cleaned_readings
from sensorscope.sources.sinks import write_table
from sensorscope.sources.tables import DATASETS, TIME_COLUMN, WQ_OPTIONAL, WQ_READINGS, load_dataset, read_table

PREPARED = ("water_quality", "sru")


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def series_long(spark: SparkSession, source_dir: str, datasets=PREPARED, weeks: bool = False) -> DataFrame:
    """``(dataset, series, Timestamp, variable, value)`` for timed, present readings; with ``weeks`` also the ``week``'s Monday."""
    frames = []
    ids = ["dataset", "series", TIME_COLUMN] + ["week"] * weeks
    for name in datasets:
        df, variables = load_dataset(spark, source_dir, name)
        ds = DATASETS[name]
        base = df.where(F.col(TIME_COLUMN).isNotNull()).select(
            F.lit(name).alias("dataset"), F.col(ds.series).alias("series"), TIME_COLUMN, week_start(TIME_COLUMN).alias("week"), *variables
        )
        frames.append(to_long(base, ids, variables))
    return _union(frames)


def values_long(spark: SparkSession, source_dir: str, datasets=PREPARED) -> DataFrame:
    """``(dataset, variable, value)`` for every present reading, timed or not."""
    frames = []
    for name in datasets:
        df, variables = load_dataset(spark, source_dir, name)
        base = df.select(F.lit(name).alias("dataset"), *variables)
        frames.append(to_long(base, ["dataset"], variables))
    return _union(frames)


def weekly_long(spark: SparkSession, source_dir: str, datasets=PREPARED) -> DataFrame:
    """:func:`series_long` with each ``week`` as its Monday; :func:`labelled` names the weeks of a result."""
    return series_long(spark, source_dir, datasets, weeks=True)


def labelled(result: DataFrame) -> DataFrame:
    return result.withColumn("week", week_label("week"))


def variable_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every variable's time series without its own missing values (line-chart data)."""
    return series_long(spark, source_dir)


def variable_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirty equal-width bins with counts for every variable of every prepared dataset."""
    return D.histogram(values_long(spark, source_dir), ["dataset", "variable"])


def density_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density of every variable on a 200-point grid."""
    return D.density(values_long(spark, source_dir), ["dataset", "variable"])


def weekly_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monday-to-Sunday box statistics of every variable, all series pooled."""
    return labelled(D.box_stats(weekly_long(spark, source_dir), ["dataset", "variable", "week"]))


def approx_weekly_box_stats(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Weekly quartiles with bounded rank error, for tables too large for exact percentiles."""
    return labelled(D.approx_box_stats(weekly_long(spark, source_dir), ["dataset", "variable", "week"], accuracy))


def weekly_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reading beyond its week's box-plot fences."""
    keys = ["dataset", "variable", "week"]
    out = labelled(D.outliers(weekly_long(spark, source_dir), keys))
    return out.select("dataset", "series", TIME_COLUMN, "variable", "week", "value", "fence_low", "fence_high")


def distinct_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered weeks in which each variable has data."""
    return labelled(D.ordered_distinct(weekly_long(spark, source_dir), ["dataset", "variable"], "week"))


def station_weekly_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly box statistics per water-quality station, with the share of outliers."""
    long = weekly_long(spark, source_dir, ("water_quality",)).withColumnRenamed("series", "station")
    box = labelled(D.box_stats(long, ["station", "variable", "week"]))
    return box.withColumn("outlier_share", F.col("n_outliers") / F.col("n"))


def cleaned_weekly_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly box statistics of the readings that survive workbook cleaning."""
    rows = cleaned_readings(spark, source_dir).withColumn("week", week_label(TIME_COLUMN))
    long = to_long(rows, ["week"], WQ_READINGS)
    return D.box_stats(long, ["variable", "week"])


def empty_columns(spark: SparkSession, source_dir: str, datasets=("water_quality", "sru", "sru_untimed")) -> DataFrame:
    """Columns of each dataset that hold no value at all, with their 1-based schema position."""
    rows = []
    for name in datasets:
        df, _ = load_dataset(spark, source_dir, name)
        positions = {c: i + 1 for i, c in enumerate(df.columns)}
        rows += [(name, c, positions[c]) for c in find_empty_columns(df)]
    return spark.createDataFrame(rows, "dataset string, column_name string, position int")


def drop_named_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Water-quality readings without the optional columns, which may be absent, and without their time."""
    readings = drop_columns(read_table(spark, source_dir, "wq_readings"), WQ_OPTIONAL)
    return drop_columns(readings, ["Timestamp"], strict=True)


def validate_readings_table(spark: SparkSession, source_dir: str, datasets=PREPARED) -> DataFrame:
    """Per dataset: a time column exists, its values are all present, and numeric data exists."""
    rows = []
    for name in datasets:
        df, variables = load_dataset(spark, source_dir, name)
        has_time = TIME_COLUMN in df.columns
        aggs = [F.count_if(F.col(TIME_COLUMN).isNull()).alias("bad_time")] if has_time else [F.lit(0).alias("bad_time")]
        present = F.lit(False)
        for v in variables:
            present = present | F.nanvl(F.col(f"`{v}`"), F.lit(None).cast("double")).isNotNull()
        aggs.append(F.max(present).alias("numeric"))
        r = df.agg(*aggs).first()
        numeric = bool(r["numeric"])
        bad_time = int(r["bad_time"] or 0) if has_time else 0
        rows += [
            (name, "time_column", has_time, 0),
            (name, "time_values", has_time and bad_time == 0, bad_time),
            (name, "numeric_data", numeric, 0 if numeric else 1),
        ]
    return spark.createDataFrame(rows, "dataset string, check_name string, passed boolean, n_bad bigint")


def distribution_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the series, histogram, density and weekly boxes of every dataset and variable.

    Each part is stored partitioned by ``dataset`` and ``variable`` under
    ``report/<part>``.  The weekly boxes are made from the stored series.  Returns one row per
    dataset, variable and part with the number of stored rows.
    """
    keys = ["dataset", "variable"]

    def store(df: DataFrame, part: str) -> DataFrame:
        return write_table(df, output_path(spark, "report", part), partition_by=keys)

    values = values_long(spark, source_dir)
    known = D.totals(values, keys)
    series = store(series_long(spark, source_dir), "series")
    weekly = series.select(*keys, week_start(TIME_COLUMN).alias("week"), "value")
    stored = {
        "series": series,
        "histogram": store(D.histogram(values, keys, known=known), "histogram"),
        "density": store(D.density(values, keys, known=known), "density"),
        "weekly_boxes": store(labelled(D.box_stats_of_stored(weekly, [*keys, "week"])), "weekly_boxes"),
    }
    return _union([
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).select(*keys, F.lit(part).alias("part"), "rows")
        for part, df in stored.items()
    ])


_WQ_VARS = '"ph", "Temp", "Cond", "DO", "Turbidity", "NO3"'
_SRU_VARS = '"FT501", "FT503", "FT506", "FT517", "FT530", "FT532", "FT533", "TI516", "TI522", "TI539", "AI508"'
_WEEK_SQL = (
    "strftime(date_trunc('week', \"Timestamp\"), '%Y-%m-%d') || '/' || "
    "strftime(date_trunc('week', \"Timestamp\") + INTERVAL 6 DAY, '%Y-%m-%d')"
)

# DuckDB SQL of the timed long table: one row per timed, present reading of both prepared datasets.
SERIES_LONG_SQL = f"""
WITH series AS (
  SELECT 'water_quality' AS dataset, series, "Timestamp", variable, value FROM (
    UNPIVOT (SELECT station AS series, "Timestamp", {_WQ_VARS} FROM wq_readings WHERE "Timestamp" IS NOT NULL)
    ON {_WQ_VARS} INTO NAME variable VALUE value)
  WHERE NOT isnan(value)
  UNION ALL
  SELECT 'sru' AS dataset, series, "Timestamp", variable, value FROM (
    UNPIVOT (SELECT run AS series, "Timestamp", {_SRU_VARS} FROM sru_readings WHERE "Timestamp" IS NOT NULL)
    ON {_SRU_VARS} INTO NAME variable VALUE value)
  WHERE NOT isnan(value)
),
weekly AS (SELECT *, {_WEEK_SQL} AS week FROM series)
"""

# DuckDB SQL of variable_series.
VARIABLE_SERIES_SQL = SERIES_LONG_SQL + 'SELECT dataset, series, "Timestamp", variable, value FROM series'

# DuckDB SQL of the untimed long table: every present reading of both prepared datasets.
VALUES_LONG_SQL = f"""
WITH vals AS (
  SELECT 'water_quality' AS dataset, variable, value FROM (
    UNPIVOT (SELECT {_WQ_VARS} FROM wq_readings) ON {_WQ_VARS} INTO NAME variable VALUE value)
  WHERE NOT isnan(value)
  UNION ALL
  SELECT 'sru' AS dataset, variable, value FROM (
    UNPIVOT (SELECT {_SRU_VARS} FROM sru_readings) ON {_SRU_VARS} INTO NAME variable VALUE value)
  WHERE NOT isnan(value)
)
"""

# DuckDB SQL of variable_histogram (NumPy's equal-width bin rules).
VARIABLE_HISTOGRAM_SQL = VALUES_LONG_SQL + """,
s AS (
  SELECT dataset, variable,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM vals GROUP BY dataset, variable
),
b0 AS (
  SELECT v.dataset, v.variable, v.value, s.lo, s.hi, (s.hi - s.lo) / 30.0 AS w,
         least(CAST(floor((v.value - s.lo) / (s.hi - s.lo) * 30.0) AS INTEGER), 29) AS b
  FROM vals v JOIN s USING (dataset, variable)
),
b1 AS (SELECT *, CASE WHEN value < lo + b * w THEN b - 1 ELSE b END AS b1 FROM b0),
b2 AS (
  SELECT dataset, variable,
         CASE WHEN b1 <> 29 AND value >= (CASE WHEN b1 + 1 = 30 THEN hi ELSE lo + (b1 + 1) * w END)
              THEN b1 + 1 ELSE b1 END AS bin
  FROM b1
),
c AS (SELECT dataset, variable, bin, count(*) AS cnt FROM b2 GROUP BY ALL),
frame AS (SELECT dataset, variable, lo, (hi - lo) / 30.0 AS w, unnest(range(0, 30)) AS bin FROM s)
SELECT f.dataset, f.variable, CAST(f.bin AS INTEGER) AS bin, f.lo + f.bin * f.w AS lower,
       f.lo + (f.bin + 1) * f.w AS upper, coalesce(c.cnt, 0) AS count
FROM frame f LEFT JOIN c ON c.dataset = f.dataset AND c.variable = f.variable AND c.bin = f.bin
"""

_BOX_SQL = """
q AS (
  SELECT {keys}, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM {src} GROUP BY {keys}
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
t AS (
  SELECT {fkeys}, min(v.value) FILTER (WHERE v.value >= f.lo) AS wl, max(v.value) FILTER (WHERE v.value <= f.hi) AS wh,
         count(*) FILTER (WHERE v.value < f.lo OR v.value > f.hi) AS n_outliers
  FROM {src} v JOIN f USING ({keys}) GROUP BY {fkeys}
)
SELECT {fkeys}, f.n, f.q1, f.median, f.q3,
       CASE WHEN t.wl > f.q1 THEN f.q1 ELSE t.wl END AS whisker_low,
       CASE WHEN t.wh < f.q3 THEN f.q3 ELSE t.wh END AS whisker_high, t.n_outliers{extra}
FROM f JOIN t USING ({keys})
"""


def _box_sql(keys, src, extra=""):
    return _BOX_SQL.format(
        keys=", ".join(keys), fkeys=", ".join(f"f.{k}" for k in keys), src=src, extra=extra
    )


# DuckDB SQL of weekly_box_stats.
WEEKLY_BOX_STATS_SQL = SERIES_LONG_SQL + "," + _box_sql(["dataset", "variable", "week"], "weekly")

# DuckDB SQL of station_weekly_box_stats.
STATION_WEEKLY_BOX_STATS_SQL = (
    SERIES_LONG_SQL
    + ", st AS (SELECT series AS station, variable, week, value FROM weekly WHERE dataset = 'water_quality'),"
    + _box_sql(["station", "variable", "week"], "st", extra=", t.n_outliers / f.n AS outlier_share")
)

# DuckDB SQL of weekly_outliers.
WEEKLY_OUTLIERS_SQL = SERIES_LONG_SQL + """,
q AS (
  SELECT dataset, variable, week, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM weekly GROUP BY ALL
)
SELECT w.dataset, w.series, w."Timestamp", w.variable, w.week, w.value,
       q.q1 - 1.5 * (q.q3 - q.q1) AS fence_low, q.q3 + 1.5 * (q.q3 - q.q1) AS fence_high
FROM weekly w JOIN q USING (dataset, variable, week)
WHERE w.value < q.q1 - 1.5 * (q.q3 - q.q1) OR w.value > q.q3 + 1.5 * (q.q3 - q.q1)
"""

# DuckDB SQL of distinct_weeks.
DISTINCT_WEEKS_SQL = SERIES_LONG_SQL + """
SELECT dataset, variable, week,
       CAST(row_number() OVER (PARTITION BY dataset, variable ORDER BY week) AS INTEGER) AS position
FROM (SELECT DISTINCT dataset, variable, week FROM weekly)
"""
