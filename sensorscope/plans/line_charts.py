"""The points that draw a line chart of a long time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import join_small, stage
from sensorscope.functions.timestamps import microseconds
from sensorscope.plans.distributions import SERIES_LONG_SQL, series_long
from sensorscope.sources.tables import TIME_COLUMN

CHART = ("dataset", "series", "variable")
PIXELS = 1200


def chart_points(values: DataFrame, chart=CHART, pixels: int = PIXELS) -> DataFrame:
    """First, last, least and greatest value of every pixel column that a chart's line passes through.

    ``values`` has the columns ``chart``, ``Timestamp`` and ``value``, all present.  The chart spans its first to its last
    time, both drawn; a chart of one time has one pixel.  Of several values at one time the smallest stands.  A line
    through these four points looks like one through all values.  Each task sums up its own rows per pixel,
    so that the rows of a chart never meet in one place.
    """
    chart = list(chart)
    timed = values.select(*chart, TIME_COLUMN, "value", microseconds(TIME_COLUMN).alias("at"))
    spans = stage(timed.groupBy(*chart).agg(F.min("at").alias("start"), F.max("at").alias("end")), "chart-spans")
    # decimals, as a span of centuries times the pixels has no room in a bigint
    exact = F.expr(f"cast(at - start AS decimal(20, 0)) * {pixels} DIV cast(nullif(end - start, 0) AS decimal(20, 0))")
    pixel = F.least(F.coalesce(exact, F.lit(0)), F.lit(pixels - 1)).cast("int")
    return join_small(timed, spans, chart).groupBy(*chart, pixel.alias("pixel")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(TIME_COLUMN).alias("first_time"), F.min(F.struct("at", "value"))["value"].alias("first_value"),
        F.max(TIME_COLUMN).alias("last_time"), F.min(F.struct(-F.col("at"), "value"))["value"].alias("last_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )


def line_chart_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line charts of every variable of every station and plant run, 1200 pixels wide."""
    return chart_points(series_long(spark, source_dir))


# DuckDB SQL of line_chart_points.
LINE_CHART_POINTS_SQL = SERIES_LONG_SQL + """,
placed AS (
  SELECT *, epoch_us("Timestamp") - min(epoch_us("Timestamp")) OVER chart AS after,
         max(epoch_us("Timestamp")) OVER chart - min(epoch_us("Timestamp")) OVER chart AS span
  FROM series WINDOW chart AS (PARTITION BY dataset, series, variable))
SELECT dataset, series, variable,
       CASE WHEN span = 0 THEN 0 WHEN after = span THEN 1199 ELSE (1200 * after::HUGEINT) // span END::INTEGER AS pixel,
       count(*) AS n,
       min("Timestamp") AS first_time, first(value ORDER BY "Timestamp", value) AS first_value,
       max("Timestamp") AS last_time, first(value ORDER BY "Timestamp" DESC, value) AS last_value,
       min(value) AS min_value, max(value) AS max_value
FROM placed GROUP BY ALL
"""
