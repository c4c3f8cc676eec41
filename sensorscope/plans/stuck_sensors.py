"""Periods in which a sensor kept repeating one value, dead readings that would mislead statistics and training."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorscope.functions.parsing import clean_double
from sensorscope.functions.timestamps import SECOND, from_microseconds, microseconds, week_start
from sensorscope.plans.distributions import PREPARED, SERIES_LONG_SQL
from sensorscope.sources.tables import DATASETS, TIME_COLUMN, load_dataset

SENSOR = ("dataset", "series", "variable")
MINUTES = 60


def _runs(times: np.ndarray, values: np.ndarray, longest_gap: int) -> pd.DataFrame:
    """Runs of one value in sorted times, of which the first, the last and those that last long enough."""
    at, starts, n = np.unique(times, return_index=True, return_counts=True)
    if not len(at):
        return pd.DataFrame()
    low, high = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
    value = np.where(low == high, low, np.nan)
    first = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (np.diff(at) > longest_gap)))
    end = np.append(first[1:], len(at)) - 1
    runs = pd.DataFrame({"period_start": at[first], "period_end": at[end], "value": value[first], "n_readings": np.add.reduceat(n, first)})
    runs["first"], runs["last"] = first == 0, end == len(at) - 1
    return runs[runs["first"] | runs["last"] | (runs["period_end"] - runs["period_start"] >= longest_gap)]


def repeated_values(readings: DataFrame, sensor=SENSOR, minutes: int = MINUTES, variables=("value",)) -> DataFrame:
    """Longest runs of times with one and the same value, lasting at least ``minutes``.

    ``readings`` has the columns ``sensor``, ``Timestamp`` and ``variables``; if these are several, name ``variable`` in
    ``sensor`` to tell them apart in the result.  Neighbouring times of a run lie at most ``minutes`` apart.  A time with
    differing values ends a run and belongs to none.  ``n_readings`` counts every reading, repeated ones too.

    Runs are found within weeks, so that a long history is spread over many tasks, and for all variables of a row
    together, so that a row moves once.  Of each week only the first and the last run and those that last long enough go
    on; the former are then joined across weeks.
    """
    sensor, variables, gap = list(sensor), list(variables), minutes * 60 * SECOND
    series, columns = [c for c in sensor if c != "variable" or c in readings.columns], [f"_{k}" for k in range(len(variables))]
    rows = readings.where(F.col(TIME_COLUMN).isNotNull()).select(
        *series, week_start(TIME_COLUMN).alias("_week"), microseconds(TIME_COLUMN).alias("_at"),
        *[clean_double(f"`{v}`").alias(c) for v, c in zip(variables, columns)],
    )
    named = {"variable": T.StructField("variable", T.StringType())} | {f.name: f for f in rows.schema.fields}
    schema = T.StructType([named[c] for c in sensor]).add("period_start", "long").add("period_end", "long").add("value", "double")
    schema = schema.add("n_readings", "long").add("first", "boolean").add("last", "boolean")

    def of_week(week: pd.DataFrame) -> pd.DataFrame:
        week = week.sort_values("_at", kind="stable")
        times, found = week["_at"].to_numpy(), []
        for variable, column in zip(variables, columns):
            values = week[column].to_numpy(float)
            there = ~np.isnan(values)
            found.append(_runs(times[there], values[there], gap).assign(**{c: week[c].iloc[0] if c in series else variable for c in sensor}))
        return pd.concat(found).reindex(columns=schema.names)

    kept = rows.groupBy(*series, "_week").applyInPandas(of_week, schema).withColumn("value", clean_double("value"))
    in_order = Window.partitionBy(*sensor).orderBy("period_start")
    crosses = (
        F.col("first") & F.lag("last").over(in_order) & (F.col("value") == F.lag("value").over(in_order))
        & (F.col("period_start") <= F.lag("period_end").over(in_order) + gap)
    )
    joined = kept.withColumn("starts", F.when(crosses, 0).otherwise(1)).withColumn("run", F.sum("starts").over(in_order))
    periods = joined.groupBy(*sensor, "run").agg(
        F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end"), F.max("value").alias("value"),
        F.sum("n_readings").alias("n_readings"),
    ).where(F.col("value").isNotNull() & (F.col("period_end") >= F.col("period_start") + gap))
    ends = [from_microseconds(F.col(c)).alias(c) for c in ("period_start", "period_end")]
    return periods.select(*sensor, *ends, "value", "n_readings")


def stuck_sensor_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every period of at least an hour in which a station's or plant run's variable stood still."""
    found = []
    for name in PREPARED:
        readings, variables = load_dataset(spark, source_dir, name)
        named = readings.select(F.lit(name).alias("dataset"), F.col(DATASETS[name].series).alias("series"), TIME_COLUMN, *variables)
        found.append(repeated_values(named, SENSOR, variables=variables))
    return reduce(DataFrame.unionByName, found)


# DuckDB SQL of stuck_sensor_periods.
STUCK_SENSOR_PERIODS_SQL = SERIES_LONG_SQL + """,
times AS (
  SELECT dataset, series, variable, "Timestamp" AS t, count(*) AS n,
         CASE WHEN min(value) = max(value) THEN min(value) END AS value
  FROM series GROUP BY ALL),
marked AS (
  SELECT *, value = lag(value) OVER w AND t <= lag(t) OVER w + INTERVAL 60 MINUTE AS goes_on
  FROM times WINDOW w AS (PARTITION BY dataset, series, variable ORDER BY t)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY dataset, series, variable ORDER BY t) AS run
  FROM marked)
SELECT dataset, series, variable, min(t) AS period_start, max(t) AS period_end, max(value) AS value,
       sum(n)::BIGINT AS n_readings
FROM numbered GROUP BY dataset, series, variable, run
HAVING max(value) IS NOT NULL AND max(t) >= min(t) + INTERVAL 60 MINUTE
"""
