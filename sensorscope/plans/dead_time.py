"""A soft sensor that reads every plant input at its own dead time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorscope.context import output_path
from sensorscope.functions.parsing import clean_double
from sensorscope.functions.timestamps import SECOND, microseconds
from sensorscope.operators import regression as R
from sensorscope.plans.dependence import lagged_target_correlation
from sensorscope.plans.soft_sensor import SRU_INPUTS
from sensorscope.sources.sinks import write_table
from sensorscope.sources.tables import SRU_TARGET, TIME_COLUMN, read_table

#: Correlations that differ by less count as equal; the shortest lag among them is taken.
EQUAL = 1e-9
BLOCK = 7 * 86_400 * SECOND


def at_dead_times(df: DataFrame, series: str, lags: dict[str, int], target: str) -> DataFrame:
    """``target`` at each time beside every input as it was ``lags[input]`` minutes before, to the exact minute.

    Missing times, and missing or NaN readings, leave NULL.  Times occur once in a series.  A series is cut
    into weeks that also see the end of the week before, so that one sort serves all inputs and no
    task holds a whole series.
    """
    reach = 60 * SECOND * max(lags.values(), default=0)
    at = df.select(series, microseconds(TIME_COLUMN).alias("_at"), *[clean_double(f"`{c}`").alias(c) for c in (*lags, target)])
    own = F.floor(F.col("_at") / BLOCK)
    seen = F.when(F.floor((F.col("_at") + reach) / BLOCK) > own, F.array(own, own + 1)).otherwise(F.array(own))
    blocks = at.where(F.col("_at").isNotNull()).withColumn("_own", own).withColumn("_block", F.explode(seen))

    def before(column: str, minutes: int) -> Column:
        back = -60 * SECOND * minutes
        return F.max(column).over(Window.partitionBy(series, "_block").orderBy("_at").rangeBetween(back, back))

    aligned = blocks.select("_own", "_block", target, *[before(c, lag).alias(c) for c, lag in lags.items()])
    return aligned.where(F.col("_own") == F.col("_block")).drop("_own", "_block")


def dead_times(spark: SparkSession, source_dir: str) -> dict[str, int]:
    """Minutes by which each input goes before the target, where they correlate most; 0 where none is known."""
    found = {c: {} for c in SRU_INPUTS}
    for r in lagged_target_correlation(spark, source_dir).where("pearson IS NOT NULL").collect():
        found[r["variable"]][r["lag_minutes"]] = abs(r["pearson"])
    return {c: min((lag for lag, r in by_lag.items() if r >= max(by_lag.values()) - EQUAL), default=0) for c, by_lag in found.items()}


def soft_sensor_dead_time_ai508(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares soft sensor for AI508 with every input at its own dead time; stored with inputs and lags."""
    lags = dead_times(spark, source_dir)
    fit = R.moments(at_dead_times(read_table(spark, source_dir, "sru_readings"), "run", lags, SRU_TARGET), [*lags, SRU_TARGET])
    intercept, slopes, r2 = R.ols(fit, SRU_TARGET) if fit.n else (None, [None] * len(lags), None)
    rows = [("intercept", None, intercept)] + [(c, lag, None if b is None else float(b)) for (c, lag), b in zip(lags.items(), slopes)]
    model = spark.createDataFrame([(*r, fit.n, r2) for r in rows], "term string, lag_minutes int, coefficient double, n bigint, r2 double")
    return write_table(model, output_path(spark, "models", "dead_time_ai508"))
