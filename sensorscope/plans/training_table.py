"""Plant readings made ready to train soft sensors: no spikes, no short gaps, no absent minutes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import output_path, stage
from sensorscope.functions.parsing import clean_double
from sensorscope.functions.timestamps import MINUTE, from_microseconds, microseconds
from sensorscope.plans.soft_sensor import SRU_INPUTS
from sensorscope.sources.sinks import write_table
from sensorscope.sources.tables import SRU_TARGET, SRU_VARIABLES, TIME_COLUMN, read_table

#: A spike lies this many robust standard deviations from the median of the readings around it.
SPREADS, ROBUST = 3, 1.4826
AROUND, GAP = 15 * MINUTE, 10 * MINUTE
BLOCK = 7 * 24 * 60 * MINUTE
#: What decides a row's values lies at most this far from it: a gap's ends, and the readings around these.
REACH = AROUND + 2 * GAP


def _medians(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Median of the first ``sizes`` values of each row once sorted; the rest is infinite."""
    ordered, at = np.sort(rows, axis=1), np.arange(len(rows))
    return (ordered[at, (sizes - 1) // 2] + ordered[at, sizes // 2]) / 2


def spikes(at: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values differ too much from the median of those at most ``AROUND`` away; times ascend."""
    if not len(at):
        return np.zeros(0, bool)
    first, end = np.searchsorted(at, at - AROUND), np.searchsorted(at, at + AROUND, "right")
    near = first[:, None] + np.arange((end - first).max())
    held = np.where(near < end[:, None], values[np.minimum(near, len(at) - 1)], np.inf)
    median = _medians(held, end - first)
    deviation = _medians(np.abs(held - median[:, None]), end - first)
    return np.abs(values - median) > SPREADS * ROBUST * deviation


def between(at: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values at ``wanted`` times on the line between their neighbours in ``at``; NaN where these lie over ``GAP`` apart."""
    before, after = np.searchsorted(at, wanted, "right") - 1, np.searchsorted(at, wanted)
    found = np.full(len(wanted), np.nan)
    inside = np.flatnonzero((before >= 0) & (after < len(at)))
    inside = inside[at[after[inside]] - at[before[inside]] <= GAP]
    start, end = before[inside], after[inside]
    share = (wanted[inside] - at[start]) / np.maximum(1, at[end] - at[start])
    found[inside] = values[start] + share * (values[end] - values[start])
    return found


def prepare(readings: DataFrame, series: str, inputs, target: str) -> DataFrame:
    """Rows of each series with spikes taken out of ``inputs``, short gaps filled and absent minutes added.

    ``spikes`` and ``filled`` have one bit per input, the first input the lowest: whether its value was taken out, and
    whether it was interpolated.  The target is never changed.  Rows without a time are left out.  A series is
    cut into weeks that also see what lies just before and after, so no task holds a whole series.
    """
    inputs = list(inputs)
    timed = readings.select(F.col(series), microseconds(TIME_COLUMN).alias("at"), *[clean_double(f"`{c}`").alias(c) for c in (*inputs, target)])
    timed = timed.where(F.col("at").isNotNull()).withColumn("own", F.floor(F.col("at") / BLOCK))
    seen = F.array_distinct(F.array(*[F.floor((F.col("at") + away) / BLOCK) for away in (-REACH, 0, REACH)]))
    kept = [series, "at", *inputs, target, "spikes", "filled"]

    def clean(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at", ignore_index=True)
        at = rows["at"].to_numpy(np.int64)
        apart = np.diff(at, append=at[-1])
        absent = np.where(apart <= GAP, np.maximum(0, apart - 1) // MINUTE, 0)  # whole minutes before the next row
        source = np.repeat(np.arange(len(at)), absent + 1)
        minute = np.arange(len(source)) - np.repeat(np.cumsum(absent + 1) - absent - 1, absent + 1)
        full = rows.iloc[source].reset_index(drop=True)
        full["at"] = at[source] + minute * MINUTE
        full.loc[minute > 0, [*inputs, target]] = np.nan
        taken, filled = np.zeros(len(full), np.int32), np.zeros(len(full), np.int32)
        for k, name in enumerate(inputs):
            values = full[name].to_numpy(float, copy=True)
            present = np.flatnonzero(~np.isnan(values))
            odd = present[spikes(full["at"].to_numpy()[present], values[present])]
            values[odd] = np.nan
            taken[odd] |= 1 << k
            missing = np.isnan(values)
            times = full["at"].to_numpy()
            values[missing] = between(times[~missing], values[~missing], times[missing])
            filled[missing & ~np.isnan(values)] |= 1 << k
            full[name] = values
        return full.assign(spikes=taken, filled=filled).loc[full["own"] == full["block"], kept]

    types = dict(timed.dtypes)
    fields = ", ".join(f"`{c}` {types.get(c, 'int')}" for c in kept)
    cleaned = timed.withColumn("block", F.explode(seen)).groupBy(series, "block").applyInPandas(clean, fields)
    return cleaned.withColumn(TIME_COLUMN, from_microseconds("at")).drop("at")


def repairs(prepared: DataFrame, series: str, inputs) -> DataFrame:
    """Per series and input, how many values were spikes, were interpolated, and are still missing."""
    counts = []
    for k, name in enumerate(inputs):
        spiked, filled = (F.count_if(F.getbit(c, F.lit(k)) == 1) for c in ("spikes", "filled"))
        counts.append(F.struct(F.lit(name).alias("input"), spiked.alias("n_spikes"), filled.alias("n_filled"),
                               F.count_if(F.col(f"`{name}`").isNull()).alias("n_missing")))
    return prepared.groupBy(series).agg(F.array(*counts).alias("counts")).select(series, F.inline("counts"))


def plant_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows of every plant run, stored as ``sensorscope_training_plant``, with a report of all repairs beside it."""
    prepared = stage(prepare(read_table(spark, source_dir, "sru_readings"), "run", SRU_INPUTS, SRU_TARGET), "training-rows")
    write_table(repairs(prepared, "run", SRU_INPUTS), output_path(spark, "training", "plant_repairs"))
    rows = prepared.select("run", TIME_COLUMN, *SRU_VARIABLES, F.bit_count("filled").alias("n_filled"))
    return write_table(rows, output_path(spark, "training", "plant"))
