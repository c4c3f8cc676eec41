"""How far each week's readings lie from everything measured before, to see when models meet new conditions.

Comparing a week with all earlier ones means counting, for each of its values, the earlier values below it.
All values are put in order once, over range partitions.  A partition walks through its own in order and keeps, per
week, only how far apart the two shares get.  What lies in the partitions before it shifts both shares by
a constant, so it is added at the end, in a table with one row per partition and week.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorscope.context import join_small, stage
from sensorscope.operators.distributions import value_counts
from sensorscope.plans.distributions import SERIES_LONG_SQL, labelled, weekly_long

VARIABLE = ("dataset", "variable")


def _earlier(k: np.ndarray, cnt: np.ndarray) -> np.ndarray:
    """Per row the total of the rows before it that are of earlier periods.

    An earlier period first differs in one binary digit, where it has 0 and the row's own has 1.
    """
    found = np.zeros(len(k), np.int64)
    for digit in range(int(k.max()).bit_length()):
        order = np.argsort(k >> digit + 1, kind="stable")
        alike, is_set = k[order] >> digit + 1, (k[order] >> digit & 1).astype(bool)
        total = np.cumsum(np.where(is_set, 0, cnt[order]))
        starts = np.searchsorted(alike, alike, "left")
        found[order] += np.where(is_set, total - np.where(starts > 0, total[starts - 1], 0), 0)
    return found


def _within(groups: np.ndarray, cnt: np.ndarray) -> np.ndarray:
    """Per row the total of the rows before it that are of its own group."""
    order = np.argsort(groups, kind="stable")
    before = np.cumsum(cnt[order]) - cnt[order]
    out = np.empty(len(cnt), np.int64)
    out[order] = before - before[np.searchsorted(groups[order], groups[order], "left")]
    return out


def _shares_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per owner and period the least and the greatest difference of its share from the earlier ones' in this partition."""
    part, last, passed, tied = TaskContext.get().partitionId(), None, np.zeros(0, np.int64), (None, 0)
    for batch in batches:
        owners, *columns = (batch.column(c).to_numpy() for c in ("owner", "k", "value", "cnt", "n", "n_earlier"))
        cuts = np.flatnonzero(np.diff(owners)) + 1
        for owner, k, value, cnt, n, n_earlier in zip(*(np.split(c, cuts) for c in (owners, *columns))):
            if not len(k):
                continue
            if owner[0] != last:
                last, passed, tied = owner[0], np.zeros(0, np.int64), (None, 0)
            passed = np.pad(passed, (0, max(0, k.max() + 1 - len(passed))))
            here = passed[k] + _within(k, cnt)
            before = (np.cumsum(passed) - passed)[k] + _earlier(k, cnt)
            # equal values come by period, so those passed are all of earlier ones
            ties = np.cumsum(np.append(0, value[1:] != value[:-1]))
            equal = _within(ties, cnt) + np.where((ties == 0) & (value[0] == tied[0]), tied[1], 0)
            apart = np.stack([here / n - (before - equal) / np.maximum(n_earlier, 1), (here + cnt) / n - before / np.maximum(n_earlier, 1)])
            tied = value[-1], equal[-1] + cnt[-1]
            passed += np.bincount(k, cnt, len(passed)).astype(np.int64)
            order = np.argsort(k, kind="stable")
            found, starts = np.unique(k[order], return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(found), part, np.int32)), pa.array(np.full(len(found), last, np.int32)), pa.array(found.astype(np.int32)),
                pa.array(np.minimum.reduceat(apart.min(axis=0)[order], starts)), pa.array(np.maximum.reduceat(apart.max(axis=0)[order], starts)),
                pa.array(np.add.reduceat(cnt[order], starts)),
            ], names=["part", "owner", "k", "low", "high", "passed"])


def drift_from_earlier(values: DataFrame, by=VARIABLE, period: str = "week") -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance ``ks`` of each period's values from those of all earlier periods.

    ``values`` has the columns ``by``, ``period`` and ``value``, all present; periods are in order of their names.
    ``ks`` is NULL for the first period.  Repeated values count as often as they occur.
    """
    by = list(by)
    counts = stage(value_counts(values, [*by, period]), "period-values")
    in_order = Window.partitionBy(*by).orderBy(period)
    periods = stage(counts.groupBy(*by, period).agg(F.sum("cnt").alias("n")).select(
        *by, period, "n", (F.row_number().over(in_order) - 1).alias("k"), (F.dense_rank().over(Window.orderBy(*by)) - 1).alias("owner"),
        F.coalesce(F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n_earlier"),
    ), "periods")
    keys = ["owner", "value", "k"]
    partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = join_small(counts, periods, [*by, period]).select(*keys, "cnt", "n", "n_earlier")
    swept = placed.repartitionByRange(partitions, "owner", "value").sortWithinPartitions(*keys).mapInArrow(
        _shares_apart, "part int, owner int, k int, low double, high double, passed bigint"
    )
    swept = stage(swept, "shares-apart").groupBy("part", "owner", "k").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("passed").alias("passed")
    )
    # every period in every partition of its owner, also where it has no values
    every = swept.select("part", "owner").distinct().join(periods, "owner").join(swept, ["part", "owner", "k"], "left")
    parts_before = Window.partitionBy("owner", "k").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    periods_before = Window.partitionBy("owner", "part").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    shifted = every.withColumn("here", F.coalesce(F.sum("passed").over(parts_before), F.lit(0))).withColumn(
        "before", F.coalesce(F.sum("here").over(periods_before), F.lit(0))
    ).withColumn("shift", F.col("here") / F.col("n") - F.try_divide("before", "n_earlier"))
    apart = F.greatest(F.abs(F.col("low") + F.col("shift")), F.abs(F.col("high") + F.col("shift")))
    return shifted.groupBy(*by, period, "n", "n_earlier").agg(F.max(apart).alias("ks"))


def weekly_distribution_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance of every variable's week from all its earlier weeks, stations and runs pooled."""
    return labelled(drift_from_earlier(weekly_long(spark, source_dir)))


# DuckDB SQL of weekly_distribution_drift: both shares at every value the variable ever had.
WEEKLY_DISTRIBUTION_DRIFT_SQL = SERIES_LONG_SQL + """,
counts AS (SELECT dataset, variable, week, value, count(*) AS n FROM weekly GROUP BY ALL),
sizes AS (SELECT dataset, variable, week, sum(n) AS n FROM counts GROUP BY ALL),
weeks AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY dataset, variable ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_earlier
  FROM sizes),
grid AS (
  SELECT w.*, x.value, coalesce(c.n, 0) AS here
  FROM weeks w JOIN (SELECT DISTINCT dataset, variable, value FROM counts) x USING (dataset, variable)
  LEFT JOIN counts c USING (dataset, variable, week, value)),
earlier AS (
  SELECT *, sum(here) OVER (PARTITION BY dataset, variable, value ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM grid),
shares AS (
  SELECT *, sum(here) OVER w / n - sum(before) OVER w / nullif(n_earlier, 0) AS apart
  FROM earlier WINDOW w AS (PARTITION BY dataset, variable, week ORDER BY value))
SELECT dataset, variable, week, n::BIGINT AS n, n_earlier::BIGINT AS n_earlier, max(abs(apart)) AS ks
FROM shares GROUP BY ALL
"""
