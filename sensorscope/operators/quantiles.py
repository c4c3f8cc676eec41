"""Exact interpolated quantiles per group by selection, without sorting a group or holding it in one task.

Two histograms close in on the ranks that a quantile reads.  The first has up to 65,536 buckets from one power
of two to the next.  Running sums over a group's buckets tell which of them hold a wanted rank, at most two
per quantile.  Only the values in these are looked at again, now one by one.  Both steps shrink
what moves before it is shuffled, so the same plan serves a week of one station and a table
whose largest group holds most of the rows.

Quantiles interpolate linearly at 0-based rank ``p * (n - 1)``, the rule of Spark's
``percentile`` and of NumPy's default, with the same arithmetic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorscope.context import join_small, stage

#: Leading bits of a value that make its bucket; fewer for single values, whose buckets are counted before they are moved.
COUNTED_BITS, SINGLE_BITS = 17, 13
#: Beyond this the product would overflow; such values are buckets of their own.
LARGEST_SPLIT = 2.0**980


def _bucket(value: Column, bits: int) -> Column:
    """The value rounded to its leading bits, which never turns the order of two values around."""
    scaled = value * F.lit(2.0 ** (53 - bits) + 1)
    return F.when(F.abs(value) > LARGEST_SPLIT, value).otherwise(scaled + (value - scaled))


def quantiles_of_values(values: DataFrame, keys, probs, value: str = "value", names=None) -> DataFrame:
    """:func:`quantiles_from_counts` of a table with a row per reading, which is read twice and never moved as a whole.

    The wanted buckets go to where the values are.  What a task holds depends on the number of buckets, not of readings.
    """
    return quantiles_from_counts(values, keys, probs, value, None, names)


def quantiles_from_counts(counts: DataFrame, keys, probs, value: str = "value", weight: str | None = "cnt", names=None) -> DataFrame:
    """``(keys..., n, <name per prob>...)`` from a ``(keys..., value, weight)`` table.

    ``counts`` holds present values, each ``(keys, value)`` once with a positive
    weight (its number of readings).  A null key is a group like any other.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    rows = counts.select(*keys, F.col(value).alias("_v"), (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("_w"))
    rows = rows.withColumn("_bucket", _bucket(F.col("_v"), COUNTED_BITS if weight else SINGLE_BITS))
    group = Window.partitionBy(*(keys or [F.lit(0)]))
    before = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*keys, "_bucket").agg(F.sum("_w").alias("_w")).select(
        *keys, "_bucket", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_lo"), F.sum("_w").over(group).alias("n"), "_w"
    ).withColumn("_hi", F.col("_lo") + F.col("_w"))
    wanted = buckets.where(reduce(Column.__or__, [_holds(rank) for p in probs for rank in _ranks(p)]))
    wanted = wanted.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_bucket").alias("_of"), F.col("_lo").alias("_start"), "n")
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys] + [F.col("_bucket") == F.col("_of")]
    upto = F.sum("_w").over(Window.partitionBy(*keys, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    if weight:
        found = rows.join(wanted, reduce(Column.__and__, same))
    else:
        found = join_small(rows, stage(wanted, "quantile-buckets"), reduce(Column.__and__, same))
        found = found.groupBy(*keys, "_bucket", "_start", "n", "_v").agg(F.sum("_w").alias("_w"))
    spans = found.withColumn("_hi", F.col("_start") + upto).select(
        *keys, "n", "_v", (F.col("_hi") - F.col("_w")).alias("_lo"), "_hi"
    )
    aggs = [
        F.max(F.when(_holds(rank), F.col("_v"))).alias(f"_{side}{i}")
        for i, p in enumerate(probs) for side, rank in zip("lh", _ranks(p))
    ]
    grouped = spans.groupBy(*keys, "n").agg(*aggs)
    out = []
    for i, p in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(p)
        lo_rank, hi_rank = _ranks(p)
        lo_v, hi_v = F.col(f"_l{i}"), F.col(f"_h{i}")
        q = F.when((lo_rank == hi_rank) | (lo_v == hi_v), lo_v).otherwise(
            (hi_rank - pos) * lo_v + (pos - lo_rank) * hi_v)
        out.append(q.alias(names[i]))
    return grouped.select(*keys, F.col("n").cast("bigint").alias("n"), *out)


def _ranks(p: float) -> tuple[Column, Column]:
    """The two 0-based ranks that a quantile reads."""
    position = (F.col("n") - 1) * F.lit(p)
    return F.floor(position), F.ceil(position)


def _holds(rank: Column) -> Column:
    return (F.col("_lo") <= rank) & (rank < F.col("_hi"))
