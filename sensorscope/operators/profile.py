"""Nine descriptive statistics per variable, optionally per group.

Mean, Variance (divisor n-1), Kurtosis (bias-corrected, normal = 3), Skewness
(bias-corrected), Mode (smallest on a tie), Median (interpolated), Range, Min, Max.
NULL and NaN are ignored per variable; a variable without values has no row.

Plan: the moments and extremes come from one wide aggregate over the input rows
(partial aggregation on every partition, one small shuffle).  Mode and Median come
from a table of counts per ``(group, variable, value)``: the map-side combine
collapses repeated values (stuck sensors, three-decimal readings) before the shuffle,
and the median is read from ranks over distinct values, range-partitioned so that a
large group is never sorted by one task (:mod:`sensorscope.operators.quantiles`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorscope.functions.parsing import clean_double
from sensorscope.operators.quantiles import quantiles_from_counts
from sensorscope.operators.reshape import to_long

STAT_COLUMNS = ("Mean", "Variance", "Kurtosis", "Skewness", "Mode", "Median", "Range", "Min", "Max")


def corrected_skewness(g1: Column, n: Column) -> Column:
    """Adjusted Fisher-Pearson skewness from the population skewness ``g1``."""
    n = n.cast("double")
    return F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2)).otherwise(g1)


def corrected_kurtosis(g2: Column, n: Column) -> Column:
    """Bias-corrected Pearson kurtosis (normal = 3) from the population excess ``g2``."""
    n = n.cast("double")
    return F.when(
        n > 3, F.lit(3.0) + ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    ).otherwise(g2 + 3)


def _moments(df: DataFrame, variables, by) -> DataFrame:
    aggs = []
    for i, v in enumerate(variables):
        c = F.col(f"`{v}`")
        aggs += [
            F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"), F.var_samp(c).alias(f"var{i}"),
            F.skewness(c).alias(f"g1_{i}"), F.kurtosis(c).alias(f"g2_{i}"),
            F.min(c).alias(f"min{i}"), F.max(c).alias(f"max{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(v).alias("variable"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("Mean"),
            F.col(f"var{i}").alias("Variance"), F.col(f"g1_{i}").alias("g1"), F.col(f"g2_{i}").alias("g2"),
            F.col(f"min{i}").alias("Min"), F.col(f"max{i}").alias("Max"),
        )
        for i, v in enumerate(variables)
    ])
    return wide.select(*by, F.inline(rows))


def value_counts(df: DataFrame, variables, by=()) -> DataFrame:
    """``(by..., variable, value, count)`` for every present value."""
    return to_long(df, by, variables).groupBy(*by, "variable", "value").count()


def mode_and_median(counts: DataFrame, by=()) -> DataFrame:
    """Mode (smallest on a tie) and interpolated median from a value-count table."""
    keys = [*by, "variable"]
    top = F.max(F.struct(F.col("count"), (-F.col("value")).alias("neg")))
    mode = counts.groupBy(*keys).agg((-top["neg"]).alias("Mode"))
    median = quantiles_from_counts(counts, keys, [0.5], weight="count", names=["Median"]).drop("n")
    return mode.join(median, keys)


def profile(df: DataFrame, variables, by=()) -> DataFrame:
    """Return ``(by..., variable, Mean, Variance, Kurtosis, Skewness, Mode, Median, Range, Min, Max)``."""
    by = list(by)
    variables = list(variables)
    if not variables:
        raise ValueError("the input has no numeric column to profile")
    cleaned = df.select(*[F.col(f"`{b}`") for b in by], *[clean_double(f"`{v}`").alias(v) for v in variables])
    moments = _moments(cleaned, variables, by).where(F.col("n") > 0)
    centre = mode_and_median(value_counts(cleaned, variables, by), by)
    out = moments.join(centre, on=[*by, "variable"], how="left")
    return out.select(
        *by, "variable", "Mean", "Variance",
        corrected_kurtosis(F.col("g2"), F.col("n")).alias("Kurtosis"),
        corrected_skewness(F.col("g1"), F.col("n")).alias("Skewness"),
        "Mode", "Median", (F.col("Max") - F.col("Min")).alias("Range"), "Min", "Max",
    )


def approx_profile(df: DataFrame, variables, by=(), accuracy: int = 10_000) -> DataFrame:
    """Exact n, Mean, Variance, Min, Max with sketched quartiles.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not grow
    with the number of distinct values; its rank error is at most n / accuracy.
    """
    by = list(by)
    cleaned = df.select(*[F.col(f"`{b}`") for b in by], *[clean_double(f"`{v}`").alias(v) for v in variables])
    long = to_long(cleaned, by, variables)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy(*by, "variable").agg(
        F.count("value").alias("n"), F.avg("value").alias("Mean"), F.var_samp("value").alias("Variance"),
        F.min("value").alias("Min"), F.max("value").alias("Max"), q.alias("_q"),
    ).select(*by, "variable", "n", "Mean", "Variance", "Min", "Max",
             F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("Median"), F.col("_q")[2].alias("q3"))


def profile_from_counts(counts: DataFrame, by=()) -> DataFrame:
    """The nine statistics from a ``(by..., variable, value, count)`` table.

    Central moments are summed around the exact mean in a second pass over the
    distinct values, which keeps them as stable as Spark's row-wise moments.
    Used where only counts are kept, such as the state of a streaming profile.
    """
    by = list(by)
    keys = [*by, "variable"]
    top = F.max(F.struct(F.col("count"), (-F.col("value")).alias("neg")))
    first = counts.groupBy(*keys).agg(
        F.sum("count").alias("n"), (F.sum(F.col("count") * F.col("value")) / F.sum("count")).alias("Mean"),
        F.min("value").alias("Min"), F.max("value").alias("Max"), (-top["neg"]).alias("Mode"),
    ).join(quantiles_from_counts(counts, keys, [0.5], weight="count", names=["Median"]).drop("n"), keys)
    dev = F.col("value") - F.col("Mean")
    central = counts.join(first.select(*keys, "Mean"), keys).groupBy(*keys).agg(
        F.sum(F.col("count") * dev * dev).alias("m2"), F.sum(F.col("count") * dev * dev * dev).alias("m3"),
        F.sum(F.col("count") * dev * dev * dev * dev).alias("m4"),
    )
    out = first.join(central, keys)
    n = F.col("n").cast("double")
    # rounding leaves a constant with tiny moments, so its extremes tell it apart
    varies = F.col("Min") < F.col("Max")
    g1 = F.when(varies, F.sqrt(n) * F.col("m3") / F.pow(F.col("m2"), 1.5))
    g2 = F.when(varies, n * F.col("m4") / (F.col("m2") * F.col("m2")) - 3)
    return out.select(
        *keys, "Mean", F.when(n > 1, F.when(varies, F.col("m2") / (n - 1)).otherwise(0.0)).alias("Variance"),
        corrected_kurtosis(g2, F.col("n")).alias("Kurtosis"), corrected_skewness(g1, F.col("n")).alias("Skewness"),
        "Mode", "Median", (F.col("Max") - F.col("Min")).alias("Range"), "Min", "Max",
    )
