"""Distribution numbers behind the exploratory charts.

All operators take a long table ``(keys..., value)`` whose values are present (no
NULL, no NaN) and work per key group, so one plan covers every dataset and variable.

* :func:`histogram`: equal-width bins with NumPy's edge rules.
* :func:`density`: Gaussian kernel density on an even grid (Scott's bandwidth).
* :func:`box_stats`: quartiles, whiskers and outlier counts (the box plot).
* :func:`outliers`: the readings beyond the box-plot fences.

Readings are never moved or sorted as a whole, whether their values repeat or not.  Each step passes over them and
joins what the step before found for their group, so only counts per bin, bucket or cell are shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorscope.context import join_small, stage
from sensorscope.operators.quantiles import quantiles_from_counts, quantiles_of_values

HIST_BINS = 30
GRID_POINTS = 200
#: Cells to one bandwidth, and terms of the series that stands for the kernels of a cell.
CELLS, TERMS = 16, 12


def value_counts(long: DataFrame, keys) -> DataFrame:
    return long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt"))


def totals(long: DataFrame, keys) -> DataFrame:
    """Number, deviation and extremes of each group's values, stored for :func:`histogram` and :func:`density`."""
    return stage(long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("_sd"),
        F.min("value").alias("_min"), F.max("value").alias("_max"),
    ), "totals")


def histogram(long: DataFrame, keys, bins: int = HIST_BINS, known: DataFrame | None = None) -> DataFrame:
    """``(keys..., bin, lower, upper, count)`` with every bin present, empty ones at 0.

    Edge i is ``lo + i * ((hi - lo) / bins)``; bins are closed on the left and the
    last on both sides.  A constant group spans value +- 0.5.  The bin of a value is
    ``floor((v - lo) / (hi - lo) * bins)``, moved by one where floating-point rounding
    put it outside its edges, which reproduces NumPy's histogram exactly.  ``known`` are the groups' :func:`totals`.
    """
    keys = list(keys)
    stats = (totals(long, keys) if known is None else known).select(
        *keys,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def edge(i):
        return F.when(i == bins, F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_w"))

    joined = join_small(long.select(*keys, "value"), stats, keys)
    raw = F.floor((F.col("value") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(float(bins))).cast("int")
    idx = F.least(raw, F.lit(bins - 1))
    joined = joined.withColumn("_b", idx)
    joined = joined.withColumn("_b", F.when(F.col("value") < edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b")))
    joined = joined.withColumn(
        "_b",
        F.when((F.col("value") >= edge(F.col("_b") + 1)) & (F.col("_b") != bins - 1), F.col("_b") + 1).otherwise(F.col("_b")),
    )
    counts = joined.groupBy(*keys, F.col("_b").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = stats.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = frame.join(counts, [*keys, "bin"], "left")
    return out.select(
        *keys, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def density(long: DataFrame, keys, points: int = GRID_POINTS, bins: int = HIST_BINS, known: DataFrame | None = None) -> DataFrame:
    """``(keys..., point, x, density, scaled_count)``: Gaussian KDE on an even grid.

    Bandwidth ``h = s * n^(-1/5)``; grid ``min + j (max - min) / (points - 1)``.
    ``scaled_count`` is the density times ``n * (max - min) / bins``, the curve drawn
    over a histogram.  Groups with n < 2 or zero variance get no rows.  ``known`` are the groups' :func:`totals`.

    Every value counts at every grid point, but those in a cell of ``h / CELLS`` do so together.  With z from the cell's
    middle to the grid point and t to the value, in bandwidths, a kernel is ``exp(-z^2/2) exp(-t^2/2) exp(z t)``.  The
    last factor is the series of ``z^k t^k / k!``, so a cell is known by its sums of ``exp(-t^2/2) t^k / k!``.  As t is at
    most 1/32, the terms left out are below 1e-11 of a kernel up to 20 bandwidths away.
    """
    keys = list(keys)
    stats = (totals(long, keys) if known is None else known).where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    stats = stats.withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    at = (F.col("value") - F.col("_min")) / F.col("_h")
    placed = join_small(long.select(*keys, "value"), stats, keys).select(*keys, "_h", "_min", "_max", at.alias("_at"))
    placed = placed.withColumn("_cell", F.rint(F.col("_at") * CELLS) / CELLS).withColumn("_t", F.col("_at") - F.col("_cell"))
    terms = [F.exp(F.col("_t") * F.col("_t") * -0.5)]
    for k in range(1, TERMS):
        terms.append(terms[-1] * F.col("_t") / k)
    cells = placed.groupBy(*keys, "_h", "_min", "_max", "_cell").agg(*[F.sum(term).alias(f"_m{k}") for k, term in enumerate(terms)])
    key_types = {f.name: f.dataType for f in long.schema.fields if f.name in keys}
    out_schema = T.StructType(
        [T.StructField(k, key_types[k]) for k in keys]
        + [T.StructField("point", T.IntegerType()), T.StructField("_s", T.DoubleType())]
    )
    j = np.arange(points, dtype=np.float64)

    def kernel_sums(batches):
        for pdf in batches:
            parts = []
            for gkey, g in pdf.groupby(keys, sort=False):
                grid = j * ((g["_max"].iloc[0] - g["_min"].iloc[0]) / (points - 1) / g["_h"].iloc[0])
                acc = np.zeros(points)
                for start in range(0, len(g), 512):
                    some = g.iloc[start:start + 512]
                    z = grid[:, None] - some["_cell"].to_numpy()
                    series = np.zeros_like(z)
                    for k in reversed(range(TERMS)):
                        series = series * z + some[f"_m{k}"].to_numpy()
                    acc += (np.exp(-0.5 * z * z) * series).sum(axis=1)
                gkey = gkey if isinstance(gkey, tuple) else (gkey,)
                part = pd.DataFrame({k: [v] * points for k, v in zip(keys, gkey)})
                part["point"] = np.arange(points, dtype=np.int32)
                part["_s"] = acc
                parts.append(part)
            if parts:
                yield pd.concat(parts, ignore_index=True)

    sums = cells.mapInPandas(kernel_sums, out_schema).groupBy(*keys, "point").agg(F.sum("_s").alias("_s"))
    out = sums.join(stats, keys)
    x = F.col("_min") + F.col("point") * ((F.col("_max") - F.col("_min")) / F.lit(float(points - 1)))
    dens = F.col("_s") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return out.select(
        *keys, "point", x.alias("x"), dens.alias("density"),
        (dens * F.col("_n") * (F.col("_max") - F.col("_min")) / F.lit(float(bins))).alias("scaled_count"),
    )


def box_stats(long: DataFrame, keys) -> DataFrame:
    """``(keys..., n, q1, median, q3, whisker_low, whisker_high, n_outliers)``.

    Quartiles interpolate linearly at rank (n-1)p.  Fences lie 1.5 IQR outside the
    quartiles; each whisker is the furthest value on or inside its fence, or the
    quartile itself if that value falls inside the box; outliers lie strictly outside.
    """
    keys = list(keys)
    return box_stats_of_stored(stage(long.select(*keys, "value"), "values"), keys)


def box_stats_of_stored(long: DataFrame, keys) -> DataFrame:
    """:func:`box_stats` of a table that is cheap to read three times."""
    quart = stage(quantiles_of_values(long, keys, [0.25, 0.5, 0.75], names=["q1", "median", "q3"]), "quartiles")
    return _boxes(long.withColumn("cnt", F.lit(1)), quart, list(keys))


def box_stats_from_counts(counts: DataFrame, keys) -> DataFrame:
    """:func:`box_stats` from a ``(keys..., value, cnt)`` table of present values."""
    keys = list(keys)
    return _boxes(counts, stage(quantiles_from_counts(counts, keys, [0.25, 0.5, 0.75], names=["q1", "median", "q3"]), "quartiles"), keys)


def _boxes(counts: DataFrame, quart: DataFrame, keys) -> DataFrame:
    fences = quart.withColumn("_iqr", F.col("q3") - F.col("q1")).select(
        *keys, (F.col("q1") - 1.5 * F.col("_iqr")).alias("_lo"), (F.col("q3") + 1.5 * F.col("_iqr")).alias("_hi")
    )
    tails = join_small(counts, fences, keys).groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("_wl"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("_wh"),
        F.sum(F.when((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")), F.col("cnt")).otherwise(0)).alias("n_outliers"),
    )
    out = quart.join(tails, keys)
    return out.select(
        *keys, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
        F.when(F.col("_wl") > F.col("q1"), F.col("q1")).otherwise(F.col("_wl")).alias("whisker_low"),
        F.when(F.col("_wh") < F.col("q3"), F.col("q3")).otherwise(F.col("_wh")).alias("whisker_high"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def approx_box_stats(long: DataFrame, keys, accuracy: int = 10_000) -> DataFrame:
    """``(keys..., n, q1, median, q3, n_outliers)`` with sketched quartiles.

    ``percentile_approx`` merges a bounded sketch per group on the map side, so a
    week holding a large share of the rows never has to be sorted in one task.  Each
    quartile is a value of the group whose rank is within ``n / accuracy`` of the
    exact one; ``n`` is exact and outliers are counted against the returned quartiles
    in a second pass that joins the (small) per-group fences back to the values.
    """
    keys = list(keys)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    quart = stage(long.groupBy(*keys).agg(F.count("value").alias("n"), q.alias("_q")).select(
        *keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    ), "approx-quartiles")
    outside = (F.col("value") < F.col("fence_low")) | (F.col("value") > F.col("fence_high"))
    counted = join_small(long.select(*keys, "value"), fences(quart, keys), keys).groupBy(*keys).agg(
        F.sum(F.when(outside, 1).otherwise(0)).alias("n_outliers")
    )
    return quart.join(counted, keys).select(
        *keys, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def fences(box: DataFrame, keys) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return box.select(*keys, (F.col("q1") - 1.5 * iqr).alias("fence_low"), (F.col("q3") + 1.5 * iqr).alias("fence_high"))


def outliers(long: DataFrame, keys, box: DataFrame | None = None) -> DataFrame:
    """Rows of ``long`` strictly outside their group's box-plot fences, with the fences."""
    keys = list(keys)
    if box is None:
        box = stage(quantiles_of_values(long, keys, [0.25, 0.75], names=["q1", "q3"]), "quartiles")
    f = fences(box, keys)
    joined = join_small(long, f, keys)
    return joined.where((F.col("value") < F.col("fence_low")) | (F.col("value") > F.col("fence_high")))


def ordered_distinct(df: DataFrame, keys, item: str, name: str = "position") -> DataFrame:
    """Distinct ``(keys..., item)`` numbered 1.. by ascending item within each key group.

    The window runs on the distinct table (one row per group and item), not on rows.
    """
    d = df.select(*keys, item).distinct()
    w = Window.partitionBy(*keys).orderBy(item)
    return d.withColumn(name, F.row_number().over(w).cast("int"))
