"""Readings whose combination of values is unusual, though each value alone may look normal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import join_small, stage
from sensorscope.functions.parsing import clean_double
from sensorscope.operators.comoments import COUNT, MEAN, PRODUCTS, co_moments, unpacked
from sensorscope.operators.distributions import fences, value_counts
from sensorscope.operators.quantiles import quantiles_from_counts
from sensorscope.sources.tables import SRU_VARIABLES, TIME_COLUMN, WQ_READINGS, read_table

SETUPS = (("water_quality", "wq_readings", "station", WQ_READINGS), ("sru", "sru_readings", "run", SRU_VARIABLES))
#: Share of the largest direction of the correlations below which variables count as tied to each other.
TIED = 1e-10
SAME_DISTANCE = 1e-9


def distances(df: DataFrame, variables) -> DataFrame:
    """Replace ``variables`` by the row's squared Mahalanobis ``distance`` and the ``variable`` most at odds with the rest.

    That is the one without which the distance is smallest.  Rows that lack a variable are left out.  So are
    all rows where one variable is constant or follows from others, as no distance is defined then.

    With z the standardised row and R the inverse correlations, leaving out variable j takes
    (Rz)_j^2 / R_jj from the distance, so one product per row serves all variables.
    """
    variables = sorted(variables)
    moments = unpacked(co_moments(df, variables, complete=True).first()["moments"])
    mean, products = moments[MEAN, :, 0], moments[PRODUCTS]
    spread = np.sqrt(np.diag(products))
    others = [c for c in df.columns if c not in variables]
    rows = df.select(*others, *[clean_double(f"`{v}`").alias(v) for v in variables]).dropna(subset=variables)
    settled = bool(spread.all()) and np.linalg.eigvalsh(products / np.outer(spread, spread))[0] > TIED * len(variables)
    if not settled:
        return rows.where(F.lit(False)).select(*others, F.lit(0.0).alias("distance"), F.lit("").alias("variable"))
    inverse = np.linalg.inv(products / np.outer(spread, spread))
    deviation = spread / np.sqrt(moments[COUNT, 0, 0] - 1)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            z = (batch[variables].to_numpy(float) - mean) / deviation
            pulled = z @ inverse
            distance = (pulled * z).sum(axis=1)
            without = np.maximum(0, distance[:, None] - pulled**2 / np.diag(inverse))
            least = without.min(axis=1, keepdims=True)
            odd = np.argmax(without <= least * (1 + SAME_DISTANCE), axis=1)
            yield batch[others].assign(distance=distance, variable=np.array(variables, object)[odd])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in others)
    return rows.mapInPandas(measure, f"{kept}, distance double, variable string")


def unusual_operating_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance of every complete reading from its dataset's usual states; ``unusual`` beyond the upper box-plot fence."""
    measured = []
    for dataset, table, series, variables in SETUPS:
        readings = read_table(spark, source_dir, table)
        named = readings.select(F.lit(dataset).alias("dataset"), F.col(series).cast("string").alias("series"), TIME_COLUMN, *variables)
        measured.append(distances(named, variables))
    found = stage(measured[0].union(measured[1]), "distances")
    counts = value_counts(found.select("dataset", F.col("distance").alias("value")), ["dataset"])
    limits = fences(quantiles_from_counts(counts, ["dataset"], [0.25, 0.75], names=["q1", "q3"]), ["dataset"])
    return join_small(found, limits, ["dataset"], known_rows=len(SETUPS)).select(
        "dataset", "series", TIME_COLUMN, "distance", "variable", (F.col("distance") > F.col("fence_high")).alias("unusual")
    )
