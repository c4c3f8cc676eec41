"""How soft sensors do on readings that they never saw: new weeks, and new stations or plant runs.

One pass over the readings gives each week or series its co-moments.  These are all that a fit
needs, and all that its squared error on other rows needs, so no model is ever applied
to the readings themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import output_path, stage
from sensorscope.functions.timestamps import week_label
from sensorscope.operators.comoments import COUNT, MEAN, PRODUCTS, all_but_each, co_moments, merged, nothing, packed, unpacked
from sensorscope.plans.soft_sensor import SRU_INPUTS, WQ_INPUTS
from sensorscope.sources.sinks import write_table
from sensorscope.sources.tables import SRU_TARGET, TIME_COLUMN, WQ_TARGET, read_table

SETUPS = (
    ("water_quality", "wq_readings", "station", WQ_INPUTS, WQ_TARGET),
    ("sru", "sru_readings", "run", SRU_INPUTS, SRU_TARGET),
)
SCORE_FIELDS = "n_train bigint, n_test bigint, rmse double, bias double, rmse_mean double, coefficients array<double>"
#: Share of the largest correlation direction below which inputs count as tied to each other.
TIED = 1e-10
SERIES_GROUPS = 256
#: Relative difference below which two errors count as equal.
SAME_ERROR = 1e-9


def fitted(moments: np.ndarray) -> np.ndarray | None:
    """Intercept and coefficients of the last variable on the others; None where several fits are equally good."""
    mean, products = moments[MEAN, :, 0], moments[PRODUCTS]
    scale = np.sqrt(np.diag(products))[:-1]
    if moments[COUNT, 0, 0] <= len(scale) or not scale.all():
        return None
    inputs = products[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(inputs)[0] < TIED * len(scale):
        return None
    slopes = np.linalg.solve(inputs, products[:-1, -1] / scale) / scale
    return np.append(mean[-1] - slopes @ mean[:-1], slopes)


def scored(train: np.ndarray, test: np.ndarray) -> dict:
    """Errors on the rows of ``test`` of the model fitted on those of ``train``, both given by their moments."""
    n, mean, products = test[COUNT, 0, 0], test[MEAN, :, 0], test[PRODUCTS]
    row = {"n_train": int(train[COUNT, 0, 0]), "n_test": int(n), "rmse": None, "bias": None, "rmse_mean": None, "coefficients": None}
    if row["n_train"]:
        row["rmse_mean"] = float(np.sqrt(products[-1, -1] / n + (train[MEAN, -1, 0] - mean[-1]) ** 2))
    model = fitted(train)
    if model is not None:
        error = np.append(model[1:], -1.0)
        bias = model[0] + error @ mean
        row |= {"bias": float(bias), "rmse": float(np.sqrt(max(0.0, error @ products @ error) / n + bias**2)), "coefficients": model.tolist()}
    return row


def soft_sensor_weekly_retraining(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of linear soft sensors in every week, each time retrained on all earlier weeks.

    Rows without a time, or without the target or an input, are left out.  ``rmse`` and ``bias`` are NULL
    where the earlier rows don't settle the fit, ``rmse_mean`` is the error of their mean target.  Each
    week's model is stored with its inputs.  Only weeks, never readings, meet in one task.
    """
    results = []
    for dataset, table, _, inputs, target in SETUPS:
        readings = read_table(spark, source_dir, table).where(F.col(TIME_COLUMN).isNotNull())
        weekly = co_moments(readings.withColumn("week", week_label(TIME_COLUMN)), [*inputs, target], by=["week"], complete=True)

        def retrain(weeks: pd.DataFrame) -> pd.DataFrame:
            rows, earlier = [], None
            for week in weeks.sort_values("week").to_dict("records"):
                new = unpacked(week["moments"])
                earlier = nothing(new.shape[1]) if earlier is None else earlier
                rows.append({"week": week["week"], **scored(earlier, new)})
                earlier = merged(earlier, new)
            return pd.DataFrame(rows)

        found = weekly.groupBy(F.lit(dataset)).applyInPandas(retrain, f"week string, {SCORE_FIELDS}")
        results.append(found.select(F.lit(dataset).alias("dataset"), "*", F.array(*map(F.lit, inputs)).alias("inputs")))
    stored = write_table(results[0].union(results[1]), output_path(spark, "models", "weekly_retraining"))
    return stored.drop("coefficients", "inputs")


def against_others(readings: DataFrame, series: str, variables, compute: Callable[..., dict], fields: str) -> DataFrame:
    """One row per series: what ``compute`` makes of the moments of all other series and of its own.

    Series are split into groups; a task knows the other groups' moments and merges its own series, all but one
    at a time, so no task depends on the number of all series.
    """
    own = co_moments(readings.withColumn("series", F.col(series).cast("string")), variables, by=["series"], complete=True)
    own = stage(own.withColumn("part", F.pmod(F.xxhash64("series"), F.lit(SERIES_GROUPS)).cast("int")), "series-moments")

    def total(parts: pd.DataFrame) -> pd.DataFrame:
        return parts.head(1)[["part"]].assign(moments=packed(reduce(merged, map(unpacked, parts["moments"]))))

    totals = own.groupBy("part").applyInPandas(total, "part int, moments binary").collect()
    others = dict(zip([r["part"] for r in totals], all_but_each([unpacked(r["moments"]) for r in totals])))

    def leave_out(parts: pd.DataFrame) -> pd.DataFrame:
        moments = [unpacked(m) for m in parts["moments"]]
        rest = others[parts["part"].iloc[0]]
        found = [compute(merged(rest, siblings), m) for siblings, m in zip(all_but_each(moments), moments)]
        return pd.DataFrame(found).assign(series=parts["series"].to_numpy())

    return own.groupBy("part").applyInPandas(leave_out, f"series string, {fields}")


def soft_sensor_unseen_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of linear soft sensors on each station or plant run, fitted on all others.

    Columns and NULLs as in :func:`soft_sensor_weekly_retraining`; a reading needs no time here.
    """
    results = []
    for dataset, table, series, inputs, target in SETUPS:
        found = against_others(read_table(spark, source_dir, table), series, [*inputs, target], scored, SCORE_FIELDS)
        results.append(found.select(F.lit(dataset).alias("dataset"), "*").drop("coefficients"))
    return results[0].union(results[1])


def squared_errors(pairs: DataFrame, sets: list[list[int]]) -> list[float]:
    """For each set of variables, given by their places, the summed squared error of its fits; infinite if one isn't settled.

    ``pairs`` has the moments ``train`` and ``test``; the target is their last variable.
    """

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(len(sets))
        for batch in batches:
            for train, test in zip(map(unpacked, batch["train"]), map(unpacked, batch["test"])):
                for k, chosen in enumerate(sets):
                    of = np.ix_(range(len(test)), [*chosen, -1], [*chosen, -1])
                    score = scored(train[of], test[of])
                    sums[k] += np.inf if score["rmse"] is None else score["n_test"] * score["rmse"] ** 2
        yield pd.DataFrame({"k": range(len(sets)), "total": sums})

    found = pairs.mapInPandas(total, "k int, total double").groupBy("k").agg(F.sum("total")).collect()
    return [total for _, total in sorted(map(tuple, found))]


def select_inputs(readings: DataFrame, series: str, inputs, target: str) -> list[tuple[int, str, float, bool]]:
    """Step, input, error and whether it is worth taking, adding one input at a time by its use on unseen series.

    The readings are read once: all fits and errors follow from the moments of each series and of the others.
    """
    def keep(train: np.ndarray, test: np.ndarray) -> dict:
        return {"train": packed(train), "test": packed(test), "n": int(test[COUNT, 0, 0])}

    pairs = stage(against_others(readings, series, [*inputs, target], keep, "train binary, test binary, n bigint"), "left-out-moments")
    n_series, n = pairs.agg(F.count(F.lit(1)), F.sum("n")).first()
    steps, chosen, left = [], [], sorted(range(len(inputs)), key=lambda k: inputs[k])
    while left and n_series > 1:
        errors = [(total / n) ** 0.5 for total in squared_errors(pairs, [[*chosen, k] for k in left])]
        if min(errors) == np.inf:
            break
        best = next(k for k, error in enumerate(errors) if error <= min(errors) * (1 + SAME_ERROR))
        steps.append((inputs[left[best]], errors[best]))
        chosen.append(left.pop(best))
    least = min(range(len(steps)), key=lambda k: steps[k][1], default=0)
    return [(k + 1, name, error, k <= least) for k, (name, error) in enumerate(steps)]


def soft_sensor_input_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which inputs the soft sensors of both datasets need, each set tested on stations or runs that its fit never saw."""
    rows = [
        (dataset, *step) for dataset, table, series, inputs, target in SETUPS
        for step in select_inputs(read_table(spark, source_dir, table), series, inputs, target)
    ]
    return spark.createDataFrame(rows, "dataset string, step int, input string, rmse double, chosen boolean")
