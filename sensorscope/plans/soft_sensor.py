"""Soft sensors: linear estimates of a hard-to-measure target from routine readings.

The fits use the covariance matrix of the training rows, gathered by one Spark
aggregate; only that p x p summary reaches the driver.  Each fitted model is stored
as a table of terms with its input list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import output_path
from sensorscope.functions.parsing import clean_double
from sensorscope.operators import regression as R
from sensorscope.sources.sinks import write_table
from sensorscope.sources.tables import SRU_TARGET, SRU_VARIABLES, TIME_COLUMN, WQ_TARGET, read_table

WQ_INPUTS = ("ph", "Temp", "Cond", "DO")
SRU_INPUTS = tuple(v for v in SRU_VARIABLES if v != SRU_TARGET)
MODEL_SCHEMA = "term string, coefficient double, n bigint, r2 double"


def fit_linear(df: DataFrame, inputs, target: str, name: str) -> DataFrame:
    """Least-squares fit with intercept; stores and returns ``(term, coefficient, n, r2)``."""
    spark = df.sparkSession
    m = R.moments(df, [*inputs, target])
    if m.n == 0:
        rows = [(t, None, 0, None) for t in ("intercept", *inputs)]
    else:
        intercept, beta, r2 = R.ols(m, target)
        rows = [("intercept", intercept, m.n, r2)] + [(c, float(b), m.n, r2) for c, b in zip(inputs, beta)]
    model = spark.createDataFrame(rows, MODEL_SCHEMA)
    stored = write_table(
        model.withColumn("target", F.lit(target)).withColumn("inputs", F.array(*[F.lit(c) for c in inputs])),
        output_path(spark, "models", name),
    )
    return stored.select("term", "coefficient", "n", "r2")


def soft_sensor_linear_ai508(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear soft sensor for AI508 from the ten other plant variables."""
    return fit_linear(read_table(spark, source_dir, "sru_readings"), SRU_INPUTS, SRU_TARGET, "linear_ai508")


def soft_sensor_linear_turbidity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear soft sensor for Turbidity from pH, temperature, conductivity and dissolved oxygen."""
    return fit_linear(read_table(spark, source_dir, "wq_readings"), WQ_INPUTS, WQ_TARGET, "linear_turbidity")


def soft_sensor_pls_ai508(spark: SparkSession, source_dir: str, components: int = len(SRU_INPUTS)) -> DataFrame:
    """PLS soft sensors for AI508 with 1..components latent components.

    Returns ``(n_components, term, coefficient, n, r2)`` on the original input scale;
    with all ten components the fit equals least squares.
    """
    df = read_table(spark, source_dir, "sru_readings")
    m = R.moments(df, [*SRU_INPUTS, SRU_TARGET])
    rows = []
    for k, (intercept, beta, r2) in enumerate(R.pls(m, SRU_TARGET, components), start=1):
        rows.append((k, "intercept", intercept, m.n, r2))
        rows += [(k, c, float(b), m.n, r2) for c, b in zip(SRU_INPUTS, beta)]
    out = spark.createDataFrame(rows, "n_components int, term string, coefficient double, n bigint, r2 double")
    return write_table(out, output_path(spark, "models", "pls_ai508"))


def _time_split(df: DataFrame, holdout: float = 0.2):
    """Train on the earliest readings, test on the latest ``holdout`` share of time."""
    bounds = df.agg(F.min(TIME_COLUMN).alias("lo"), F.max(TIME_COLUMN).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    cut = lo + (hi - lo) * (1 - holdout)
    return F.col(TIME_COLUMN) < F.lit(cut), F.col(TIME_COLUMN) >= F.lit(cut)


def soft_sensor_method_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train least squares, ridge and PLS soft sensors for both targets; score them on later data.

    Each dataset is split in time: the last fifth of its time span is held out.  The
    models are fitted from the training rows' covariance; the held-out errors are
    computed by Spark as one aggregate of the prediction expressions.
    """
    setups = [
        ("water_quality", read_table(spark, source_dir, "wq_readings"), WQ_INPUTS, WQ_TARGET),
        ("sru", read_table(spark, source_dir, "sru_readings"), SRU_INPUTS, SRU_TARGET),
    ]
    rows = []
    for dataset, df, inputs, target in setups:
        df = df.where(F.col(TIME_COLUMN).isNotNull())
        train, test = _time_split(df)
        m = R.moments(df, [*inputs, target], where=train)
        models = {"mean": (float(m.mean[-1]), [0.0] * len(inputs))}
        intercept, beta, _ = R.ols(m, target)
        models["least_squares"] = (intercept, beta)
        intercept, beta, _ = R.ols(m, target, ridge=0.1)
        models["ridge_0.1"] = (intercept, beta)
        for k, (intercept, beta, _) in enumerate(R.pls(m, target, min(3, len(inputs))), start=1):
            models[f"pls_{k}"] = (intercept, beta)
        scored = R.complete_rows(df.where(test), [*inputs, target])
        aggs = [F.count(F.lit(1)).alias("n_test"), F.var_pop(target).alias("var")]
        for i, (name, (b0, b)) in enumerate(models.items()):
            err = F.col(f"`{target}`") - R.prediction(b0, inputs, b)
            aggs.append(F.avg(err * err).alias(f"mse{i}"))
        r = scored.agg(*aggs).first()
        for i, name in enumerate(models):
            mse = r[f"mse{i}"]
            r2 = None if mse is None or not r["var"] else 1 - mse / r["var"]
            rows.append((dataset, target, name, m.n, int(r["n_test"]), None if mse is None else mse ** 0.5, r2))
    return spark.createDataFrame(
        rows, "dataset string, target string, method string, n_train bigint, n_test bigint, rmse_test double, r2_test double"
    )


def soft_sensor_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares estimates of each dataset's target for every usable reading, with residuals.

    Each model is fitted on the earliest four fifths of its dataset's time span (the
    training rows of :func:`soft_sensor_method_comparison`) and applied to every
    reading that has a time and all its inputs, later readings and readings whose
    target is missing included: those are where a soft sensor stands in for the
    analyser.  ``residual`` is observed minus estimate (NULL without an observation)
    and ``split`` tells training from later rows.  The estimate is one column
    expression, so the job is a narrow projection of the tables with no shuffle.
    """
    setups = [
        ("water_quality", read_table(spark, source_dir, "wq_readings"), "station", WQ_INPUTS, WQ_TARGET),
        ("sru", read_table(spark, source_dir, "sru_readings"), "run", SRU_INPUTS, SRU_TARGET),
    ]
    parts = []
    for dataset, df, series, inputs, target in setups:
        df = df.where(F.col(TIME_COLUMN).isNotNull())
        train, _ = _time_split(df)
        m = R.moments(df, [*inputs, target], where=train)
        usable = df.select(
            F.col(series).cast("string").alias("series"), TIME_COLUMN,
            *[clean_double(f"`{c}`").alias(c) for c in (*inputs, target)],
            F.when(train, "train").otherwise("test").alias("split"),
        )
        for c in inputs:
            usable = usable.where(F.col(f"`{c}`").isNotNull())
        if m.n == 0:
            estimate = F.lit(None).cast("double")
        else:
            intercept, beta, _ = R.ols(m, target)
            estimate = R.prediction(intercept, inputs, beta)
        observed = F.col(f"`{target}`")
        parts.append(usable.select(
            F.lit(dataset).alias("dataset"), "series", TIME_COLUMN, F.lit(target).alias("target"),
            observed.alias("observed"), estimate.alias("estimate"), (observed - estimate).alias("residual"), "split",
        ))
    return parts[0].unionByName(parts[1])


def soft_sensor_residual_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week by week, bias and root mean square of the soft-sensor residuals, to watch for drift.

    Groups the residuals of :func:`soft_sensor_predictions` by dataset and
    Monday-to-Sunday week (partial aggregation before the shuffle, so a busy week
    costs no more than a quiet one).  Columns: ``dataset, week_start, split, n,
    bias, rmse, n_estimated``, where ``n`` counts readings with an observed target
    and ``n_estimated`` those with an estimate but no observation; a week that
    straddles the training cut has one row per split.
    """
    pred = soft_sensor_predictions(spark, source_dir)
    week = F.to_date(F.date_trunc("week", TIME_COLUMN))
    observed = F.col("residual").isNotNull()
    return (
        pred.groupBy("dataset", week.alias("week_start"), "split")
        .agg(
            F.count(F.when(observed, 1)).alias("n"),
            F.avg("residual").alias("bias"),
            F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
            F.count(F.when(~observed & F.col("estimate").isNotNull(), 1)).alias("n_estimated"),
        )
    )
