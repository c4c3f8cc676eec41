"""Profiles: nine statistics per variable for prepared datasets, stations and files."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import output_path
from sensorscope.operators.profile import approx_profile, profile
from sensorscope.plans.cleaning import TYPED_SHEET_ROWS_SQL, clean_workbook_readings
from sensorscope.sources.sinks import write_stats
from sensorscope.sources.tables import DATASETS, WQ_READINGS, double_columns, load_dataset, read_table

log = logging.getLogger(__name__)


def profile_table(df: DataFrame, name: str, variables=None) -> DataFrame:
    """Profile one table and store it as ``<name>_stats``; reject tables without numbers."""
    variables = list(variables) if variables is not None else double_columns(df)
    if not variables:
        raise ValueError(f"dataset {name!r} has no numeric column")
    stats = profile(df, variables)
    return write_stats(stats, output_path(df.sparkSession, "stats", f"{name}_stats"))


def variable_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of every double column of the water-quality readings."""
    df, variables = load_dataset(spark, source_dir, "water_quality")
    return profile_table(df, "water_quality", variables)


def sru_variable_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of the eleven plant variables over all prepared runs."""
    df, variables = load_dataset(spark, source_dir, "sru")
    return profile_table(df, "sru", variables)


def station_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of each water-quality variable for every station separately."""
    df, variables = load_dataset(spark, source_dir, "water_quality")
    return profile(df, variables, by=["station"])


def profile_datasets(spark: SparkSession, source_dir: str, datasets=("water_quality", "sru", "sru_untimed")) -> DataFrame:
    """Profile several datasets in one run; unusable ones are skipped with a warning.

    Each dataset is profiled on its own columns and stored as ``<dataset>_stats``; the
    union of the stored tables, tagged with ``dataset``, is returned.
    """
    blocks = []
    for name in datasets:
        try:
            df, variables = load_dataset(spark, source_dir, name)
            if not variables:
                raise ValueError("no numeric column")
            stored = profile_table(df, name, variables)
        except (AnalysisException, KeyError, ValueError) as exc:  # an unknown or missing table or column, not a failed job
            log.warning("skipping dataset %s: %s", name, exc)
            continue
        blocks.append(stored.select(F.lit(name).alias("dataset"), "*"))
    if not blocks:
        raise ValueError("no dataset could be profiled")
    out = blocks[0]
    for b in blocks[1:]:
        out = out.unionByName(b)
    return out


def raw_workbooks_to_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean every delivered workbook, store the cleaned table, then profile and store its readings."""
    cleaned = clean_workbook_readings(spark, source_dir)
    return profile_table(cleaned, "cleaned_workbooks", WQ_READINGS)


def approx_variable_profile(spark: SparkSession, source_dir: str, datasets=("water_quality", "sru")) -> DataFrame:
    """Exact moments and extremes with sketched quartiles, for tables too large for exact medians."""
    blocks = []
    for name in datasets:
        df, variables = load_dataset(spark, source_dir, name)
        blocks.append(approx_profile(df, variables).select(F.lit(name).alias("dataset"), "*"))
    out = blocks[0]
    for b in blocks[1:]:
        out = out.unionByName(b)
    return out


def _profile_sql(source: str, columns) -> str:
    """DuckDB CTEs and SELECT of the nine statistics of ``columns`` of relation ``source``."""
    cols = ", ".join(f'"{c}"' for c in columns)
    return f"""
long AS (
  SELECT variable, value FROM (
    UNPIVOT (SELECT {cols} FROM {source})
    ON {cols} INTO NAME variable VALUE value)
  WHERE NOT isnan(value)
),
m AS (
  SELECT variable, avg(value) AS mean, var_samp(value) AS var, kurtosis(value) + 3 AS kurt,
         skewness(value) AS skew, median(value) AS med, min(value) AS mn, max(value) AS mx
  FROM long GROUP BY variable
),
c AS (
  SELECT variable, value, row_number() OVER (PARTITION BY variable ORDER BY cnt DESC, value) AS rn
  FROM (SELECT variable, value, count(*) AS cnt FROM long GROUP BY variable, value)
)
SELECT m.variable AS variable, mean AS "Mean", var AS "Variance", kurt AS "Kurtosis", skew AS "Skewness",
       c.value AS "Mode", med AS "Median", mx - mn AS "Range", mn AS "Min", mx AS "Max"
FROM m JOIN c ON c.variable = m.variable AND c.rn = 1
"""


# DuckDB SQL stating what variable_profile returns for the water-quality table.
VARIABLE_PROFILE_SQL = "WITH " + _profile_sql("wq_readings", ("ph", "Temp", "Cond", "DO", "Turbidity", "NO3"))

# DuckDB SQL of raw_workbooks_to_profile: the cleaning rule, then the same statistics.
RAW_WORKBOOKS_TO_PROFILE_SQL = TYPED_SHEET_ROWS_SQL + """,
cleaned AS (
  SELECT "ph", "Temp", "Cond", "DO", "Turbidity" FROM typed
  WHERE ts IS NOT NULL AND "ph" IS NOT NULL AND "Temp" IS NOT NULL AND "Cond" IS NOT NULL
    AND "DO" IS NOT NULL AND "Turbidity" IS NOT NULL
),""" + _profile_sql("cleaned", WQ_READINGS)
