"""Prepared and raw sensor tables stored as Parquet in one folder.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of part files).  The
names below are the tables this package knows how to process:

* ``wq_sheet_rows``: decoded workbook rows, every cell as text.
* ``workbook_deliveries``: one row per delivered workbook file.
* ``wq_readings``: prepared water-quality readings, one row per station and time.
* ``sru_raw_rows``: untimed plant (SRU) export rows, ordered by ``line_no`` per file.
* ``sru_readings``: prepared plant readings with a one-minute time axis.
* ``csv_text_lines``: raw lines of exported CSV files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

# The water-quality readings, their optional extra columns and the plant variables.
WQ_READINGS = ("ph", "Temp", "Cond", "DO", "Turbidity")
WQ_OPTIONAL = ("Cl", "NO3")
SRU_VARIABLES = ("FT501", "FT503", "FT506", "FT517", "FT530", "FT532", "FT533", "TI516", "TI522", "TI539", "AI508")
WQ_TARGET = "Turbidity"
SRU_TARGET = "AI508"
TIME_COLUMN = "Timestamp"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a stable per-row key: file path and row position inside the Parquet file.

    Unlike ``monotonically_increasing_id`` it does not change with partitioning, so
    seeded draws keyed on it are reproducible.
    """
    return df.withColumn(
        name,
        F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")),
    )


def double_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of DOUBLE columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of numeric columns (booleans excluded), in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


@dataclass(frozen=True)
class Dataset:
    """A prepared table analysed as one dataset."""

    name: str
    table: str
    series: str | None  # column that tells series apart (station, run), if any
    target: str | None
    exclude: tuple = ()  # numeric columns that are keys, not variables


DATASETS = {
    "water_quality": Dataset("water_quality", "wq_readings", "station", WQ_TARGET),
    "sru": Dataset("sru", "sru_readings", "run", SRU_TARGET),
    "sru_untimed": Dataset("sru_untimed", "sru_raw_rows", None, SRU_TARGET, ("line_no",)),
}


def load_dataset(spark: SparkSession, source_dir: str, name: str) -> tuple[DataFrame, list[str]]:
    """Load a prepared dataset and return it with its variable (double) columns."""
    ds = DATASETS[name]
    df = read_table(spark, source_dir, ds.table)
    return df, double_columns(df, exclude=ds.exclude)
