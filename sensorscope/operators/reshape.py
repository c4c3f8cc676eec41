"""Wide-to-long reshaping and column selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorscope.functions.parsing import clean_double


def to_long(df: DataFrame, ids, variables, keep_missing: bool = False) -> DataFrame:
    """Unpivot ``variables`` into ``(ids..., variable, value)`` rows.

    NaN becomes NULL, and rows without a value are dropped unless ``keep_missing``.
    """
    ids = list(ids)
    variables = list(variables)
    if not variables:
        raise ValueError("no variable columns to unpivot")
    cleaned = df.select(*ids, *[clean_double(v).alias(v) for v in variables])
    long = cleaned.unpivot(ids, variables, "variable", "value")
    return long if keep_missing else long.where(F.col("value").isNotNull())


def empty_columns(df: DataFrame, columns=None) -> list[str]:
    """Columns that hold no value at all (NULL, or NaN for floating columns)."""
    columns = list(columns) if columns is not None else df.columns
    types = dict(df.dtypes)

    def present(c: str):
        col = F.col(f"`{c}`")
        if types[c] in ("double", "float"):
            col = F.nanvl(col.cast("double"), F.lit(None).cast("double"))
        return F.count(col).alias(c)

    row = df.agg(*[present(c) for c in columns]).first()
    return [c for c in columns if row[c] == 0]


def drop_columns(df: DataFrame, names, strict: bool = False) -> DataFrame:
    """``df`` without the columns named, matched in every character; the others keep their order.

    Names that the table lacks are ignored, or with ``strict`` raise an error that tells them.
    """
    names = set(names)
    if strict and (unknown := names - set(df.columns)):
        raise ValueError(f"no such columns: {', '.join(sorted(unknown))}")
    return df.toDF(*[f"_{k}" for k in range(len(df.columns))]).select(
        *[F.col(f"_{k}").alias(c) for k, c in enumerate(df.columns) if c not in names]
    )
