"""Counts, means and co-moments of many variables at once, as matrices that can be merged.

The moments of p variables are four p x p matrices.  Entry (i, j) covers the rows that have both
variables: their number, the mean of i, its summed squared deviation, and the summed product of
the deviations of i and j.  NumPy works them out for a whole Arrow batch, every task merges its
batches, and one small merge per group joins the tasks, by the usual update for two samples.
That costs a fraction of one aggregate expression per pair and loses no digits on large means.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorscope.functions.parsing import clean_double

COUNT, MEAN, SQUARES, PRODUCTS = range(4)
#: Groups whose moments a task gathers before it passes them on; bounds its memory.
GROUPS_AT_ONCE = 2_000


def of_rows(values: np.ndarray) -> np.ndarray:
    """Moments of the columns of ``values``; NaN is missing."""
    present = ~np.isnan(values)
    seen = present.astype(float)
    # deviations from a typical value; from exactly its own value where a column is constant
    typical = np.where(present.any(axis=0), values[np.argmax(present, axis=0), np.arange(values.shape[1])], 0.0)
    typical = typical + np.where(present, values - typical, 0).sum(axis=0) / np.maximum(1, seen.sum(axis=0))
    off = np.where(present, values - typical, 0)
    n = seen.T @ seen
    mean = off.T @ seen / np.maximum(1, n)
    squares = np.maximum(0, (off**2).T @ seen - n * mean**2)
    products = off.T @ off - n * mean * mean.T
    return np.stack([n, np.where(n > 0, mean + typical[:, None], 0), squares, products])


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of two samples together."""
    n = a[COUNT] + b[COUNT]
    share = b[COUNT] / np.maximum(1, n)
    apart = b[MEAN] - a[MEAN]
    weight = a[COUNT] * share
    return np.stack([
        n, a[MEAN] + apart * share, a[SQUARES] + b[SQUARES] + apart**2 * weight,
        a[PRODUCTS] + b[PRODUCTS] + apart * apart.T * weight,
    ])


def nothing(variables: int) -> np.ndarray:
    return np.zeros((4, variables, variables))


def all_but_each(parts: list[np.ndarray]) -> list[np.ndarray]:
    """For every part the others merged, without subtracting anything."""
    if not parts:
        return []
    before, after = [nothing(parts[0].shape[1])], [nothing(parts[0].shape[1])]
    for part, last in zip(parts, reversed(parts)):
        before.append(merged(before[-1], part))
        after.append(merged(last, after[-1]))
    return [merged(before[k], after[len(parts) - 1 - k]) for k in range(len(parts))]


def packed(moments: np.ndarray) -> bytes:
    return np.ascontiguousarray(moments, float).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, float)
    side = int(round((len(values) / 4) ** 0.5))
    return values.reshape(4, side, side)


def co_moments(df: DataFrame, variables, by=(), complete: bool = False) -> DataFrame:
    """``(by..., moments)``, one row per group that has rows; ``moments`` is read by :func:`unpacked`.

    Without ``by`` there is one row for the whole table, empty or not.  NULL and NaN are missing.  With ``complete`` only rows with every variable count.  A null key is a
    group like any other.
    """
    by, variables = list(by), list(variables)
    rows = df.select(*[F.col(f"`{b}`") for b in by], *[clean_double(f"`{v}`").alias(f"_{k}") for k, v in enumerate(variables)])
    values = [f"_{k}" for k in range(len(variables))]
    if complete:
        rows = rows.dropna(subset=values)
    schema = T.StructType([*rows.schema.fields[: len(by)], T.StructField("moments", T.BinaryType())])

    def table(found: dict) -> pd.DataFrame:
        keys = pd.DataFrame(list(found), columns=by, index=range(len(found)), dtype=object)
        return keys.assign(moments=[packed(m) for m in found.values()])

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, np.ndarray] = {}
        for batch in batches:
            own = batch[values].to_numpy(float)
            groups = batch.groupby(by, dropna=False, sort=False).indices if by else {(): np.arange(len(batch))}
            for key, at in groups.items():
                key = tuple(None if pd.isna(x) else x for x in (key if isinstance(key, tuple) else (key,)))
                new = of_rows(own[at])
                found[key] = merged(found[key], new) if key in found else new
            if len(found) > GROUPS_AT_ONCE:
                yield table(found)
                found = {}
        if found:
            yield table(found)

    parts = rows.mapInPandas(gather, schema)
    if not by:  # an empty table has moments, too
        parts = parts.union(df.sparkSession.createDataFrame([(packed(nothing(len(variables))),)], schema))
    return parts.groupBy(*by).applyInPandas(_joined, schema)


def _joined(parts: pd.DataFrame) -> pd.DataFrame:
    return parts.head(1).assign(moments=packed(reduce(merged, map(unpacked, parts["moments"]))))


def merge_moments(parts: DataFrame, by) -> DataFrame:
    """One row per group from many; every task merges its own before they are shuffled.  No key is null."""
    by = list(by)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for *key, moments in batch[[*by, "moments"]].itertuples(index=False, name=None):
                new, key = unpacked(moments), tuple(key)
                found[key] = merged(found[key], new) if key in found else new
            if len(found) > GROUPS_AT_ONCE:
                yield table(found)
                found = {}
        if found:
            yield table(found)

    def table(found: dict) -> pd.DataFrame:
        return pd.DataFrame(list(found), columns=by).assign(moments=[packed(m) for m in found.values()])

    return parts.mapInPandas(gather, parts.schema).groupBy(*by).applyInPandas(_joined, parts.schema)
