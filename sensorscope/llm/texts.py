"""Run a Python function over the texts of a DataFrame, a few hundred rows at a time."""

from __future__ import annotations

import functools
import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOC_ID = "doc_id"
TEXT = "text"
ASCII_SPACE = " \t\n\v\f\r"
ROWS_AT_ONCE = 256


def once_in_worker(make: Callable) -> Callable:
    """Remember the last result of ``make`` for as long as the Python process lives.

    Tasks carry this package's code by value, so that executors need not have it installed.  What a
    module remembers is then new in every task, hence a place outside all modules.
    """

    @functools.wraps(make)
    def made(*args):
        kept = vars(sys).setdefault("_kept_in_worker", {})
        name = make.__module__, make.__qualname__
        if name not in kept or kept[name][0] != args:
            kept[name] = args, make(*args)
        return kept[name][1]

    return made


def shared(spark: SparkSession, value) -> Callable:
    """Broadcast ``value`` and return a function that gives it in tasks, classes of this package included."""
    data = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    read: list = []

    def get():
        if not read:
            read.append(pickle.loads(data.value))
        return read[0]

    return get


def documents(docs: DataFrame, id_col: str = DOC_ID, text_col: str = TEXT) -> DataFrame:
    """Only the id and the text, under their usual names; a null text becomes an empty one."""
    return docs.select(
        F.col(f"`{id_col}`").alias(DOC_ID), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias(TEXT)
    )


def map_texts(df: DataFrame, compute: Callable[[list], list], fields: str, text_col: str = TEXT,
              keep_text: bool = False) -> DataFrame:
    """Replace the text column by what ``compute`` makes of it.

    ``compute`` gets a list of texts and returns one list or Arrow array per field of the
    DDL string ``fields``.  All other columns pass through untouched, so rows with null or
    repeated ids are as good as any.  A task holds one small slice of rows at a time.
    """
    added = T.StructType.fromDDL(fields)
    kept = [f for f in df.schema.fields if keep_text or f.name != text_col]
    names = [f.name for f in kept]
    schema = T.StructType(kept + added.fields)
    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = compute(part.column(text_col).to_pylist())
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, type=t) for x, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names] + arrays, names=names + added.names
                )

    return df.mapInArrow(run, schema)


_IS_SPACE = np.isin(np.arange(256), list(ASCII_SPACE.encode()))
_BASE = 0x9E3779B97F4A7C15


@once_in_worker
def _powers(at_least: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    up, down = (np.full(at_least, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def hash_words(data: bytes) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, alike in every process.

    A word's hash is a polynomial of its bytes, read off running sums over all bytes at once.
    """
    letters = np.frombuffer(data, np.uint8)
    edge = np.diff(_IS_SPACE[letters].astype(np.int8), prepend=1, append=1)
    starts, ends = np.flatnonzero(edge < 0), np.flatnonzero(edge > 0)
    up, down = _powers(1 << max(16, len(letters).bit_length()))
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters + np.uint64(1)) * up[: len(letters)], out=sums[1:])
    words = (sums[ends] - sums[starts]) * down[starts]
    words ^= words >> np.uint64(32)
    words *= np.uint64(0xD6E8FEB86659FD93)
    return words ^ (words >> np.uint64(32))
