"""Count the values below many bounds at once, in one pass over all values in order.

Values and bounds are sorted together over range partitions.  Each partition counts the values that it
has passed, and a table with one row per partition and group adds what lies in the partitions
before it.  Equal values are split over partitions like any others, so neither a value that fills
much of the table nor a bound asked for by many rows ends up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorscope.context import join_small, stage

#: Kinds of rows in the order in which they count at equal places: a bound that excludes it, a value, a bound that includes it.
BELOW, VALUE, UP_TO = 0, 1, 2


def _count_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bound the values of its group passed in this partition; a row without id has those of a whole batch."""
    last, passed = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        group, kind, row_id = (batch.column(c).to_numpy() for c in ("group", "kind", "id"))
        times = batch.column("n").to_numpy() if "n" in batch.schema.names else 1
        total = np.cumsum(np.where(kind == VALUE, times, 0))
        starts = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
        ends = np.append(starts[1:], len(group)) - 1
        before = np.where(starts > 0, total[starts - 1], 0)
        carried = np.where((starts == 0) & (group[0] == last), passed, 0)
        below = total - np.repeat(before - carried, ends - starts + 1)
        last, passed = group[-1], int(below[-1])
        bound = kind != VALUE
        ids = pa.array(np.append(row_id[bound], np.zeros(len(starts), np.int64)),
                       mask=np.append(np.zeros(bound.sum(), bool), np.ones(len(starts), bool)))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(group[bound], group[starts])), ids,
            pa.array(np.append(kind[bound], np.full(len(starts), VALUE, np.int32))),
            pa.array(np.append(below[bound], total[ends] - before)),
        ], names=["group", "id", "kind", "count"])


def count_values(rows: DataFrame, groups: int, partitions: int | None = None) -> DataFrame:
    """``group``, ``id``, ``kind`` and ``count`` of every bound: how many values of its group lie below it.

    ``rows`` has ``group`` (int, at most ``groups`` of them), ``at`` (any number), ``kind`` (int: ``VALUE``, ``BELOW`` for a
    bound that leaves equal values out, ``UP_TO`` for one that counts them) and ``id`` (bigint, never null).  With a
    column ``n`` (bigint) a value counts that often.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["group", "at", "kind", "id"]
    counted = rows.select(*keys, *[c for c in rows.columns if c == "n"]).repartitionByRange(n, *keys).sortWithinPartitions(*keys).mapInArrow(
        _count_in_order, "group int, id bigint, kind int, count bigint"
    )
    counted = stage(counted.withColumn("part", F.spark_partition_id()), "counted")
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = counted.where(F.col("kind") == VALUE).groupBy("group", "part").agg(F.sum("count").alias("passed"))
    totals = totals.select("group", "part", F.coalesce(F.sum("passed").over(before), F.lit(0)).alias("before"))
    bounds = join_small(counted.where(F.col("kind") != VALUE), totals, ["group", "part"], known_rows=n + groups)
    return bounds.select("group", "id", "kind", (F.col("count") + F.col("before")).alias("count"))
