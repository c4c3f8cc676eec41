"""Global row numbering without funnelling rows through one task.

A window with no partition key (``row_number() OVER (ORDER BY ...)``) moves every
row into a single task.  Instead the rows are range-partitioned on the full order
key, sorted inside each partition, and tagged with their partition id and their
position inside the partition.  That tagged table is staged once (so the tags never
change if a task is retried), a tiny table of per-partition counts gives each
partition's starting offset, and a broadcast join adds the offset back.

With ``group`` columns the numbering restarts in every group; a large group simply
spans several range partitions, so no group is ever held by one task.  A hash of the
whole row is the last sort key, so a value shared by a large share of the rows (a
stuck sensor, a busy instant) is split across partitions too; only exact copies of
one row still share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorscope.context import join_small, stage


def _as_sort(c) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def with_ordinal(df: DataFrame, order, group=(), name: str = "position", base: int = 1,
                 partitions: int | None = None, max_groups: int | None = None) -> DataFrame:
    """Add ``name``: ``base``, ``base + 1``, ... in ``order`` (within each ``group``).

    ``order`` items are column names (ascending, NULL last) or sort expressions.
    Rows equal in every order column get consecutive numbers in an unspecified order.
    ``max_groups`` (when the caller knows it) bounds the offset table without a count.
    """
    group = list(group)
    spark = df.sparkSession
    hashable = [F.col(f"`{f.name}`") for f in df.schema.fields if not isinstance(f.dataType, T.MapType)]
    keys = [F.col(g).asc_nulls_last() for g in group] + [_as_sort(c) for c in order]
    keys.append(F.xxhash64(*hashable))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = stage(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()),
        "ordinal",
    )
    chunks = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    if group:
        before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    known = n + (max_groups if group else 0) if (max_groups is not None or not group) else None
    out = join_small(tagged, chunks.select("_pid", *group, "_start", "_first"), on=["_pid", *group], known_rows=known)
    return out.withColumn(name, F.col("_start") + F.col("_mid") - F.col("_first") + F.lit(base)).drop(
        "_pid", "_mid", "_start", "_first"
    )
