"""Session-level helpers: where jobs write, where lineage is cut, and size checks.

Output and staging locations come from the session, never from a machine-local
temporary folder:

* ``spark.sensorscope.output.dir`` names the root under which jobs store their tables;
  when unset, ``<spark.sql.warehouse.dir>/sensorscope`` is used.
* Staged intermediates (written to cut lineage and to freeze a row order) go under
  the cluster's ``spark.checkpoint.dir``.  If the session has none, one is set below
  the output root, which is what a local test session needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.sensorscope.output.dir"
BROADCAST_ROWS_CONF = "spark.sensorscope.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "sensorscope")
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    return _join(output_root(spark), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or _join(output_root(spark), "_checkpoints"))
    return sc.getCheckpointDir()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage (a lost executor recomputes from the staged files, not from
    the sources) and freezes values of non-deterministic expressions such as
    ``spark_partition_id`` that later steps rely on.
    """
    spark = df.sparkSession
    path = _join(checkpoint_root(spark), "staged", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def max_broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", known_rows: int | None = None) -> DataFrame:
    """Join ``big`` to a side expected to be small, broadcasting it only when it is.

    The small side's row count is checked (or taken from ``known_rows``) against
    ``spark.sensorscope.broadcast.maxRows``; beyond that the join is left to the planner,
    which shuffles both sides.
    """
    rows = known_rows if known_rows is not None else small.count()
    if rows <= max_broadcast_rows(big.sparkSession):
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
