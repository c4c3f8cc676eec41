"""A Merkle manifest of a table: one digest for the whole, and a short proof for every row.

Rows are leaves, one tree a group, eight nodes to a parent; the groups' roots are the leaves of one
more tree.  The nodes form a log in the order in which an appending writer finishes them
(postorder), so a subtree is one run of the log.  Builders take aligned subtrees of at most 4096
leaves each and write their runs independently; the runs' last nodes are the leaves of the next
storey, until one node remains.

A node's place in its run follows from the sizes of the subtrees before it.  A proof needs the
siblings on the way up: from the top storey down, every run hands its nodes the siblings that it
finds by their places, followed by those of its own last node.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorscope.context import join_small, stage
from sensorscope.operators.ordinal import with_ordinal
from sensorscope.sources.tables import read_table

FANOUT = 8
#: Levels that a builder completes above its leaves.
BUILT_LEVELS = 4
SPAN = FANOUT**BUILT_LEVELS
DIGEST_CHARS = 64
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Columns of a node: its tree, the tree's nodes on this storey, its index among them and its digest.
NODE = ("tree", "size", "index", "digest")
PROOF = "subroot string, before array<string>, after array<string>"
Storeys = list[tuple[DataFrame, DataFrame]]


def parent(children: list[str]) -> str:
    """The digest over the digests of all nodes under one parent."""
    return hashlib.sha256("".join(children).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def places(leaves: int, levels: int) -> list[np.ndarray]:
    """Per level, where in its run every node stands.

    Before a node stand all nodes over leaves up to its own last one, except its ancestors: of a level
    above it only those that ended before it began.
    """
    found = []
    for level in range(levels + 1):
        index = np.arange(-(-leaves // FANOUT**level))
        end = np.minimum((index + 1) * FANOUT**level, leaves)
        below = sum(-(-end // FANOUT**k) for k in range(level + 1))
        found.append(below + sum(index // FANOUT ** (k - level) for k in range(level + 1, levels + 1)) - 1)
    return found


def build_run(leaves: list[str], levels: int) -> list[str]:
    """All nodes of the subtree over some leaves, in the order in which they are finished."""
    nodes = [leaves]
    for _ in range(levels):
        below = nodes[-1]
        nodes.append([parent(below[k: k + FANOUT]) for k in range(0, len(below), FANOUT)])
    run = np.empty(sum(map(len, nodes)), object)
    for place, level in zip(places(len(leaves), levels), nodes):
        run[place] = level
    return run.tolist()


def siblings(run: str, leaves: int, levels: int) -> tuple[list[list[str]], list[list[str]]]:
    """For every leaf of a run and every level, the digests under the same parent before and after it."""
    before, after = [[] for _ in range(leaves)], [[] for _ in range(leaves)]
    for level, place in enumerate(places(leaves, levels)[:-1]):
        digests = [run[DIGEST_CHARS * p: DIGEST_CHARS * (p + 1)] for p in place.tolist()]
        families = ["".join(digests[k: k + FANOUT]) for k in range(0, len(digests), FANOUT)]
        for leaf in range(leaves):
            family, child = divmod(leaf // FANOUT**level, FANOUT)
            before[leaf].append(families[family][: DIGEST_CHARS * child])
            after[leaf].append(families[family][DIGEST_CHARS * (child + 1):])
    return before, after


def _chunked(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("chunk", F.floor(F.col("index") / SPAN))


def _storeys(nodes: DataFrame, most: int) -> Storeys:
    """Nodes and runs of every storey until each tree, the largest of ``most`` nodes, has one node left."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree, size, chunk = key
        run = build_run(rows.sort_values("index")["digest"].tolist(), min(BUILT_LEVELS, height(size)))
        return pd.DataFrame({"tree": [tree], "size": [size], "chunk": [chunk], "run": ["".join(run)]})

    built: Storeys = []
    while not built or most > 1:
        runs = _chunked(nodes.select(*NODE)).groupBy("tree", "size", "chunk").applyInPandas(
            build, "tree string, size bigint, chunk bigint, run string"
        )
        runs = stage(runs, "manifest-runs")
        built.append((nodes, runs))
        nodes = _tops(runs)
        most = -(-most // SPAN)
    return built


def _tops(runs: DataFrame) -> DataFrame:
    """The last nodes of all runs, as nodes of the next storey."""
    return runs.select(
        "tree", F.ceil(F.col("size") / SPAN).alias("size"), F.col("chunk").alias("index"),
        F.substring("run", -DIGEST_CHARS, DIGEST_CHARS).alias("digest"),
    )


def _proofs(storeys: Storeys, above: DataFrame) -> DataFrame:
    """The lowest storey's nodes with ``subroot`` and the siblings ``before`` and ``after`` them, level by level.

    ``above`` has the same three columns for the root of every tree.
    """
    for nodes, runs in reversed(storeys):
        schema = T.StructType(nodes.schema.fields + T.StructType.fromDDL(PROOF).fields)

        def prove(key: tuple, rows: pd.DataFrame, run: pd.DataFrame) -> pd.DataFrame:
            rows, top = rows.sort_values("index"), run.iloc[0]
            sides = siblings(top["run"], len(rows), min(BUILT_LEVELS, height(key[1])))
            for name, own in zip(("before", "after"), sides):
                rows[name] = [[*x, *top[name]] for x in own]
            return rows.drop(columns="chunk").assign(subroot=top["subroot"])

        keys = ["tree", "size", "chunk"]
        known = runs.join(above.withColumnRenamed("index", "chunk"), ["tree", "chunk"])
        above = _chunked(nodes).groupBy(*keys).cogroup(known.groupBy(*keys)).applyInPandas(prove, schema)
        if nodes is not storeys[0][0]:
            above = stage(above.select("tree", "index", "subroot", "before", "after"), "manifest-proofs")
    return above


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(
        F.arrays_zip(before.alias("before"), after.alias("after")), leaf,
        lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256),
    )


def row_digest(*columns: Column) -> Column:
    """SHA-256 over all values, each led by its length in bytes so that no two rows read alike; ``-`` is null."""

    def framed(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def manifest(leaves: DataFrame, group: str, order: str) -> tuple[DataFrame, str | None]:
    """The proof of every row of ``leaves``, and the root of all.

    ``leaves`` has ``digest``, the digest of a row, the columns ``group`` (a string) and ``order``, and any
    others.  Leaves ascend by ``order``, null last, and by digest where that is equal; groups ascend
    bytewise, null first.  Adds ``subroot``, the root of the group's tree, and ``before`` and ``after``,
    the siblings on each level up to the root of all; :func:`fold` leads back to it.  Equal rows are
    leaves of their own.  An empty table has no rows and no root.
    """
    # a null group gets a key of its own that comes first
    keyed = stage(leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))), "manifest-leaves")
    sizes = stage(keyed.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "manifest-sizes")
    trees, most = sizes.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    numbered = with_ordinal(keyed, [order, "digest"], group=["tree"], name="index", base=0, max_groups=trees)
    grown = _storeys(join_small(numbered, sizes, "tree", known_rows=trees), most)
    roots = _tops(grown[-1][1]).select(F.col("tree").alias("group"), "digest")
    crown = with_ordinal(roots, ["group"], name="index", base=0).withColumns({"tree": F.lit(""), "size": F.lit(trees).cast("long")})
    upper = _storeys(crown, trees)
    root = _tops(upper[-1][1]).first()
    none = F.array().cast("array<string>")
    start = _tops(upper[-1][1]).select("tree", "index", F.lit("").alias("subroot"), none.alias("before"), none.alias("after"))
    tops = _proofs(upper, start).select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("index"), F.col("digest").alias("subroot"), "before", "after"
    )
    proofs = _proofs(grown, stage(tops, "manifest-proofs"))
    return proofs.select(*[F.col(f"`{c}`") for c in leaves.columns], "subroot", "before", "after"), root and root["digest"]


def verified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove every document against the manifest by language, one in three after its text lost its capitals.

    The change stands for damage; only documents that it leaves as they were still lead to the root.
    """
    docs = read_table(spark, source_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    lowered = F.translate(text, CAPITALS, CAPITALS.lower())
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", row_digest(*fields, text).alias("digest"),
                         F.when(changed, row_digest(*fields, lowered)).alias("changed"))
    proofs, root = manifest(leaves, "lang", "doc_id")
    folded = fold(F.coalesce("changed", "digest"), F.col("before"), F.col("after"))
    siblings_read = F.concat_ws("", F.flatten(F.zip_with("before", "after", lambda a, b: F.array(a, b))))
    return proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root).alias("root"),
        F.sha2(siblings_read, 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
