"""Judge documents by rules, and by an isolation forest on what the rules measure.

Hard rules drop texts that are too short or repeat themselves.  For the others an isolation
forest is grown on good documents: texts whose measurements random splits set apart after few
steps are anomalous.  How few is calibrated on labelled documents.  All labelled documents take part:
tasks count them by leaf and by score, and only these counts are gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import stage
from sensorscope.llm.texts import documents, hash_words, map_texts
from sensorscope.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
WINDOW_WORDS = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclaims")

#: Nodes that hold less than one of so many good rows are not split.
ROWS_IN_TREE = 256
TREES, DEPTH = 128, 10
#: Decimals of a score, so that counts by score stay few.
DECIMALS = 5
#: Share of good labelled documents that the threshold may reject at most.
GOOD_LOSS = 0.01


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside five-word windows that occur twice or more in the text."""
    n = len(hashes) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW_WORDS):
        windows = (windows ^ hashes[k: k + n]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    starts = np.flatnonzero(repeated)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts), WINDOW_WORDS).sum()) + WINDOW_WORDS


def measure(text: str) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` of one text."""
    data = text.encode("utf-8", "surrogatepass")
    words = hash_words(data)
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    spaces = int(by_byte[list(SPACES)].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words), len(text) - spaces, int(by_byte[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
        _repeated_words(words), int(by_byte[65:91].sum()), int(by_byte[list(b"!?")].sum()),
    )


def measured(docs: DataFrame) -> DataFrame:
    """Replace the text by its counts; null and empty texts count nothing."""
    return map_texts(
        docs, lambda texts: list(zip(*[measure(t or "") for t in texts])), ", ".join(f"{c} bigint" for c in COUNTS)
    )


def features(counts: np.ndarray) -> np.ndarray:
    """Roots of rates that do not depend on a text's length; the root spreads out small rates."""
    words, chars, symbols, _, repeats, capitals, exclaims = counts.astype(float).T
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    return np.sqrt(np.column_stack([chars / words, symbols / words, repeats / words, capitals / chars, exclaims / words]))


@dataclass
class IsolationForest:
    """Trees as flat arrays: the feature and value that split every node, and the path length where a path ends.

    Splits are drawn over the whole measured range, not over the range of the rows at hand.  Good
    rows lie close together and need many splits; a region without any is cut off after a few.
    """

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray

    @classmethod
    def draw(cls, low: np.ndarray, high: np.ndarray, seed: int = 0) -> IsolationForest:
        """Trees split down to ``DEPTH``; which of their nodes are needed, :meth:`cut` finds out."""
        random, nodes = np.random.default_rng(seed), 2 ** (DEPTH + 1)
        forest = cls(np.zeros((TREES, nodes), int), np.full((TREES, nodes), np.inf), np.full((TREES, nodes), -1.0))
        low, high = (np.broadcast_to(v, (TREES, 1, len(v))) for v in (low, high))
        for depth in range(DEPTH):
            level = slice(2**depth, 2 ** (depth + 1))
            axis = random.integers(low.shape[2], size=low.shape[:2])
            split = np.arange(low.shape[2]) == axis[..., None]
            at = random.uniform((low * split).sum(2), (high * split).sum(2))
            forest.feature[:, level], forest.value[:, level] = axis, at
            low = np.stack([low, np.where(split, at[..., None], low)], 2).reshape(TREES, -1, low.shape[2])
            high = np.stack([np.where(split, at[..., None], high), high], 2).reshape(TREES, -1, high.shape[2])
        return forest

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Per tree the node in which each row's path ends."""
        for feature, value, path in zip(self.feature, self.value, self.path):
            node = np.ones(len(rows), int)
            for _ in range(DEPTH):
                right = rows[np.arange(len(rows)), feature[node]] > value[node]
                node = np.where(path[node] < 0, 2 * node + right, node)
            yield node

    def cut(self, counts: np.ndarray) -> None:
        """End paths where hardly any good rows are left; ``counts`` has their number per tree and node of the last level."""
        rows = np.zeros(self.path.shape)
        rows[:, 2**DEPTH:] = counts[:, 2**DEPTH:] * min(1.0, ROWS_IN_TREE / max(1, counts[0].sum()))
        for node in range(2**DEPTH - 1, 0, -1):
            rows[:, node] = rows[:, 2 * node] + rows[:, 2 * node + 1]
        depth = np.log2(np.maximum(1, np.arange(rows.shape[1]))).astype(int)
        self.path = np.where((rows <= 1) | (depth == DEPTH), depth + _expected_path(rows), -1.0)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """2 to the power of minus the mean path length, relative to what a random tree needs: 0 to 1."""
        total = np.zeros(len(rows))
        for path, node in zip(self.path, self.leaves(rows)):
            total += path[node]
        return np.round(2.0 ** (-total / TREES / _expected_path(np.array(ROWS_IN_TREE))), DECIMALS)


def _expected_path(n: np.ndarray) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random binary tree of n rows; n may be a mean itself."""
    m = np.maximum(n, 2.0) - 1
    return np.where(n < 2, np.maximum(n - 1, 0), 2 * (np.log(m) + np.euler_gamma + 1 / (2 * m) - 1 / (12 * m**2)) - 2 * m / (m + 1))


def calibrated_threshold(anomaly: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score that best separates good from bad rows, while hardly any good row lies above it.

    ``good`` and ``bad`` are the numbers of rows with each score; scores ascend.
    """
    if not bad.sum():
        return 1.0
    good_above, bad_above = (1 - np.cumsum(n) / n.sum() for n in (good, bad))
    allowed = good_above <= GOOD_LOSS
    return float(anomaly[allowed][np.argmax((bad_above - good_above)[allowed])])


def _grown_forest(known: DataFrame) -> tuple[IsolationForest, float] | None:
    """The forest of all good rows and its threshold; ``known`` has the counts and the label of every labelled row."""

    def ranges(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = features(part[list(COUNTS)].to_numpy())
            if len(rows):
                yield pd.DataFrame({"axis": range(rows.shape[1]), "low": rows.min(0), "high": rows.max(0)})

    if known.where("quality = 1").isEmpty():
        return None
    measured_range = known.mapInPandas(ranges, "axis int, low double, high double").groupBy("axis").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    ).toPandas().sort_values("axis")
    forest = IsolationForest.draw(measured_range["low"].to_numpy(), measured_range["high"].to_numpy())

    def leaf_counts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(forest.path.shape, np.int64)
        for part in parts:
            for tree, leaves in enumerate(forest.leaves(features(part[list(COUNTS)].to_numpy()))):
                counts[tree] += np.bincount(leaves, minlength=counts.shape[1])
        tree, node = counts.nonzero()
        yield pd.DataFrame({"tree": tree, "node": node, "n": counts[tree, node]})

    found = known.where("quality = 1").mapInPandas(leaf_counts, "tree int, node int, n bigint").groupBy("tree", "node").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(forest.path.shape)
    counts[found["tree"], found["node"]] = found["n"]
    forest.cut(counts)
    is_good = (F.col("quality") == 1).cast("long")
    scores = known.select(_anomaly(forest).alias("anomaly"), is_good.alias("good")).groupBy("anomaly").agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")
    ).toPandas().sort_values("anomaly")
    return forest, calibrated_threshold(*scores.to_numpy(float).T)


def _anomaly(forest: IsolationForest | None) -> Column:
    @F.pandas_udf("double")
    def anomaly(*columns: pd.Series) -> pd.Series:
        values = np.column_stack([c.to_numpy() for c in columns])
        return pd.Series(forest.anomaly(features(values)) if forest else np.zeros(len(values)))

    return anomaly(*COUNTS)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``anomaly`` (0 to 1) and ``kept`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  All labelled rows that pass the rules grow and
    calibrate the forest.  Without good labelled rows the rules decide alone.
    Rows are judged one by one, so repeated rows get equal results and an empty table stays empty.
    """
    counts = stage(measured(docs), "counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    known = counts.where(~failed).join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    forest, threshold = _grown_forest(stage(known.select(*COUNTS, "quality"), "labelled")) or (None, 1.0)
    judged = counts.withColumn("anomaly", _anomaly(forest))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold))


def quality_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and the verdict on every document."""
    judged = judge_quality(
        documents(read_table(spark, source_dir, "documents")), read_table(spark, source_dir, "labels")
    )
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "anomaly")
