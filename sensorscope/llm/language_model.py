"""Score texts with a context-tree weighting model of bytes.

Bytes are predicted bit by bit.  Every context, the last 0 to 5 bytes, keeps counts of the bits that
followed it, from which the Krichevsky-Trofimov rule estimates the next one.  Weights computed from
the leaves of the context tree to its root say how far each depth is to be trusted, and the
prediction mixes all depths by them.

Every context of the training corpus is in the tree.  Subtrees below contexts of ``SPLIT`` bytes are
worked out in tasks of their own; only the nodes above them, whose number the alphabet bounds, meet in
one place.  Bytes that are common with their contexts are scored by a table that goes to every task, all
others by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import stage
from sensorscope.llm.texts import documents, hash_words, map_texts, shared
from sensorscope.sources.tables import read_table

DEPTH = 5
SPLIT = 3
GRAM_SHARE = 2e-7
WORD_SHARE = 2e-7
TRAINING_OF, HELD_OUT = 7, 2
GRAM, WORD = 0, 1
END_WORD = 0
END = b"\n"
BYTES_AT_ONCE = 8_000_000
GRAMS_AT_ONCE = 500_000
SLOT_BITS = 22


def _normal(text: str) -> bytes:
    """Words in lower case (A-Z) with single spaces, ended by a newline."""
    return b" ".join(text.encode("utf-8", "surrogatepass").lower().split()) + END


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text, the byte with the ``DEPTH`` bytes before it as one number; and where texts start.

    A text begins after a run of newlines, as nothing of the text before it may count.
    """
    data = np.frombuffer(END * DEPTH + (END * DEPTH).join(texts), np.uint8).astype(np.int64)
    grams = np.zeros(len(data) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        grams = grams << 8 | data[k: len(data) - DEPTH + k]
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + DEPTH) - lengths - DEPTH
    own = np.ones(len(grams) + DEPTH, bool)
    own[(starts + lengths)[:, None] + np.arange(DEPTH)] = False
    return grams[own[: len(grams)]], np.cumsum(lengths) - lengths


def _counted(docs: DataFrame, kinds: tuple[int, ...]) -> DataFrame:
    """``kind``, ``key`` and ``n``: bytes with their contexts, and words, counted in some texts at a time."""

    def counted(texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        for kind in kinds:
            if kind == GRAM:
                keys = _grams(texts)[0]
            else:
                keys = np.concatenate([hash_words(b"".join(texts)).view(np.int64), np.full(len(texts), END_WORD, np.int64)])
            key, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key), pa.array(n)], names=["kind", "key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for text in batch.column("text"):
                waiting.append(_normal(text.as_py() or ""))
                size += len(waiting[-1])
                if size > BYTES_AT_ONCE:
                    yield from counted(waiting)
                    waiting, size = [], 0
        if waiting:
            yield from counted(waiting)

    return docs.select("text").mapInArrow(run, "kind int, key bigint, n bigint")


def count(training: DataFrame, docs: DataFrame) -> DataFrame:
    """``kind``, ``key``, ``n`` and ``asked``: how often each byte with its context, and each word, occurs in training.

    ``asked`` is how often the texts to be scored have a byte with its context; those that training lacks have an ``n`` of 0.
    """
    learnt = _counted(training, (GRAM, WORD)).withColumn("asked", F.lit(0).cast("long"))
    asked = _counted(docs, (GRAM,)).select("kind", "key", F.lit(0).cast("long").alias("n"), F.col("n").alias("asked"))
    return learnt.union(asked).groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("asked").alias("asked"))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov rule gives to so many zeros and ones in a row."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    small = np.minimum(x, 10.0)
    shifted = np.where(x < 10, small + 10, x)
    series = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    return series - np.where(x < 10, sum(np.log(small + k) for k in range(10)), 0.0)


class Level(NamedTuple):
    """Nodes of one depth.  A path is the bits of the byte known so far after a one, then the context from its last byte back."""

    path: np.ndarray
    counts: np.ndarray
    weighted: np.ndarray
    trust: np.ndarray
    children: np.ndarray


def _level(path: np.ndarray, counts: np.ndarray, deeper: np.ndarray | None = None) -> Level:
    """One node for each of the ascending paths, with the zeros and ones and the weights of all rows that share it."""
    first = np.flatnonzero(np.diff(path, prepend=-1))
    children = np.diff(first, append=len(path))
    counts = np.add.reduceat(counts, first)
    own = np.where(counts.any(axis=1), _log_kt(*counts.T), 0.0)
    if deeper is None:
        return Level(path[first], counts, own, np.ones(len(own)), children)
    weighted = np.logaddexp(own, np.add.reduceat(deeper, first)) - np.log(2)
    return Level(path[first], counts, weighted, np.exp(own - np.log(2) - weighted), children)


def _levels_above(level: Level, depths: int) -> list[Level]:
    """The level and so many above it, the highest first."""
    levels = [level]
    for _ in range(depths):
        levels.insert(0, _level(levels[0].path >> 8, levels[0].counts, levels[0].weighted))
    return levels


def _mix(levels: list[Level], state: np.ndarray) -> np.ndarray:
    """Carry predictions down the levels: what is settled, the weight left, and the chance of a one.

    ``state`` has them for the nodes of the first level as their parents leave them; the result has them for
    the last level's nodes.  A node never seen in training keeps the chance of the longest context that was.
    """
    for k, level in enumerate(levels):
        sure, left, one = np.repeat(state, levels[k - 1].children, axis=1) if k else state
        times = level.counts.sum(axis=1)
        estimate = (level.counts[:, 1] + 0.5) / (times + 1)
        one = np.where(times > 0, sure + left * estimate, one)
        state = np.stack([sure + left * level.trust * estimate, left * (1 - level.trust), one])
    return state


def _subtrees(gram: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[Level]]]:
    """For each bit of a byte: the order of grams by path, the bit in that order, and the levels from ``SPLIT`` down."""
    turned = (gram.byteswap().view(np.uint64) >> np.uint64(16)).view(np.int64) & (1 << 8 * DEPTH) - 1
    byte = gram & 255
    for k in range(8):
        path = (1 << k | byte >> 8 - k) << 8 * DEPTH | turned
        order = np.argsort(path)
        bit = (byte >> 7 - k & 1)[order]
        counts = np.stack([n[order] * (1.0 - bit), n[order] * bit], axis=1)
        yield order, bit, _levels_above(_level(path[order], counts), DEPTH - SPLIT)


def _map_subtrees(grams: DataFrame, compute: Callable[..., Iterator[list]], fields: str) -> DataFrame:
    """Run ``compute`` on arrays of ``key``, ``n`` and ``asked`` that hold all grams of each context of ``SPLIT`` bytes."""
    mask = (1 << 8 * SPLIT + 8) - 256
    names = [f.split()[0] for f in fields.split(", ")]

    def results(columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        for arrays in compute(*columns):
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, new = [], 0
        for batch in batches:
            waiting.append(np.stack([batch.column(c).to_numpy() for c in ("key", "n", "asked")]))
            new += batch.num_rows
            if new > GRAMS_AT_ONCE:
                held, new = np.concatenate(waiting, axis=1), 0
                whole = np.searchsorted(held[0] & mask, held[0, -1] & mask)  # the last context may go on
                if whole:
                    yield from results(held[:, :whole])
                waiting = [held[:, whole:]]
        if waiting and (held := np.concatenate(waiting, axis=1)).size:
            yield from results(held)

    context = F.col("key").bitwiseAND(F.lit(mask))
    return grams.select("key", "n", "asked").repartition(context).sortWithinPartitions(context).mapInArrow(run, fields)


def score_grams(counts: DataFrame) -> DataFrame:
    """``key``, ``asked`` and ``score``: the log10 probability of each byte asked for after its context."""
    grams = counts.where(F.col("kind") == GRAM)

    def roots(gram: np.ndarray, n: np.ndarray, asked: np.ndarray) -> Iterator[list]:
        for _, _, levels in _subtrees(gram, n):
            yield [levels[0].path, *levels[0].counts.T.copy(), levels[0].weighted]

    top = _map_subtrees(grams, roots, "path bigint, zeros double, ones double, weighted double")
    top = top.groupBy(F.shiftright("path", 8).alias("path")).agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")])
    top = top.toPandas().sort_values("path")
    lowest = _level(top["path"].to_numpy(np.int64), top[["zeros", "ones"]].to_numpy(float), top["weighted"].to_numpy(float))
    levels = _levels_above(lowest, SPLIT - 1)
    start = np.repeat([[0.0], [1.0], [0.5]], len(levels[0].path), axis=1)
    above = counts.sparkSession.sparkContext.broadcast((lowest.path, _mix(levels, start)))

    def scores(gram: np.ndarray, n: np.ndarray, asked: np.ndarray) -> Iterator[list]:
        paths, states = above.value
        total = np.zeros(len(gram))
        for order, bit, levels in _subtrees(gram, n):
            one = _mix(levels, states[:, np.searchsorted(paths, levels[0].path >> 8)])[2]
            one = np.repeat(one, levels[-1].children)
            total[order] += np.log10(np.where(bit, one, 1 - one))
        yield [gram[asked > 0], asked[asked > 0], total[asked > 0]]

    return _map_subtrees(grams, scores, "key bigint, asked bigint, score double")


class CommonScores:
    """Scores of the common grams; most are found with one look at their slot."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.scores = grams[order], scores[order]
        self.slots = np.full(1 << SLOT_BITS, -1, np.int64)
        self.slot_scores = np.zeros(1 << SLOT_BITS)
        slots, first = np.unique(self._slot(grams), return_index=True)
        self.slots[slots], self.slot_scores[slots] = grams[first], scores[first]

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each gram, 0 for those that are not common, and where these are."""
        at = self._slot(grams)
        found = self.slot_scores[at]
        other = np.flatnonzero(self.slots[at] != grams)
        found[other] = 0
        if len(other) and len(self.grams):
            place = np.minimum(np.searchsorted(self.grams, grams[other]), len(self.grams) - 1)
            hit = self.grams[place] == grams[other]
            found[other[hit]] = self.scores[place[hit]]
            other = other[~hit]
        return found, other


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Replace the text by its log10 probability under a byte model and under a plain word model.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those the training texts have), ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score`` (the context tree).  Null and empty texts are
    an end alone.  Repeated rows are scored each by itself; without training texts every bit is a
    coin toss; an empty table stays empty.
    """
    counts = stage(count(training, docs), "counts")
    words = counts.where(F.col("kind") == WORD).select(F.col("key").alias("word"), F.col("n").alias("c"))
    tokens, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    is_common = F.col("c") >= WORD_SHARE * tokens  # so there are at most 1 / WORD_SHARE of them
    common = words.where(is_common).toPandas().sort_values("word")
    ends = common.loc[common["word"] == END_WORD, "c"].sum()  # every text has one, so it is common
    grams = stage(score_grams(counts), "gram_scores")
    asked = grams.agg(F.sum("asked")).first()[0] or 0
    is_common_gram = F.col("asked") >= GRAM_SHARE * asked
    common_grams = grams.where(is_common_gram).orderBy(F.desc("asked")).select("key", "score").toPandas()
    model = shared(docs.sparkSession, (
        CommonScores(common_grams["key"].to_numpy(np.int64), common_grams["score"].to_numpy(float)),
        common["word"].to_numpy(), np.log10(common["c"].to_numpy() + 1.0), int(ends),
    ))

    def lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))

    def compute(texts: list) -> list:
        scores, known, logs, end_count = model()
        normal = [_normal(t or "") for t in texts]
        grams, starts = _grams(normal)
        found, rare = scores.find(grams)
        sizes = np.array([t.count(b" ") + (len(t) > 1) for t in normal])
        owner = np.repeat(np.arange(len(texts)), sizes)
        word = hash_words(b"".join(normal)).view(np.int64)
        at = np.minimum(np.searchsorted(known, word), max(0, len(known) - 1))
        hit = known[at] == word if len(known) else np.zeros(len(word), bool)
        common = np.bincount(owner[hit], minlength=len(texts))
        return [
            np.add.reduceat(found, starts), sizes + 1, common + (end_count > 0),
            np.bincount(owner[hit], logs[at[hit]], len(texts)) + np.log10(end_count + 1),
            lists(word[~hit], sizes - common),
            lists(grams[rare], np.bincount(np.searchsorted(starts, rare, "right") - 1, minlength=len(texts))),
        ]

    fields = "common_score double, n_tokens bigint, common_known bigint, common_logs double, rare_words array<bigint>, rare_grams array<bigint>"
    scored = map_texts(docs.withColumn("_row", F.monotonically_increasing_id()), compute, fields)
    scored = stage(scored, "scored")
    kinds = ((WORD, "rare_words"), (GRAM, "rare_grams"))
    rare_words, rare_grams = (scored.select("_row", F.lit(kind).alias("kind"), F.explode(c).alias("key")) for kind, c in kinds)
    logs = words.where(~is_common).select(F.lit(WORD).alias("kind"), F.col("word").alias("key"), F.log10(F.col("c") + 1).alias("log"))
    logs = logs.union(grams.where(~is_common_gram).select(F.lit(GRAM), "key", "score"))
    is_word = F.col("kind") == WORD
    rare = rare_words.union(rare_grams).join(logs, ["kind", "key"]).groupBy("_row").agg(
        F.count_if(is_word).alias("rare_known"), F.sum(F.when(is_word, F.col("log"))).alias("rare_logs"),
        F.sum(F.when(~is_word, F.col("log"))).alias("rare_score"),
    )
    out = scored.drop("rare_words", "rare_grams").join(rare, "_row", "left")
    base = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))
    return out.select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "text"], "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % TRAINING_OF == HELD_OUT


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both scores of every document, learnt from the six sevenths that are not held out."""
    docs = documents(read_table(spark, source_dir, "documents"))
    scored = score_texts(docs, docs.where(~is_held_out()))
    return scored.withColumn("held_out", is_held_out())
