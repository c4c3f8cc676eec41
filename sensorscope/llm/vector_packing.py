"""Pack documents whole into as few sequences as possible, under several capacities at once.

A sequence holds so many tokens, so many documents and so much attention cost (the sum of squared
lengths).  What a document takes of each follows from its length, so best fit decreasing runs on the
histogram of lengths: the longest first, each into the open sequence that it fills best, by the
weighted norm of what would be left or by the weighted dot product of its demand with what is free.
Sequences that hold the same lengths are handled as one group, and documents of one length go into
a group all at once, so the plan's size depends on the number of lengths, never on the corpus.
Every document then finds its place from its rank among the documents of its length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import stage
from sensorscope.llm.packing import WORD_TOKENIZER, tokenize_pieces
from sensorscope.llm.texts import documents
from sensorscope.operators.ordinal import with_ordinal
from sensorscope.sources.tables import read_table

CAPACITY = 2048
END_OF_DOCUMENT = 0
MEASURES = ("norm", "dot")


def longest_piece(capacity: int = CAPACITY, max_cost: int | None = None) -> int:
    """Tokens of the longest piece that a sequence can take; longer documents have to be cut."""
    return min(capacity, isqrt(max_cost)) if max_cost else capacity


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY, max_documents: int | None = None,
                   max_cost: int | None = None, measure: str = "norm") -> tuple[dict[int, np.ndarray], int]:
    """Best fit decreasing for a histogram {length: count}, and the number of sequences it takes.

    Per length there are rows of (first rank, documents a sequence, first sequence, offset there): the
    documents from that rank on fill sequence after sequence, so many in each.  A resource weighs as
    much as an average document takes of it.
    """
    full = np.array([capacity, max_documents or capacity, max_cost or capacity**2], float)
    lengths = np.array(sorted((x for x, n in histogram.items() if n > 0), reverse=True), float)
    if len(lengths) and lengths[0] > longest_piece(capacity, max_cost):
        raise ValueError(f"a piece of {lengths[0]:.0f} tokens fits no sequence")
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1)
    counts = np.array([histogram[int(x)] for x in lengths], float)
    weights = (demands * counts[:, None]).sum(axis=0) / max(1, counts.sum()) / full
    # per group of equal sequences: what is free in each, and (first sequence, sequences)
    free, spans = np.zeros((0, 3)), np.zeros((0, 2), np.int64)
    places, sequences = defaultdict(list), 0
    for demand, left in zip(demands, counts.astype(int).tolist()):
        length, rank = int(demand[0]), 0
        while left:
            fits = np.flatnonzero((free >= demand).all(axis=1))
            if not len(fits):
                each = int((full // demand).min())
                free, spans = np.vstack([free, full]), np.vstack([spans, [sequences, -(-left // each)]])
                sequences += -(-left // each)
                continue
            room = free[fits]
            score = weights * (((room - demand) / full) ** 2 if measure == "norm" else room * demand / full**2)
            group = fits[np.argmin(score.sum(axis=1))]
            first, many = spans[group].tolist()
            each = min(int((free[group] // demand).min()), left)
            used = min(many, left // each)
            places[length].append((rank, each, first, capacity - int(free[group, 0])))
            if used < many:
                free, spans = np.vstack([free, free[group]]), np.vstack([spans, [first + used, many - used]])
            free[group] -= each * demand
            spans[group, 1] = used
            rank, left = rank + each * used, left - each * used
        # no later document is shorter than one token
        open_groups = free.min(axis=1) >= 1
        free, spans = free[open_groups], spans[open_groups]
    return {length: np.array(rows, np.int64) for length, rows in places.items()}, sequences


def pack_whole(pieces: DataFrame, capacity: int = CAPACITY, max_documents: int | None = None,
               max_cost: int | None = None, key=("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, keeping to every capacity.

    ``length`` must be from 1 to :func:`longest_piece`; a longer piece raises an error.  Both measures
    are planned and the plan with fewer sequences is taken.  Documents in a sequence follow each other
    without gaps.  Equal rows get places of their own, and an empty table stays empty.
    """
    own = [F.col(f"`{c}`") for c in pieces.columns]
    pieces = with_ordinal(stage(pieces, "pieces"), list(key), group=["length"], name="_rank", base=0, max_groups=capacity)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plans = [plan_sequences(histogram, capacity, max_documents, max_cost, m) for m in MEASURES]
    places = min(plans, key=lambda plan: plan[1])[0]

    @F.pandas_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        out = np.zeros((len(lengths), 2), np.int64)
        for x in np.unique(lengths):
            at = np.flatnonzero(lengths == x)
            rows = places[int(x)]
            first, each, sequence, offset = rows[np.searchsorted(rows[:, 0], ranks[at], side="right") - 1].T
            out[at, 0] = sequence + (ranks[at] - first) // each
            out[at, 1] = offset + (ranks[at] - first) % each * x
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return pieces.withColumn("_place", place("length", "_rank")).select(*own, "_place.*")


def whole_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document lies in sequences of 2048 tokens; only longer documents are cut."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    docs = documents(read_table(spark, source_dir, "documents"))
    pieces = tokenize_pieces(docs, path, capacity=CAPACITY, end_id=END_OF_DOCUMENT).select(
        "doc_id", (F.col("start") / CAPACITY).cast("int").alias("piece"), "start", "length",
        F.crc32("token_ids").alias("ids_crc32"),
    )
    return pack_whole(pieces)
