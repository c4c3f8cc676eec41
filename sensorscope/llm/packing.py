"""Pack token sequences of any length into fixed windows with next to no padding.

Documents longer than a window are cut into full windows and a rest.  Which rests share a
window is settled on their histogram alone: how many rests there are of each length, at
most ``capacity`` numbers however large the corpus is.  Minimum bin slack on that
histogram takes the longest rest left, finds by a bitset subset-sum the lengths that fill
the window closest to its capacity, and repeats the same window for as long as the counts
last.  Every rest then finds its place from its rank among the rests of its length.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorscope.context import stage
from sensorscope.llm.texts import documents, map_texts, once_in_worker
from sensorscope.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 2
WORD_TOKENIZER = "word_bpe_49k.json"
#: Words whose ids one worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 1_000_000
RANK_GROUPS = 1024


def _byte_characters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(256 + n) for n, b in enumerate(others)}


class WordIds(dict):
    """The packed ids of every word met so far, encoded by the tokenizer on first sight.

    The tokenizer drops white space and never merges across it, so a text's ids are those
    of its space-separated words.
    """

    pieces = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    byte_characters = _byte_characters()

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.piece_ids: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if word < "ɐ" and max(word, default="") < "ɐ":
            found = b"".join(map(self._piece, self.pieces.findall(unicodedata.normalize("NFC", word).lower())))
        else:  # other scripts have case and composition rules that the tokenizer knows best
            found = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = found
        return found

    def _piece(self, piece: str) -> bytes:
        found = self.piece_ids.get(piece)
        if found is None:
            symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.byte_characters)
            found = self.piece_ids[piece] = _packed([t.id for t in self.tokenizer.model.tokenize(symbols)])
        return found

    def encode(self, text: str) -> bytes:
        if len(self) + len(self.piece_ids) > REMEMBERED_WORDS:
            self.clear()
            self.piece_ids.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _packed(ids) -> bytes:
    return array("I", ids).tobytes()


@once_in_worker
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                    end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Encode every text, append ``end_id`` and cut the ids into pieces of at most ``capacity``.

    Returns all columns but the text, and per piece ``start`` (ids of the document before it),
    ``length``, ``doc_tokens`` and ``token_ids`` (unsigned little-endian 32-bit integers).  A null
    or empty text yields one piece that holds the end alone.
    """
    end = _packed([end_id])

    def compute(texts: list) -> list:
        words = _word_ids(tokenizer_path)
        rows = []
        for text in texts:
            ids = words.encode(text or "") + end
            total = len(ids) // 4
            rows.append([
                {"start": s, "length": min(capacity, total - s), "doc_tokens": total,
                 "token_ids": ids[4 * s: 4 * (s + capacity)]}
                for s in range(0, total, capacity)
            ])
        return [rows]

    fields = "_pieces array<struct<start:bigint,length:bigint,doc_tokens:bigint,token_ids:binary>>"
    cut = map_texts(docs, compute, fields)
    return cut.select(*[F.col(f"`{c}`") for c in cut.columns[:-1]], F.inline("_pieces"))


def _fill(room: int, left: dict[int, int]) -> Counter:
    """The multiset of available lengths whose sum is closest to ``room`` without passing it.

    Bit s of ``reached`` says that some lengths sum to s.  Counts enter as powers of two, and
    the bitsets kept along the way lead back from the best sum to the counts that make it.
    """
    reached, steps, full = 1, [], 1 << room
    mask = (full << 1) - 1
    for length in sorted((x for x in left if x <= room), reverse=True):
        count, power = min(left[length], room // length), 1
        while count and not reached & full:
            take = min(power, count)
            steps.append((length, take, reached))
            reached |= (reached << length * take) & mask
            count, power = count - take, power * 2
        if reached & full:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def plan_windows(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Counter, int]]:
    """Windows that use up a histogram {length: count}: (lengths in the window, times)."""
    left = {length: n for length, n in histogram.items() if n > 0}
    plan = []
    while left:
        longest = max(left)
        left[longest] -= 1
        window = _fill(capacity - longest, {x: n for x, n in left.items() if n})
        window[longest] += 1
        left[longest] += 1
        times = min(left[x] // n for x, n in window.items())
        plan.append((window, times))
        for length, n in window.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def _places(plan: list[tuple[Counter, int]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, pieces a window, first sequence, offset in the window)."""
    used, rows, sequence = Counter(), defaultdict(list), 0
    for window, times in plan:
        offset = 0
        for length, n in sorted(window.items(), reverse=True):
            rows[length].append((used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return {length: np.array(x, dtype=np.int64) for length, x in rows.items()}


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, key=("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; ``length`` must be 1 to ``capacity``.

    No piece is cut, dropped or overlapped, and sequences have no gaps before their padding.
    Equal rows are pieces like any others and get places of their own.  An empty table stays
    empty.  The pieces are written once to the session's shared checkpoint folder, so ranks
    cannot change when a lost task runs again.
    """
    spread = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in key]), F.lit(RANK_GROUPS))
    pieces = stage(pieces.withColumn("_group", spread), "pieces")
    counts = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy("length", "_group").orderBy(*[F.col(f"`{k}`") for k in key])
    ranked = pieces.withColumn("_rank", F.row_number().over(within).cast("long") - 1).join(starts, ["length", "_group"])
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = _places(plan_windows(histogram, capacity))

    @F.pandas_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for x in np.unique(lengths):
            at = np.flatnonzero(lengths == x)
            rows = places[int(x)]
            first, n, sequence, offset = rows[np.searchsorted(rows[:, 0], ranks[at], side="right") - 1].T
            out[at, 0] = sequence + (ranks[at] - first) // n
            out[at, 1] = offset + (ranks[at] - first) % n * x
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    own = [F.col(f"`{c}`") for c in pieces.columns if c != "_group"]
    return ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_before"))).select(*own, "_place.*")


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in windows of 4096 tokens, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    pieces = tokenize_pieces(documents(read_table(spark, source_dir, "documents")), path)
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
