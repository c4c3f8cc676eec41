"""Byte-level BPE for texts of any length, exact to the token.

A long text is cut into overlapping chunks, which separate tasks pre-tokenise.  A chunk may begin
inside a pre-token, but pre-tokens depend only on what follows their start, so once two
neighbours share a boundary they agree from there on.  The text is cut at these shared
boundaries, and the pieces are encoded in parallel.  Texts of one chunk are one piece.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorscope.context import stage
from sensorscope.llm.texts import documents, map_texts, once_in_worker
from sensorscope.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS, OVERLAP_CHARS = 65_536, 2_048
#: Characters after its end that can still change a pre-token ("'re" or the end of white space).
LOOKAHEAD = 3


@once_in_worker
def _encoding(ranks_path: str, pattern: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _encode(df: DataFrame, ranks_path: str, pattern: str) -> DataFrame:
    def compute(texts: list) -> list:
        encode = _encoding(ranks_path, pattern).encode_ordinary
        return [[array("I", encode(t or "")).tobytes() for t in texts]]

    return map_texts(df, compute, "token_ids binary")


def _boundaries(chunks: DataFrame, pattern: str, step: int) -> DataFrame:
    """Pre-token ends where a text may be cut: ``head`` and ``tail`` hold those that neighbours also see.

    A cut after white space would change how the rest of that white space splits, so none is made.
    """

    def compute(texts: list) -> list:
        find, heads, tails = regex.compile(pattern).finditer, [], []
        for text in texts:
            ends = [m.end() for m in find(text) if m.end() <= len(text) - LOOKAHEAD and not text[m.end() - 1].isspace()]
            heads.append([e for e in ends if e < len(text) - step])
            tails.append([e - step for e in ends if e > step])
        return [heads, tails]

    return map_texts(chunks, compute, "head array<int>, tail array<int>", text_col="chunk")


def _chunks(docs: DataFrame, step: int, overlap: int) -> DataFrame:
    """``_row``, ``k`` and ``chunk``: every text in chunks that begin ``step`` characters apart, cut in one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("_row"), batch.column("text")):
                text = text.as_py()
                for k in range(len(text) // step + 1):
                    chunk = text[k * step: (k + 1) * step + overlap]
                    yield pa.RecordBatch.from_arrays([pa.array([row.as_py()]), pa.array([k], pa.int32()), pa.array([chunk])], names=["_row", "k", "chunk"])

    return docs.select("_row", "text").mapInArrow(run, "_row bigint, k int, chunk string")


def _encode_long(docs: DataFrame, ranks_path: str, pattern: str, step: int, overlap: int) -> DataFrame:
    docs = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "long_texts")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = stage(_chunks(docs, step, overlap).repartition(n, "_row", "k"), "chunks")
    in_text = Window.partitionBy("_row").orderBy("k")
    shared = F.array_min(F.array_intersect("tail", F.lead("head").over(in_text)))
    cuts = _boundaries(chunks, pattern, step).select("_row", "k", shared.alias("cut"))
    # without a shared boundary the neighbour cannot be trusted, so the piece runs to the text's end
    trusted = F.count(F.when(F.col("cut").isNull(), 1)).over(in_text) == 0
    cuts = cuts.withColumn("cut", F.when(trusted, F.col("cut")))
    before = in_text.rowsBetween(Window.unboundedPreceding, -1)
    cuts = cuts.select("_row", "k", F.count("cut").over(before).alias("piece"), F.coalesce(F.lag("cut").over(in_text), F.lit(0)).alias("start"),
                       (F.coalesce("cut", F.lit(0)) + step).alias("end"))
    # a piece lies within its chunk, so that no text has to be put together again but behind the last trusted cut
    parts = chunks.join(cuts, ["_row", "k"]).select(
        "_row", "piece", F.struct("k", F.col("chunk").substr(F.col("start") + 1, F.col("end") - F.col("start")).alias("text")).alias("part")
    )
    pieces = parts.groupBy("_row", "piece").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    pieces = pieces.select("_row", "piece", F.array_join("parts.text", "").alias("text"))
    encoded = _encode(pieces, ranks_path, pattern).groupBy("_row").agg(
        F.array_sort(F.collect_list(F.struct("piece", F.hex("token_ids").alias("ids")))).alias("parts")
    )
    whole = encoded.select("_row", F.unhex(F.array_join("parts.ids", "")).alias("token_ids"))
    return docs.drop("text").join(whole, "_row").drop("_row")


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Replace the text by ``token_ids``, unsigned little-endian 32-bit integers in one binary.

    Null and empty texts have no ids.  Every row is encoded by itself, repeated rows too, and an
    empty table stays empty.  ``ranks_path`` must be readable on every machine.
    """
    is_long = F.length("text") > chunk_chars
    short = _encode(docs.where(~F.coalesce(is_long, F.lit(False))), ranks_path, pattern)
    return short.unionByName(_encode_long(docs.where(is_long), ranks_path, pattern, chunk_chars, overlap_chars))


def decode_texts(encoded: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, one after the other."""

    def compute(ids: list) -> list:
        decode = _encoding(ranks_path, pattern).decode_bytes
        return [[decode(array("I", x or b"").tolist()) for x in ids]]

    return map_texts(encoded, compute, "decoded binary", text_col="token_ids", keep_text=True)


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    coded = decode_texts(encode_texts(documents(read_table(spark, source_dir, "documents")), ranks), ranks)
    return coded.select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
