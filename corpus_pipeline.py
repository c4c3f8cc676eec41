"""Turn raw documents into packed training sequences, one stage after the other.

Every stage takes what the one before it kept and writes its own result as Parquet:
toxic documents go, then lines that many documents repeat, then near duplicates; personal
data is masked, and what remains is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import stage
from sensorscope.llm import line_dedup, near_duplicates, packing, personal_data, texts, toxicity
from sensorscope.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """Id, text and all other columns in one, so that none of these meets a column that an operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_is_row"), *others).alias("_others"))


def _together(changed: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` in their order; a new text also changes ``n_chars``."""
    new = {"doc_id": F.col("doc_id"), "text": F.col(text)}
    if text != "text":
        new["n_chars"] = F.length(text).cast("long")
    return changed.select(*[new.get(c, F.col(f"_others.`{c}`")).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the tagger, learnt from the labelled ones, does not take for toxic.

    Null and empty texts stay, repeated rows are judged alike, and an empty table stays empty.
    """
    scored = toxicity.score_toxicity(_apart(docs), read_table(spark, sf_dir, "labels"), keep_text=True)
    return _together(scored.where(F.col("score") < toxicity.PREDICTED_FROM), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat; some may be left without words.

    A null text becomes an empty one; rows with one id lose the same lines; an empty table stays empty.
    """
    return _together(line_dedup.drop_repeated_lines(_apart(docs)), docs, "kept_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Texts without words are nobody's duplicates and stay.  Rows that share an id stay or go together; an empty
    table stays empty.
    """
    kept = near_duplicates.near_duplicates(texts.documents(docs)).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; null texts stay null, an empty table empty."""
    return _together(personal_data.personal_data(_apart(docs), masked=True), docs, "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in windows of 4096.

    A null or empty text is the end-of-document token alone; repeated rows get places of their own.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_TOKENIZER)
    return packing.pack_pieces(packing.tokenize_pieces(texts.documents(docs), path))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of ``sf_dir``; each stage's result is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name)
    return docs
