"""Drop lines that many documents share, keeping each where its last document holds it.

Lines are compared by a 128-bit hash of their normalised form: white space stripped at both
ends, A-Z in lower case.  Only hashes and positions are shuffled to find the shared lines; the
texts move once, to meet the positions that go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import stage
from sensorscope.llm.texts import ASCII_SPACE, documents
from sensorscope.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 20
MIN_DOCUMENTS = 3


def _lines(text: str = "text") -> Column:
    return F.split(F.col(text), "\n", -1)


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document that loses lines: ``doc_id`` and their 0-based ``positions``, ascending.

    A line goes when its key has ``min_chars`` code points or more, at least ``min_documents``
    documents hold the key, and this document's id is not the largest of them.  Repeats inside
    one document count once.
    """
    key = F.btrim(F.translate("line", UPPER, LOWER), F.lit(ASCII_SPACE))
    lines = docs.select("doc_id", F.posexplode(_lines()).alias("position", "line")).where(
        F.length("line") >= min_chars
    ).select("doc_id", "position", key.alias("key")).where(F.length("key") >= min_chars)
    held = stage(
        lines.groupBy(F.unhex(F.md5("key")).alias("key"), "doc_id").agg(F.collect_list("position").alias("positions")),
        "lines",
    )
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper")).where(
        F.col("n") >= min_documents
    )
    gone = held.join(shared, "key").where(F.col("doc_id") < F.col("keeper"))
    return gone.groupBy("doc_id").agg(F.array_sort(F.flatten(F.collect_list("positions"))).alias("positions"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` and ``n_dropped`` to every document.

    A null or empty text is one empty line, which stays.  Ids tell documents apart: rows that
    share an id count as one document when holders of a line are counted.  An empty table
    stays empty.  The kept lines keep their order and are joined by newlines.
    """
    plain = docs.withColumn("text", F.coalesce("text", F.lit("")))
    out = plain.join(
        repeated_lines(plain, min_chars, min_documents).withColumnRenamed("positions", "_gone"), "doc_id", "left"
    )
    out = out.withColumn("_lines", _lines()).withColumn("n_lines", F.size("_lines").cast("long"))
    # the runs of lines between two dropped ones, so that the work stays linear in the lines
    runs = F.expr("""flatten(transform(sequence(0, size(_gone)), i -> slice(_lines,
        if(i = 0, 1, _gone[greatest(i - 1, 0)] + 2),
        if(i = size(_gone), size(_lines), _gone[least(i, size(_gone) - 1)])
            - if(i = 0, 0, _gone[greatest(i - 1, 0)] + 1))))""")
    return out.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(runs, "\n")).alias("kept_text"),
        "n_lines",
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of the text that stays."""
    kept = drop_repeated_lines(documents(read_table(spark, source_dir, "documents")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
