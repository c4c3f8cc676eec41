"""I-Match fingerprints: equal for equal texts, and partly equal for texts that share much of their wording.

A lexicon holds the terms of a middle band of document frequency, neither filler words nor
rarities.  A text's terms in the lexicon, sorted and distinct, are hashed once as a whole and once for
each of several random subsets of the lexicon.  The subsets hold from a quarter down to a few
thousandths of it, so that texts of any length have some subsets in which they own only a term or two;
an edit leaves many of these alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.llm.texts import documents
from sensorscope.operators.ordinal import with_ordinal
from sensorscope.sources.tables import read_table

TERM = r"[\p{L}\p{N}]+"
#: Band of the share of documents that hold a term.  The lower end bounds the lexicon: no more terms
#: than the mean number of distinct terms in a document, divided by it, can reach that share.
LEAST_SHARE, MOST_SHARE = 5e-4, 0.1
DRAWS, LEVELS = 10, 6


def _terms(text: str) -> Column:
    return F.transform(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)), lambda t: F.xxhash64(t))


def lexicon(docs: DataFrame) -> DataFrame:
    """Hashes of the terms whose share of documents lies in the band; empty for an empty table."""
    terms = docs.select(F.explode(_terms("text")).alias("term"))
    total = docs.count()
    found = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return found.where(F.col("n").between(LEAST_SHARE * total, max(1.0, MOST_SHARE * total))).select("term")


def _subset_hashes() -> list[Column]:
    """One hash for the whole lexicon and for each subset, null where the text has no term in it.

    Exclusive or does not depend on order, so it stands for hashing the sorted list of distinct terms
    without holding the list.  Draw r at level k keeps the terms with 2 k zero bits from bit 5 r on.
    """
    term, known = F.col("term"), F.col("known")
    subsets = [known]
    for draw in range(DRAWS):
        for level in range(1, LEVELS + 1):
            bits = F.shiftrightunsigned(term, 5 * draw).bitwiseAND(F.lit(4**level - 1))
            subsets.append(known & (bits == 0))
    return [F.bit_xor(F.when(s, term)) for s in subsets]


def fingerprints(texts: DataFrame, terms: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``parts``, the hashes of the text's terms in the lexicon and its subsets.

    Rows with equal keys count as one text.  Texts without a term of the lexicon, null and empty ones
    included, have only the hash of all their terms.  ``terms`` is small by construction and goes to every task.
    """
    own = texts.select(*keys, _terms("text").alias("terms"))
    own = own.withColumn("all_terms", F.xxhash64(F.sort_array("terms")))  # before the rows multiply
    own = own.select(*keys, "all_terms", F.explode_outer("terms").alias("term"))
    own = own.join(F.broadcast(terms.withColumn("known", F.lit(True))), "term", "left")
    hashed = own.groupBy(*keys, "all_terms").agg(*[h.alias(f"_{k}") for k, h in enumerate(_subset_hashes())])
    parts = [F.coalesce("_0", "all_terms"), *[F.col(f"_{k}") for k in range(1, 1 + DRAWS * LEVELS)]]
    return hashed.select(*keys, F.array(*parts).alias("parts"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets in which either text has a term: 0 to 1."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return equal / F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x, y)), lambda x: x.isNotNull()))


def _written(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.coalesce(F.lower(F.hex(p)), F.lit(""))), ".")


def fingerprint_stability(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of each text with its second half overwritten, and how alike they are.

    The new half comes from the start of the next text by descending id; after the last follows the first.
    """
    ids = with_ordinal(docs.select("doc_id", F.length("text").cast("long").alias("n_chars")), [F.desc("doc_id")], base=0)
    total = F.lit(max(1, ids.count()))
    following = ids.select(F.col("doc_id").alias("next_id"), F.pmod(F.col("position") - 1, total).alias("position"))
    preceding = ids.select(F.col("doc_id").alias("gives_to"), F.expr("cast(n_chars div 2 as int)").alias("gives"),
                           F.pmod(F.col("position") + 1, total).alias("position"))
    ids = ids.join(following, "position").join(preceding, "position").drop("position")
    # both uses of the placed texts read one and the same shuffle of them
    placed = docs.join(ids, "doc_id")
    heads = placed.select(F.col("gives_to").alias("doc_id"), F.substring("text", F.lit(1), F.col("gives")).alias("head"))
    left = F.col("n_chars").cast("int") - F.expr("cast(n_chars div 2 as int)")
    both = placed.join(heads, "doc_id").withColumn("edited", F.concat(F.substring("text", F.lit(1), left), "head"))
    versions = F.array(*[F.struct(F.lit(k).alias("version"), F.col(c).alias("text"),
                                  (F.sha2(c, 256) if k else F.lit("")).alias("sha256")) for k, c in enumerate(("text", "edited"))])
    texts = both.select("doc_id", "next_id", "n_chars", F.inline(versions))
    marked = fingerprints(texts, lexicon(docs), ["doc_id", "next_id", "n_chars", "version", "sha256"])
    pair = marked.groupBy("doc_id", "next_id", "n_chars").agg(F.array_sort(F.collect_list(F.struct("version", "sha256", "parts"))).alias("v"))
    pair = pair.select("doc_id", "next_id", "n_chars", F.col("v")[1]["sha256"].alias("edited_sha256"),
                       F.col("v")[0]["parts"].alias("own"), F.col("v")[1]["parts"].alias("changed"))
    others = pair.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following"))
    return pair.join(others, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", _written(F.col("own")).alias("fingerprint"),
        _written(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def fingerprinted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and how well they survive an edit of half the text."""
    return fingerprint_stability(documents(read_table(spark, source_dir, "documents")))
