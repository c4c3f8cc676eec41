"""Near-duplicate documents by b-bit MinHash, every link confirmed on the full shingle sets.

1. Each text becomes its set of five-word shingles, 128 minima of it, of which a signature
   keeps the low four bits, and 32 band keys of four whole minima each.
2. Texts with equal sets are one class; only its smallest document goes on.
3. In each band bucket every document is paired with the bucket's leader, so a bucket of any
   size yields no more pairs than rows.  Pairs whose signatures agree often enough, after
   allowing for chance collisions of four-bit values, join documents into groups; a second look
   at buckets that hold several groups joins those that have a likely pair between them.
4. Every link has both ends in one group.  There whole texts are compared, first with one centre
   and in blocks; what is not connected with the centre then meets the whole group.  Only true
   links make the final components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.context import stage
from sensorscope.llm.components import connected_components
from sensorscope.llm.texts import documents, hash_words, map_texts, once_in_worker
from sensorscope.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
MINIMA, BANDS, KEPT_BITS = 128, 32, 4
WORDS_IN_SIGNATURE = MINIMA * KEPT_BITS // 64
#: Standard errors by which an estimate may fall short of the threshold and still be confirmed.
MARGIN = 4.0
HASHED_AT_ONCE = 4096
#: Documents in a block; a task compares two blocks at most.
BLOCK = 400
COLUMNS_AT_ONCE = 4096


def shingle_set(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``width``-word shingles, A-Z in lower case.

    Fewer words make one shingle of them all; no words make an empty set.
    """
    hashes = hash_words(text.encode("utf-8", "surrogatepass").lower())
    if not len(hashes):
        return hashes
    # a shorter text never equals a shingle of a longer one, as its width goes into the hash
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    mixed = np.full(n, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k: k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@once_in_worker
def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**63, (MINIMA, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of 128 hash functions over a set that is not empty."""
    parts = [
        (shingles[i: i + HASHED_AT_ONCE] * _multipliers()).min(axis=1)
        for i in range(0, len(shingles), HASHED_AT_ONCE)
    ]
    return np.minimum.reduce(parts)


def signatures(docs: DataFrame) -> DataFrame:
    """Replace the text by ``n_shingles``, ``set_hash``, ``signature`` and ``bands``; all null but the first without words."""
    shifts = np.arange(0, 64, KEPT_BITS, dtype=np.uint64)
    fold = np.array([3, 5, 7, 11], np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def compute(texts: list) -> list:
        rows = []
        for text in texts:
            shingles = shingle_set(text or "")
            if not len(shingles):
                rows.append((0, None, None, None))
                continue
            least = minima(shingles)
            low = (least >> np.uint64(7)) & np.uint64(2**KEPT_BITS - 1)
            packed = np.bitwise_or.reduce(low.reshape(-1, len(shifts)) << shifts, axis=1)
            bands = (least.reshape(BANDS, -1) * fold).sum(axis=1, dtype=np.uint64) ^ np.arange(BANDS, dtype=np.uint64)
            rows.append((
                len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                packed.view(np.int64).tolist(), bands.view(np.int64).tolist(),
            ))
        return list(zip(*rows))

    return map_texts(docs, compute, "n_shingles bigint, set_hash binary, signature array<bigint>, bands array<bigint>")


def _agreeing(a: str, b: str) -> Column:
    """How many of the kept four-bit minima two signatures share."""
    total = F.lit(MINIMA)
    for k in range(WORDS_IN_SIGNATURE):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        total = total - F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def _least_agreeing(percent: int) -> int:
    """Agreeing minima below which a pair cannot reach the similarity but by a rare accident."""
    chance = 2.0**-KEPT_BITS
    share = percent / 100 * (1 - chance) + chance
    return int(MINIMA * share - MARGIN * (MINIMA * share * (1 - share)) ** 0.5)


def linked_texts(texts: list[str], percent: int) -> np.ndarray:
    """For every text the first one it is linked with, directly or over others of the list."""
    sets = [shingle_set(t) for t in texts]
    sizes = np.array(list(map(len, sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, (start, start + COLUMNS_AT_ONCE))
        holds = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        both += holds @ holds.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes - both)
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        new = np.where(linked, first, len(sets)).min(axis=1)
        if (new == first).all():
            return first
        first = new


def _blocks(rows: Column) -> Column:
    return F.ceil(rows / BLOCK).cast("int")


def meetings(placed: DataFrame) -> DataFrame:
    """``places`` (``i``, ``j``) where documents meet, so that all pairs across the components of a group do.

    ``placed`` has ``group``, ``doc_id`` and ``component``.  Of such a pair at least one end lies outside the
    component of the group's centre.  So only these outsiders meet the whole group, block by block, and a
    large group that hangs together costs no more than its rows.  Groups of one component are left out.
    """
    order = F.xxhash64("doc_id")
    homes = placed.groupBy("group").agg(F.min_by("component", order).alias("home"))
    told = placed.join(homes, "group").withColumn("outside", F.col("component") != F.col("home"))
    sizes = told.groupBy("group").agg(
        _blocks(F.count(F.lit(1))).alias("all"), _blocks(F.count_if("outside")).alias("outsiders")
    ).where("outsiders > 0")

    def along(blocks: str, place) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(blocks) - 1), place)

    def own(blocks: str) -> Column:
        return F.pmod(order, F.col(blocks)).cast("int")

    as_member = along("outsiders", lambda i: F.struct(i.alias("i"), own("all").alias("j")))
    as_outsider = along("all", lambda j: F.struct(own("outsiders").alias("i"), j.alias("j")))
    places = F.when(F.col("outside"), F.array_union(as_member, as_outsider)).otherwise(as_member)
    return told.join(sizes, "group").select("group", "doc_id", "component", places.alias("places"))


def likely_across(placed: DataFrame, signature: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of components that have a likely pair of documents in one of the buckets (``group``)."""
    least = _least_agreeing(percent)

    def compare(rows: pa.Table) -> pa.Table:
        component = rows["component"].to_numpy()
        words = np.array(rows["signature"].to_pylist(), np.int64).view(np.uint64)
        agreeing = np.full((len(words), len(words)), MINIMA, np.int16)
        for word in words.T:
            differ = word[:, None] ^ word
            differ |= differ >> np.uint64(1)
            differ |= differ >> np.uint64(2)
            agreeing -= np.bitwise_count(differ & np.uint64(0x1111111111111111))
        a, b = np.nonzero((agreeing >= least) & (component[:, None] < component))
        pairs = np.unique(np.stack([component[a], component[b]]), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    met = meetings(placed).join(signature, "doc_id").select("group", "component", "signature", F.inline("places"))
    return met.groupBy("group", "i", "j").applyInArrow(compare, "a bigint, b bigint").distinct()


def confirmed_links(groups: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect what is truly linked within each group (``node``, ``component``).

    No task holds more than two blocks of documents, and no pair of documents becomes a row.
    """
    groups = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    texts = stage(docs.join(groups.select("doc_id"), "doc_id"), "group_texts")

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows["doc_id"].to_numpy()
        first = linked_texts(rows["text"].to_pylist(), percent)
        other = first != np.arange(len(ids))
        return pa.table({"a": ids[other], "b": ids[first[other]]})

    def links(placed: DataFrame) -> DataFrame:
        met = texts.join(placed.select("doc_id", "group", "places"), "doc_id").select("doc_id", "text", "group", F.inline("places"))
        return stage(met.groupBy("group", "i", "j").applyInArrow(compare, "a bigint, b bigint"), "confirmed")

    order = F.xxhash64("doc_id")
    sizes = groups.groupBy("group").agg(_blocks(F.count(F.lit(1))).alias("blocks"), F.min(order).alias("centre"))
    dealt = groups.join(sizes, "group")
    blocks = F.when(order == F.col("centre"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(order, F.col("blocks")).cast("int"))
    )
    found = links(dealt.withColumn("places", F.transform(blocks, lambda j: F.struct(F.lit(0).alias("i"), j.alias("j")))))
    large = dealt.where("blocks > 1").select("doc_id", "group")
    if large.isEmpty():
        return found
    placed = large.join(connected_components(found).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = stage(placed.withColumn("component", F.coalesce("component", "doc_id")), "placed")
    return found.union(links(meetings(placed)))


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when their shingle sets overlap by ``percent`` of their union or more;
    ``component_id`` is the smallest id reachable over links, and one document of each component
    is ``kept``.  Texts without words, null ones included, are linked with nothing.  Ids tell
    documents apart; rows that repeat an id share a component.
    """
    signed = stage(signatures(docs), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("class_id"))
    classes = stage(classes, "classes")
    own = signed.select("doc_id", "signature", "bands").join(
        classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    own = stage(own, "representatives")
    signature = own.select("doc_id", "signature")
    is_likely = _agreeing("signature", "other_signature") >= _least_agreeing(percent)

    # Most buckets hold one document, so only the others go on.  Their number grows with the corpus: no broadcast.
    # Ids are hashed one to one, so that a bucket's leader is neither its oldest nor its newest row.
    in_buckets = own.select("doc_id", F.explode("bands").alias("group"))
    leaders = in_buckets.groupBy("group").agg(F.min(F.xxhash64("doc_id")).alias("leader"), F.count(F.lit(1)).alias("n"))
    shared = stage(in_buckets.join(leaders.where("n > 1").drop("n").hint("merge"), "group"), "buckets")
    led = shared.where(F.xxhash64("doc_id") > F.col("leader")).select("doc_id", "leader").distinct()
    leader = signature.select(F.xxhash64("doc_id").alias("leader"), F.col("doc_id").alias("b"), F.col("signature").alias("other_signature"))
    likely = led.join(signature, "doc_id").join(leader, "leader").where(is_likely).select(F.col("doc_id").alias("a"), "b")
    likely = stage(likely, "likely")
    groups = connected_components(likely)

    # likely pairs that no leader brought together: their groups become one
    placed = shared.select("doc_id", "group").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = stage(placed.withColumn("component", F.coalesce("component", "doc_id")), "placed")
    across = stage(likely_across(placed, signature, percent), "likely")
    if not across.isEmpty():
        groups = connected_components(likely.union(across))

    found = connected_components(confirmed_links(stage(groups, "groups"), docs, percent))
    member = signed.select("doc_id", "n_shingles", "set_hash").join(classes, "set_hash", "left").join(
        found.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    component = F.coalesce("component", "class_id", "doc_id")
    return member.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return near_duplicates(documents(read_table(spark, source_dir, "documents")))
