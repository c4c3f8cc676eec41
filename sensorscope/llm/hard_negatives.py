"""Hard negatives for contrastive training, found through an inverted multi-index.

The vectors' two halves get a codebook each; a row lies in the cell of its nearest two centres.
What a row of a cell can score with an anchor is bounded by the sum of two half bounds: the
anchor's product with the centre plus its length times the centre's radius.  A heap over the two
sorted lists of half bounds names the cells from the most promising down, and the search stops
at the first cell whose bound lies below what the anchor already has, so nothing is missed.

Each search takes two passes over blocks of the index.  The first visits only the best cells,
until they hold a small share of all rows, and sets a floor for every window.  The second visits
the rest down to that floor.  Where vectors have no structure at all, most cells stay above it
and the work is that of the anchors against all rows, block by block.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorscope.context import stage
from sensorscope.sources.tables import read_table

#: Components are compared as whole numbers of 1 / PRECISION.
PRECISION = 256
#: Centres of each half; the index has at most their square of cells.
CODES = 16
#: Rows that the codebooks are fitted on, drawn at random; every row is indexed.
FITTED_ROWS = 10_000
BLOCK_ROWS = 8192
ANCHORS_AT_ONCE = 256
#: The first pass visits cells until they hold one row in so many.
PROBED_PART = 32
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def visits(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(first[i] + second[j], i, j) for all i and j, the largest sum first, found one at a time."""
    a, b = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    first, second = first.tolist(), second.tolist()
    heap = [(-first[a[0]] - second[b[0]], 0, 0)]
    while heap:
        least, i, j = heapq.heappop(heap)
        yield -least, a[i], b[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if not j and i + 1 < len(a):
            heapq.heappush(heap, (-first[a[i + 1]] - second[b[0]], i + 1, 0))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def codebook(points: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """At most ``codes`` centres of the points by k-means; one at the origin without points."""
    distinct = np.unique(points, axis=0)
    if not len(distinct):
        return np.zeros((1, points.shape[1]))
    centres = distinct[np.random.default_rng(1).permutation(len(distinct))[:codes]]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(axis=0)
    return centres


def _whole_vectors(rows: DataFrame, dims: int, precision: int) -> DataFrame:
    """``id``, ``label`` and the vector as packed 32-bit whole numbers, of rows that can take part."""

    def run(batches):
        for batch in batches:
            lists = batch.column("vector")
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            values = np.floor(lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * precision)
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            whole = np.zeros((len(sizes), dims))
            whole[row, place] = values
            with np.errstate(over="ignore"):
                usable = (whole**2).sum(axis=1) < 2.0**62  # false for what is not finite, too
            kept = batch.filter(pa.array(usable))
            packed = [x.tobytes() for x in whole[usable].astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [kept.column("id"), kept.column("label"), kept.column("anchor"), pa.array(packed, pa.binary())],
                names=["id", "label", "anchor", "vector"],
            )

    return rows.mapInArrow(run, "id bigint, label bigint, anchor boolean, vector binary")


def _matrix(vectors: list[bytes], dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.int32).reshape(-1, dims)


class Index:
    """All rows in blocks by cell, with what is needed to bound a cell's scores.

    ``blocks`` is a table of packed rows; the codebooks, their radii and the cells' sizes are arrays
    of at most ``codes`` squared numbers.
    """

    def __init__(self, rows: DataFrame, dims: int, sample: np.ndarray, codes: int, block_rows: int):
        self.dims, self.half = dims, dims // 2
        halves = slice(None, self.half), slice(self.half, None)
        self.centres = books = [codebook(sample[:, h].astype(float), codes) for h in halves]

        def place(batches):
            for batch in batches:
                whole = _matrix(batch.column("vector").to_pylist(), dims).astype(float)
                codes_and_distances = []
                for h, centres in zip(halves, books):
                    near = _nearest(whole[:, h], centres)
                    away = np.sqrt(((whole[:, h] - centres[near]) ** 2).sum(axis=1))
                    codes_and_distances += [pa.array(near.astype(np.int32)), pa.array(away)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *codes_and_distances], names=[*batch.schema.names, "c1", "d1", "c2", "d2"]
                )

        fields = "id bigint, label bigint, anchor boolean, vector binary, c1 int, d1 double, c2 int, d2 double"
        self.rows = stage(rows.mapInArrow(place, fields), "indexed-vectors")
        shape = len(books[0]), len(books[1])
        self.sizes, self.radii = np.zeros(shape, np.int64), [np.zeros(n) for n in shape]
        for c in self.rows.groupBy("c1", "c2").agg(F.count("*").alias("n"), F.max("d1").alias("r1"), F.max("d2").alias("r2")).collect():
            self.sizes[c["c1"], c["c2"]] = c["n"]
            for radii, code, radius in zip(self.radii, (c["c1"], c["c2"]), (c["r1"], c["r2"])):
                radii[code] = max(radii[code], radius)
        self.blocks_of = -(-self.sizes // block_rows)
        blocks = self.blocks_of.ravel().tolist() or [0]
        cell = F.col("c1") * shape[1] + F.col("c2")
        split = self.rows.select(cell.alias("cell"), "id", "label", "vector").withColumn(
            "block", F.pmod(F.xxhash64("id"), F.element_at(F.lit(blocks), F.col("cell") + 1)).cast("int")
        )

        def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            ids, labels = (table.column(c).to_numpy().tobytes() for c in ("id", "label"))
            row = *(x.as_py() for x in key), ids, labels, b"".join(table.column("vector").to_pylist())
            kinds = [pa.int32()] * 2 + [pa.binary()] * 3
            return pa.table([pa.array([x], t) for x, t in zip(row, kinds)], names=["cell", "block", "ids", "labels", "vectors"])

        self.blocks = stage(
            split.groupBy("cell", "block").applyInArrow(pack, "cell int, block int, ids binary, labels binary, vectors binary"),
            "vector-blocks",
        )


def _requests(anchors: DataFrame, index: Index, probing: bool) -> DataFrame:
    """Which anchors look at which block: those whose bound for its cell reaches the floor of a window."""
    dims, half, centres, radii = index.dims, index.half, index.centres, index.radii
    sizes, blocks_of = index.sizes.tolist(), index.blocks_of
    probed = int(index.sizes.sum()) // PROBED_PART + 1

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ANCHORS_AT_ONCE):
                part = batch.slice(start, ANCHORS_AT_ONCE)
                vectors = _matrix(part.column("vector").to_pylist(), dims)
                floors, ceilings = (np.array(part.column(c).to_pylist(), np.int64) for c in ("floors", "ceilings"))
                lowest = np.where(floors <= ceilings, floors, HIGHEST).min(axis=1).tolist()
                # rounding errors stay far below one part in a billion
                bounds = [
                    (x @ c.T + np.sqrt((x**2).sum(axis=1))[:, None] * r) + 1e-9 * np.sqrt((x**2).sum(axis=1))[:, None]
                    * (np.sqrt((c**2).sum(axis=1)) + r) + 0.5
                    for x, c, r in zip((vectors[:, :half].astype(float), vectors[:, half:].astype(float)), centres, radii)
                ]
                wanted = defaultdict(list)
                for k, floor in enumerate(lowest):
                    seen = 0
                    for bound, i, j in visits(bounds[0][k], bounds[1][k]):
                        if bound < floor or probing and seen >= probed:
                            break
                        if sizes[i][j] and (probing or seen >= probed):
                            wanted[i, j].append(k)
                        seen += sizes[i][j]
                ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
                rows = [
                    (i * blocks_of.shape[1] + j, int(blocks_of[i, j]),
                     *(x[k].tobytes() for x in (ids, labels, vectors, floors, ceilings)))
                    for (i, j), k in wanted.items()
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32()] * 2 + [pa.binary()] * 5)],
                        names=["cell", "blocks", "anchors", "anchor_labels", "anchor_vectors", "floors", "ceilings"],
                    )

    fields = "cell int, blocks int, " + ", ".join(
        f"{c} binary" for c in ("anchors", "anchor_labels", "anchor_vectors", "floors", "ceilings")
    )
    return anchors.mapInArrow(run, fields).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).drop("blocks")


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; floating point only where it is exact."""
    longest = [float((x.astype(float) ** 2).sum(axis=1).max()) for x in (a, b)]
    kind = np.float64 if longest[0] * longest[1] < 2.0**104 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _first(anchor: np.ndarray, score: np.ndarray, found: np.ndarray, wanted: int) -> np.ndarray:
    """Positions of each anchor's first ``wanted`` rows, higher scores and then smaller ids first."""
    order = np.lexsort((found, -score, anchor))
    anchor = anchor[order]
    rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return order[rank < wanted]


def _candidates(index: Index, requests: DataFrame, same_label: bool, wanted: int) -> DataFrame:
    """Per anchor, window and block the first ``wanted`` rows between floor and ceiling."""
    dims = index.dims

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                ids, labels, anchors, own = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "anchors", "anchor_labels"))
                floors, ceilings = (np.frombuffer(row[c], np.int64).reshape(len(anchors), -1) for c in ("floors", "ceilings"))
                scores = _scores(_matrix([row["anchor_vectors"]], dims), _matrix([row["vectors"]], dims))
                fits = (own[:, None] == labels) == same_label
                fits &= (anchors[:, None] != ids) & (scores >= floors.min(axis=1)[:, None])
                at, other = np.nonzero(fits)
                score = scores[at, other]
                for window in range(floors.shape[1]):
                    inside = np.flatnonzero((score >= floors[at, window]) & (score <= ceilings[at, window]))
                    inside = inside[_first(at[inside], score[inside], ids[other[inside]], wanted)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors[at[inside]]), pa.array(np.full(len(inside), window, np.int32)),
                         pa.array(score[inside]), pa.array(ids[other[inside]])],
                        names=["anchor", "window", "score", "found"],
                    )

    return requests.join(index.blocks, ["cell", "block"]).drop("cell", "block").mapInArrow(
        run, "anchor bigint, window int, score bigint, found bigint"
    )


def _search(index: Index, anchors: DataFrame, same_label: bool, wanted: int) -> DataFrame:
    """The first ``wanted`` rows of every anchor's windows, with their ``rank``, over the whole index."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found")

    def first(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

    probed = stage(first(_candidates(index, _requests(anchors, index, True), same_label, wanted)), "probed-vectors")
    reached = probed.where(F.col("rank") == wanted).groupBy(F.col("anchor").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("reached")
    )
    raised = F.transform("floors", lambda floor, k: F.greatest(floor, F.coalesce(F.try_element_at("reached", k), floor)))
    higher = anchors.join(reached, "id", "left").withColumn("floors", raised).drop("reached")
    rest = _candidates(index, _requests(higher, index, False), same_label, wanted)
    return stage(first(probed.drop("rank").union(rest)), "found-vectors")


def hard_negatives(
    vectors: DataFrame, anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 5,
    least_percent: int = 80, precision: int = PRECISION, codes: int = CODES, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as a row of its own label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` says of an id whether the row is an
    anchor.  A score is the inner product of the vectors in whole numbers of 1 / ``precision``, rounded
    down; equal scores go by the smaller id.  An anchor's positives are the first rows of its label; a
    positive's negatives are the first rows of other labels that score from ``least_percent`` percent of
    the positive's score up to all of it.

    Rows with a null id, label, vector or component take no part, nor do those with a component that
    is not finite or with vectors so long that scores would leave 64 bits.  A shorter vector counts as
    if zeros followed.  Of rows that share an id one of the smallest label is taken, always the same.  Anchors
    without positives or negatives have no rows; an empty table gives none.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
        F.coalesce(anchor(F.col("vec_id")), F.lit(False)).alias("anchor"), F.col("embedding").alias("vector"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    total = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("dims")).first()
    dims = max(2, total["dims"] or 0)
    whole = _whole_vectors(rows, dims, precision)
    drawn = whole.sample(min(1.0, FITTED_ROWS / max(1, total["n"])), seed=1).select("vector").collect()
    single = whole.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select(
        "id", "row.label", "row.anchor", "row.vector"
    )
    index = Index(single, dims, _matrix([r["vector"] for r in drawn], dims), codes, block_rows)
    every = index.rows.where("anchor").select("id", "label", "vector")
    open_window = [F.array(F.lit(x)) for x in (LOWEST, HIGHEST)]
    close = _search(index, every.withColumns(dict(zip(("floors", "ceilings"), open_window))), True, positives)
    scores = close.groupBy(F.col("anchor").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "score", "found"))).alias("positives")
    )
    # the least whole number that is at least so many percent of the positive's score, without overflow
    rest = 100 - least_percent
    floor = F.expr(
        f"transform(positives.score, s -> if(s < 0, {HIGHEST}, s - (s div 100) * {rest} - (s % 100) * {rest} div 100))"
    )

    def padded(scores: Column, empty: int) -> Column:
        return F.concat(scores, F.array_repeat(F.lit(empty), F.lit(positives) - F.size(scores)))

    windows = every.join(scores, "id").withColumns(
        {"floors": padded(floor, HIGHEST), "ceilings": padded(F.col("positives.score"), LOWEST)}
    )
    found = _search(index, windows.drop("positives"), False, negatives)
    return found.join(close.select(
        "anchor", (F.col("rank") - 1).alias("window"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")
    ), ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def mined_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five hard negatives for each of five positives of one row in a hundred, one label in seven shifted.

    The shifted labels stand for wrong ones, which mining has to live with.
    """
    vectors = read_table(spark, source_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), lambda vec_id: vec_id % 100 == 0)
