import hashlib

import pytest
from pyspark.sql import functions as F

from sensorscope.llm import merkle_manifest as m

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, size string, before string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def framed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def grown(leaves):
    """All levels of a tree by plain lists."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k: k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, index):
    found = []
    for level in levels[:-1]:
        first = index // 8 * 8
        found.append(("".join(level[first:index]), "".join(level[index + 1: first + 8])))
        index //= 8
    return found


@pytest.mark.parametrize("leaves, levels", [(1, 0), (1, 2), (8, 1), (9, 2), (70, 3), (511, 3)])
def test_run_holds_nodes_in_the_order_of_their_completion(leaves, levels):
    names = [f"{k}." for k in range(leaves)]
    expected = []

    def finish(level, first):
        below = range(first, min(first + 8**level, leaves), 8 ** (level - 1)) if level else ()
        node = digest(*[finish(level - 1, k) for k in below]) if level else names[first]
        expected.append(node)
        return node

    finish(levels, 0)
    assert m.build_run(names, levels) == expected


@pytest.mark.parametrize("built_levels", [1, 4])
def test_proofs_equal_plain_trees(spark, monkeypatch, built_levels):
    monkeypatch.setattr(m, "BUILT_LEVELS", built_levels)
    monkeypatch.setattr(m, "SPAN", 8**built_levels)
    # made-up rows: one language holds most, one a single row; a repeated row, null ids, languages and texts
    rows = [(k, "s", "en", 1, f"Text {k} ß", "x", "y") for k in range(150)]
    rows += [(7, "s", "en", 1, "Text 7 ß", "x", "y"), (None, None, None, None, None, None, None), (900, "s", None, 0, "", "x", "y"),
             (901, "s", "", 1, "A" * 100_000, "x", "y"), (None, "s", "en", 1, "z", "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = docs.withColumn("digest", m.row_digest(*[F.col(c) for c in docs.columns[:5]])).select("doc_id", "lang", "digest", F.lit(1).alias("changed"))
    proofs, root = m.manifest(leaves, "lang", "doc_id")
    got = sorted(
        (r["digest"], r["subroot"], tuple(zip(r["before"], r["after"])), r["folded"])
        for r in proofs.withColumn("folded", m.fold(F.col("digest"), F.col("before"), F.col("after"))).collect()
    )
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is None, row[0] or 0, digest(*map(framed, row[:5]))))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    levels = {lang: grown([leaf for *_, leaf in sorted(trees[lang])]) for lang in order}
    top = grown([levels[lang][-1][0] for lang in order])
    expected = sorted(
        (leaf, levels[lang][-1][0], (*siblings(levels[lang], k), *siblings(top, place)), top[-1][0])
        for place, lang in enumerate(order) for k, leaf in enumerate(levels[lang][0])
    )
    assert root == top[-1][0] and got == expected


def test_a_changed_row_does_not_fold_to_the_root_and_an_empty_table_has_none(spark):
    leaves = spark.createDataFrame([(k, "en", f"{k:064x}") for k in range(20)], "id long, lang string, digest string")
    proofs, root = m.manifest(leaves, "lang", "id")
    folded = proofs.select(m.fold(F.sha2("digest", 256), F.col("before"), F.col("after"))).collect()
    assert len(folded) == 20 and all(r[0] != root for r in folded)
    empty, root = m.manifest(leaves.where("id < 0"), "lang", "id")
    assert empty.count() == 0 and root is None
