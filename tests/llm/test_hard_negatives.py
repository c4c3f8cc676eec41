import random

import numpy as np

from sensorscope.llm import hard_negatives as h

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, anchor string"


def brute_force(rows, positives=5, negatives=5, percent=80):
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            whole = [int(np.floor(256 * x)) for x in vector]
            usable[vec_id] = min(usable.get(vec_id, (label, whole)), (label, whole))
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for i, (y, v) in usable.items() if i != anchor)
        for minus, positive, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [r for r in scored if r[2] != label and -percent * minus <= -100 * r[0] <= -100 * minus][:negatives]
            found |= {(anchor, positive, k, i, -minus, -s) for k, (s, i, _) in enumerate(fits, 1)}
    return found


def test_visits_name_every_cell_from_the_best_sum_down():
    draw = np.random.default_rng(3)
    first, second = draw.integers(0, 9, 7).astype(float), draw.integers(0, 9, 5).astype(float)
    seen = list(h.visits(first, second))
    assert sorted((i, j) for _, i, j in seen) == [(i, j) for i in range(7) for j in range(5)]
    assert [b for b, _, _ in seen] == sorted((first[:, None] + second).ravel(), reverse=True)
    assert all(b == first[i] + second[j] for b, i, j in seen)


def test_negatives_equal_brute_force(spark):
    draw = random.Random(4)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    # made-up vectors around four centres; a third are copies of one, so that scores tie
    rows = [(k, [x + draw.gauss(0, 0.2) for x in centres[k % 4]], draw.randint(0, 3), "a", "b") for k in range(300)]
    rows += [(k, centres[0], k % 2, "a", "b") for k in range(300, 450)]
    rows += [(500, None, 1, "a", "b"), (510, [1.0] * 6, None, "a", "b"), (520, [None] + [1.0] * 5, 1, "a", "b"), (530, [float("nan")] * 6, 1, "a", "b"),
             (540, [float("inf")] * 6, 1, "a", "b"), (None, [1.0] * 6, 1, "a", "b"), (550, [], 2, "a", "b"), (560, [2.0], 2, "a", "b"),
             (0, [9.0] * 6, 99, "a", "b"), rows[20], (570, [1e300] * 6, 1, "a", "b"), (580, [0.1] * 6, 77, "a", "b")]
    expected = brute_force([r for r in rows if r[0] != 570])
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = h.hard_negatives(table, lambda vec_id: vec_id % 10 == 0, codes=4, block_rows=20).collect()
    assert len(got) == len(expected) > 500 and set(map(tuple, got)) == expected
    assert h.hard_negatives(table.where("vec_id < 0"), lambda vec_id: vec_id % 10 == 0).count() == 0


def test_scores_stay_exact_beyond_floating_point():
    a, b = np.array([[2**30, 3]], np.int32), np.array([[2**30, 1], [-(2**30), 5]], np.int32)
    assert h._scores(a, b).tolist() == [[2**60 + 3, -(2**60) + 15]]
