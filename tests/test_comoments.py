import math

import numpy as np

from sensorscope.operators import comoments as C


def _values(n=500, seed=2):
    draw = np.random.default_rng(seed)
    x = draw.normal(1e6, 1.0, (n, 4))
    x[:, 1] += x[:, 0]
    x[:, 3] = 0.1
    x[draw.random((n, 4)) < 0.2] = np.nan
    return x


def test_merged_parts_equal_the_whole_and_keep_constants_exact():
    x = _values()
    parts = [C.of_rows(p) for p in np.array_split(x, 7)]
    whole = parts[0]
    for p in parts[1:]:
        whole = C.merged(whole, p)
    for i in range(4):
        for j in range(4):
            both = x[~np.isnan(x[:, i]) & ~np.isnan(x[:, j])]
            off = both - both.mean(axis=0)
            assert whole[C.COUNT, i, j] == len(both) and math.isclose(whole[C.MEAN, i, j], both[:, i].mean(), rel_tol=1e-12)
            assert math.isclose(whole[C.SQUARES, i, j], (off[:, i] ** 2).sum(), rel_tol=1e-8, abs_tol=1e-20)
            assert math.isclose(whole[C.PRODUCTS, i, j], (off[:, i] * off[:, j]).sum(), rel_tol=1e-7, abs_tol=1e-8)
    assert whole[C.SQUARES, 3].max() == 0
    for k, rest in enumerate(C.all_but_each(parts)):
        others = C.of_rows(np.concatenate([p for i, p in enumerate(np.array_split(x, 7)) if i != k]))
        np.testing.assert_allclose(rest[:2], others[:2], rtol=1e-12)
        np.testing.assert_allclose(rest[2:], others[2:], rtol=1e-6, atol=1e-6)
