import datetime as dt
import math

import numpy as np

from sensorscope.functions.stats import f_survival


def _rss(y, X):
    X = np.column_stack([np.ones(len(y)), *X]) if X else np.ones((len(y), 1))
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    r = y - X @ beta
    return float(r @ r)


def test_f_survival_known_values():
    # F(1, d) is the square of Student's t with d degrees of freedom; t = 2.228 gives p = 0.05 at d = 10.
    assert math.isclose(f_survival(2.228**2, 1, 10), 0.05, abs_tol=2e-4)
    assert f_survival(0.0, 3, 20) == 1.0
    assert math.isclose(f_survival(1.0, 2, 2), 0.5, rel_tol=1e-6)
    # two degrees of freedom above have a closed form: (1 + 2 f / d) ** (-d / 2)
    for f, d in ((0.01, 50), (3.0, 500), (40.0, 70_000)):
        assert math.isclose(f_survival(f, 2, d), (1 + 2 * f / d) ** (-d / 2), rel_tol=1e-6)
    # one degree above and one below is the squared Cauchy distribution
    assert math.isclose(f_survival(4.0, 1, 1), 1 - 2 / math.pi * math.atan(2), rel_tol=1e-5)
