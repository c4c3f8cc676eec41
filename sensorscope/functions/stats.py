"""Tail probabilities needed on the driver for small test statistics."""

from __future__ import annotations

import math

import numpy as np

GRID = np.linspace(0.0, 7.0, 40_001)


def f_survival(f: float, d1: float, d2: float) -> float:
    """P(F > f) for an F distribution with (d1, d2) degrees of freedom.

    The tail is the integral of y**(a - 1) * (1 - y)**(b - 1) from 0 to x, with a = d2 / 2, b = d1 / 2 and
    x = d2 / (d2 + d1 * f), over the beta function of a and b.  With y = x * exp(-z * z / a) the integrand
    becomes smooth and fades like exp(-z * z), so even tiny tails keep their leading digits.
    """
    if f <= 0:
        return 1.0
    a, b = d2 / 2, d1 / 2
    x = d2 / (d2 + d1 * f)
    rest = 1 - x - x * np.expm1(-GRID**2 / a)
    with np.errstate(divide="ignore", invalid="ignore"):
        heights = 2 * GRID * np.exp(-GRID**2) * rest ** (b - 1)
    heights[0] = 0.0
    scale = a * math.log(x) - math.log(a) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return min(1.0, math.exp(scale) * float(np.trapezoid(heights, GRID)))
