"""Least-squares and partial-least-squares soft sensors from one covariance aggregate.

A linear soft sensor needs only the means and the covariance matrix of its inputs
and target over the training rows.  Those come from merged co-moment matrices; the p x p
solve then runs on the driver, whose input size depends on the number of inputs,
never on the number of rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorscope.functions.parsing import clean_double
from sensorscope.operators.comoments import COUNT, MEAN, PRODUCTS, co_moments, nothing, packed, unpacked


class Moments:
    """Count, means and population covariance matrix of ``columns`` over complete rows."""

    def __init__(self, n: int, columns, mean: np.ndarray, cov: np.ndarray):
        self.n = n
        self.columns = list(columns)
        self.mean = mean
        self.cov = cov

    @classmethod
    def read(cls, moments: bytes, columns) -> Moments:
        """From the packed co-moments of complete rows."""
        m = unpacked(moments)
        n = int(m[COUNT, 0, 0])
        return cls(n, columns, m[MEAN, :, 0].copy(), m[PRODUCTS] / max(1, n))

    def split(self, target: str):
        idx = [i for i, c in enumerate(self.columns) if c != target]
        t = self.columns.index(target)
        return idx, t


def complete_rows(df: DataFrame, columns) -> DataFrame:
    """Rows where every column is neither NULL nor NaN, the columns cast to double."""
    cleaned = df.select(*[clean_double(f"`{c}`").alias(c) for c in columns])
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return cleaned.where(cond)


def moments(df: DataFrame, columns, where: Column | None = None) -> Moments:
    """n, means and population covariances of complete rows."""
    found = co_moments(df if where is None else df.where(where), columns, complete=True).first()
    return Moments.read(found["moments"] if found else packed(nothing(len(list(columns)))), columns)


def ols(m: Moments, target: str, ridge: float = 0.0):
    """Least squares with intercept (minimum-norm if the inputs are collinear).

    Returns ``(intercept, coefficients, r2)`` where r2 is the training R^2.
    """
    idx, t = m.split(target)
    sxx = m.cov[np.ix_(idx, idx)]
    sxy = m.cov[idx, t]
    if ridge:
        sxx = sxx + ridge * np.diag(np.diag(sxx))
    beta = np.linalg.pinv(sxx) @ sxy if len(idx) else np.zeros(0)
    intercept = m.mean[t] - beta @ m.mean[idx]
    return float(intercept), beta, r_squared(m, target, beta)


def r_squared(m: Moments, target: str, beta: np.ndarray) -> float | None:
    idx, t = m.split(target)
    syy = m.cov[t, t]
    if m.n < 2 or syy <= 0:
        return None
    sxx = m.cov[np.ix_(idx, idx)]
    sxy = m.cov[idx, t]
    sse = syy - 2 * beta @ sxy + beta @ sxx @ beta
    return float(1 - sse / syy)


def pls(m: Moments, target: str, components: int):
    """PLS1 fitted component by component from the covariance matrices.

    Inputs are standardised.  Each step takes the weight vector from the current
    input-target covariance, deflates it, and accumulates the regression vector, so
    no pass over the rows is needed.  Returns a list with, for 1..components,
    ``(intercept, coefficients on the original scale, training r2)``.
    """
    idx, t = m.split(target)
    sd = np.sqrt(np.diag(m.cov)[idx])
    sd = np.where(sd > 0, sd, 1.0)
    sxx = m.cov[np.ix_(idx, idx)] / np.outer(sd, sd)
    sxy = m.cov[idx, t] / sd
    rs, qs, ps = [], [], []
    fits = []
    cur = sxy.copy()
    for _ in range(min(components, len(idx))):
        norm = np.linalg.norm(cur)
        if norm == 0:
            break
        w = cur / norm
        r = w.copy()
        for rj, pj in zip(rs, ps):
            r = r - (pj @ w) * rj
        tt = r @ sxx @ r
        if tt <= 0:
            break
        p = sxx @ r / tt
        q = (r @ cur) / tt
        cur = cur - p * q * tt
        rs.append(r)
        ps.append(p)
        qs.append(q)
        beta_std = np.array(rs).T @ np.array(qs)
        beta = beta_std / sd
        intercept = m.mean[t] - beta @ m.mean[idx]
        fits.append((float(intercept), beta, r_squared(m, target, beta)))
    return fits


def prediction(intercept: float, inputs, beta) -> Column:
    expr = F.lit(float(intercept))
    for c, b in zip(inputs, beta):
        expr = expr + F.lit(float(b)) * F.col(f"`{c}`")
    return expr
