import math

import numpy as np
import pytest
from sensorscope.operators import regression as R
from sensorscope.plans import soft_sensor


def _training_frame(odd_dir, inputs, target, table):
    import pandas as pd

    pdf = pd.read_parquet(f"{odd_dir}/{table}.parquet")[[*inputs, target]].astype(float)
    return pdf.dropna()


def test_linear_soft_sensor_matches_numpy(spark, odd_dir):
    got = {r.term: r for r in soft_sensor.soft_sensor_linear_ai508(spark, odd_dir).collect()}
    pdf = _training_frame(odd_dir, soft_sensor.SRU_INPUTS, "AI508", "sru_readings")
    X = np.column_stack([np.ones(len(pdf)), pdf[list(soft_sensor.SRU_INPUTS)].to_numpy()])
    beta, *_ = np.linalg.lstsq(X, pdf["AI508"].to_numpy(), rcond=None)
    assert got["intercept"].n == len(pdf)
    assert math.isclose(got["intercept"].coefficient, beta[0], rel_tol=1e-6)
    for c, b in zip(soft_sensor.SRU_INPUTS, beta[1:]):
        assert math.isclose(got[c].coefficient, b, rel_tol=1e-5, abs_tol=1e-9)
    resid = pdf["AI508"].to_numpy() - X @ beta
    r2 = 1 - resid.var() / pdf["AI508"].to_numpy().var()
    assert math.isclose(got["intercept"].r2, r2, rel_tol=1e-7)


def test_pls_with_all_components_is_least_squares(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/sru_readings.parquet")
    m = R.moments(df, [*soft_sensor.SRU_INPUTS, "AI508"])
    _, beta, r2 = R.ols(m, "AI508")
    fits = R.pls(m, "AI508", 10)
    assert len(fits) == 10
    assert np.allclose(fits[-1][1], beta, rtol=1e-6, atol=1e-10)
    assert all(a[2] <= b[2] + 1e-12 for a, b in zip(fits, fits[1:]))
