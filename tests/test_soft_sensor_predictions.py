import math

import numpy as np
import pandas as pd
import pytest

from sensorscope.plans import soft_sensor

SETUPS = [
    ("water_quality", "wq_readings", "station", soft_sensor.WQ_INPUTS, "Turbidity"),
    ("sru", "sru_readings", "run", soft_sensor.SRU_INPUTS, "AI508"),
]


def _brute_force(source_dir):
    """Fit on the first four fifths of each time span with NumPy and predict every usable row."""
    frames = []
    for dataset, table, series, inputs, target in SETUPS:
        pdf = pd.read_parquet(f"{source_dir}/{table}.parquet")
        pdf = pdf[pdf["Timestamp"].notna()].copy()
        lo, hi = pdf["Timestamp"].min(), pdf["Timestamp"].max()
        cut = lo + (hi - lo) * 0.8
        pdf["split"] = np.where(pdf["Timestamp"] < cut, "train", "test")
        cols = [*inputs, target]
        pdf[cols] = pdf[cols].astype(float)
        fit = pdf[(pdf["split"] == "train")].dropna(subset=cols)
        X = np.column_stack([np.ones(len(fit)), fit[list(inputs)].to_numpy()])
        beta, *_ = np.linalg.lstsq(X, fit[target].to_numpy(), rcond=None)
        usable = pdf.dropna(subset=list(inputs)).copy()
        usable["estimate"] = np.column_stack([np.ones(len(usable)), usable[list(inputs)].to_numpy()]) @ beta
        usable["observed"] = usable[target]
        usable["residual"] = usable["observed"] - usable["estimate"]
        usable["dataset"] = dataset
        usable["series"] = usable[series].astype(str)
        frames.append(usable[["dataset", "series", "Timestamp", "observed", "estimate", "residual", "split"]])
    return pd.concat(frames, ignore_index=True)


def test_predictions_match_numpy_fit(spark, odd_dir):
    got = soft_sensor.soft_sensor_predictions(spark, odd_dir).toPandas()
    exp = _brute_force(odd_dir)
    assert len(got) == len(exp)
    assert sorted(got.columns) == sorted(
        ["dataset", "series", "Timestamp", "target", "observed", "estimate", "residual", "split"])
    for frame in (got, exp):
        frame["Timestamp"] = pd.to_datetime(frame["Timestamp"]).astype("datetime64[us]")
    keys = ["dataset", "series", "Timestamp", "split"]
    got = got.sort_values([*keys, "estimate"], kind="stable").reset_index(drop=True)
    exp = exp.sort_values([*keys, "estimate"], kind="stable").reset_index(drop=True)
    assert (got[keys].astype(str) == exp[keys].astype(str)).all().all()
    np.testing.assert_allclose(got["estimate"], exp["estimate"], rtol=1e-6, atol=1e-6)
    assert (got["residual"].isna() == exp["residual"].isna()).all()
    np.testing.assert_allclose(got["residual"].dropna(), exp["residual"].dropna(), rtol=1e-6, atol=1e-6)
    assert set(got["split"]) <= {"train", "test"}


def test_drift_is_weekly_summary_of_predictions(spark, odd_dir):
    exp = _brute_force(odd_dir)
    exp["week_start"] = (exp["Timestamp"] - pd.to_timedelta(exp["Timestamp"].dt.weekday, unit="D")).dt.date
    got = {(r.dataset, r.week_start, r.split): r
           for r in soft_sensor.soft_sensor_residual_drift(spark, odd_dir).collect()}
    groups = exp.groupby(["dataset", "week_start", "split"])
    assert len(got) == groups.ngroups
    for key, g in groups:
        r = got[key]
        res = g["residual"].dropna().to_numpy()
        assert r.n == len(res)
        assert r.n_estimated == int(g["residual"].isna().sum())
        if len(res):
            assert math.isclose(r.bias, res.mean(), rel_tol=1e-6, abs_tol=1e-8)
            assert math.isclose(r.rmse, math.sqrt((res ** 2).mean()), rel_tol=1e-6, abs_tol=1e-8)
        else:
            assert r.bias is None and r.rmse is None


@pytest.mark.parametrize("dataset", ["water_quality", "sru"])
def test_training_residuals_are_centred_and_orthogonal(spark, sf001, dataset):
    pred = soft_sensor.soft_sensor_predictions(spark, sf001).where(f"dataset = '{dataset}'").toPandas()
    train = pred[(pred["split"] == "train") & pred["observed"].notna()]
    assert len(train) > 10
    scale = float(train["observed"].std())
    assert abs(float(train["residual"].mean())) < 1e-8 * max(scale, 1.0)
    assert abs(np.corrcoef(train["residual"], train["estimate"])[0, 1]) < 1e-6


def test_plant_estimates_beat_the_training_mean_on_later_data(spark, sf001):
    pred = soft_sensor.soft_sensor_predictions(spark, sf001).where("dataset = 'sru'").toPandas()
    test = pred[(pred["split"] == "test") & pred["observed"].notna()]
    train_mean = pred.loc[(pred["split"] == "train") & pred["observed"].notna(), "observed"].mean()
    assert len(test) > 0
    mse = float((test["residual"] ** 2).mean())
    assert mse < float(((test["observed"] - train_mean) ** 2).mean())
