import math
import os
import shutil

import numpy as np
import pandas as pd
import pytest

from sensorscope.plans import cleaning, distributions, profiling, timeaxis
from sensorscope.streaming import jobs


def _bag(df, cols, digits=9):
    pdf = df.select(*cols).toPandas()
    out = []
    for rec in pdf.itertuples(index=False):
        row = []
        for v in rec:
            if v is None or (isinstance(v, float) and math.isnan(v)) or (not isinstance(v, str) and pd.isna(v)):
                row.append(None)
            elif isinstance(v, float):
                row.append(round(v, digits))
            else:
                row.append(v)
        out.append(tuple(row))
    return sorted(out, key=repr)


def _split_source(spark, src, tmp, name, parts):
    """Copy one table into a folder of ``parts`` files, to feed a stream in pieces."""
    folder = os.path.join(tmp, f"{name}.parquet")
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    df.repartition(parts).write.parquet(folder)
    return folder


def test_workbook_cleaning_stream_equals_batch(spark, odd_dir):
    got = jobs.stream_workbook_cleaning(spark, odd_dir)
    expected = cleaning.cleaned_readings(spark, odd_dir)
    cols = list(expected.columns)
    assert _bag(got, cols) == _bag(expected, cols)
    again = jobs.stream_workbook_cleaning(spark, odd_dir)
    assert again.count() == expected.count()


def test_stream_restarts_without_loss_or_repeat(spark, odd_dir, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    folder = _split_source(spark, odd_dir, str(tmp_path / "staging"), "wq_sheet_rows", 4)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    os.makedirs(os.path.join(src, "wq_sheet_rows.parquet"))
    for f in files[:2]:
        shutil.copy(os.path.join(folder, f), os.path.join(src, "wq_sheet_rows.parquet", f))
    first = jobs.stream_workbook_cleaning(spark, src, max_files=1).count()
    for f in files[2:]:
        shutil.copy(os.path.join(folder, f), os.path.join(src, "wq_sheet_rows.parquet", f))
    got = jobs.stream_workbook_cleaning(spark, src, max_files=1)
    expected = cleaning.cleaned_readings(spark, odd_dir)
    assert 0 < first < got.count()
    cols = list(expected.columns)
    assert _bag(got, cols) == _bag(expected, cols)


def test_stream_profile_equals_batch(spark, odd_dir):
    got = jobs.stream_variable_profile(spark, odd_dir)
    expected = profiling.variable_profile(spark, odd_dir)
    cols = list(expected.columns)
    assert _bag(got, cols, digits=6) == _bag(expected, cols, digits=6)


def test_stream_weekly_boxes_and_outliers_equal_batch(spark, odd_dir):
    got = jobs.stream_weekly_box_stats(spark, odd_dir)
    expected = distributions.weekly_box_stats(spark, odd_dir).where("dataset = 'water_quality'").drop("dataset")
    cols = list(expected.columns)
    assert _bag(got, cols) == _bag(expected, cols)
    got = jobs.stream_weekly_outliers(spark, odd_dir)
    expected = distributions.weekly_outliers(spark, odd_dir).where("dataset = 'water_quality'").drop("dataset")
    cols = list(expected.columns)
    assert _bag(got, cols) == _bag(expected, cols)


def test_incremental_ingest_resumes(spark, odd_dir):
    first = jobs.incremental_workbook_ingest(spark, odd_dir, deliveries_per_run=5, chunk=2)
    n_first = first.count()
    full = jobs.incremental_workbook_ingest(spark, odd_dir, chunk=3)
    expected = cleaning.cleaned_readings(spark, odd_dir)
    cols = list(expected.columns)
    assert 0 < n_first < full.count()
    assert _bag(full, cols) == _bag(expected, cols)
    assert jobs.incremental_workbook_ingest(spark, odd_dir).count() == expected.count()


def _arrive(spark, source, tmp_path, name, parts):
    """A source folder whose table grows: each step adds one more of its files."""
    folder = _split_source(spark, source, str(tmp_path / "all"), name, parts)
    target = tmp_path / "arrived" / f"{name}.parquet"
    target.mkdir(parents=True)
    for file in sorted(f for f in os.listdir(folder) if f.endswith(".parquet")):
        shutil.copy(os.path.join(folder, file), target / file)
        yield str(tmp_path / "arrived")


def test_late_readings_revise_weeks_and_files(spark, odd_dir, tmp_path):
    for source in _arrive(spark, odd_dir, tmp_path / "weeks", "wq_readings", 3):
        got = jobs.stream_weekly_outliers(spark, source)
    expected = distributions.weekly_outliers(spark, odd_dir).where("dataset = 'water_quality'").drop("dataset")
    assert _bag(got, expected.columns) == _bag(expected, expected.columns)
    for source in _arrive(spark, odd_dir, tmp_path / "files", "sru_raw_rows", 3):
        got = jobs.stream_add_minute_timestamps(spark, source)
    expected = timeaxis.add_minute_timestamps(spark, odd_dir)
    assert _bag(got, expected.columns) == _bag(expected, expected.columns)


def test_estimates_are_corrected_by_late_errors(spark, odd_dir, tmp_path):
    model = None
    for source in _arrive(spark, odd_dir, tmp_path, "sru_readings", 3):
        got = jobs.stream_soft_sensor_estimates(spark, source, max_files=1)
        path = jobs.job_dir(spark, "soft_sensor_estimates", source) + "/model"
        model = model or {r["term"]: r["coefficient"] for r in spark.read.parquet(path).collect()}
    inputs = [c for c in model if c != "intercept"]
    rows = pd.read_parquet(os.path.join(odd_dir, "sru_readings.parquet")).dropna(subset=inputs)
    rows["model_estimate"] = model["intercept"] + rows[inputs] @ [model[c] for c in inputs]
    got = got.toPandas().sort_values(["run", "Timestamp"], ignore_index=True)
    assert len(got) == len(rows) and got["n_errors"].max() > 30
    for run, own in rows.sort_values("Timestamp").groupby("run"):
        error = (own["AI508"] - own["model_estimate"]).to_numpy()
        at = own["Timestamp"].to_numpy()
        found = got[got["run"] == run]
        for k, (n, estimate) in enumerate(zip(found["n_errors"], found["estimate"])):
            near = error[np.searchsorted(at, at[k] - np.timedelta64(1, "h")): k]
            near = near[~np.isnan(near)]
            assert n == len(near)
            assert math.isclose(estimate, own["model_estimate"].iloc[k] + (near.mean() if n else 0), rel_tol=1e-9, abs_tol=1e-9)


def test_ingest_stopped_before_its_ledger_entry_loses_and_repeats_nothing(spark, odd_dir, tmp_path, monkeypatch):
    source = str(tmp_path)
    for name in ("workbook_deliveries", "wq_sheet_rows"):
        spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).write.parquet(f"{source}/{name}.parquet")

    def stop(rows):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(jobs.C, "cleaning_audit", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.incremental_workbook_ingest(spark, source, chunk=4)
    got = jobs.incremental_workbook_ingest(spark, source, chunk=4)
    expected = cleaning.cleaned_readings(spark, odd_dir)
    assert _bag(got, expected.columns) == _bag(expected, expected.columns)
    # made-up damage: a ledger that can't be read must not count as an empty one
    with open(jobs.job_dir(spark, "incremental_workbook_ingest", source) + "/ledger/part-damaged.parquet", "wb") as ledger:
        ledger.write(b"not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        jobs.incremental_workbook_ingest(spark, source)
