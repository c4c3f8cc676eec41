"""Stuck sensors, merged deliveries and inputs at their dead times, against plain versions."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from sensorscope.plans import cleaning, dead_time, stuck_sensors
from sensorscope.sources.tables import SRU_TARGET
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stuck_periods_and_station_history_equal_sql(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    found = stuck_sensors.stuck_sensor_periods(spark, source)
    assert_same(found, duck(stuck_sensors.STUCK_SENSOR_PERIODS_SQL, source), ["dataset", "series", "variable", "period_start"])
    history = cleaning.station_history_from_deliveries(spark, source)
    assert_same(history, duck(cleaning.STATION_HISTORY_SQL, source), ["station", "Timestamp"])


def test_stuck_runs_cross_weeks_and_end_at_differing_values(spark):
    monday = dt.datetime(2024, 1, 8)
    minutes = lambda *ms: [monday + dt.timedelta(minutes=m) for m in ms]
    # made-up readings: a run of three weeks, a differing value at one of its times, a gap of just over an hour
    long_run = [(t, 1.5) for t in minutes(*range(-30_000, 0, 60))]
    rows = [("a", t, v) for t, v in long_run] + [("b", t, v) for t, v in long_run + [(minutes(-60 * 100)[0], 2.5)]]
    rows += [("c", t, 3.0) for t in minutes(-61, 0, 30, 60, 60, 122)] + [("d", t, 4.0) for t in minutes(-30, 29)]
    values = spark.createDataFrame(rows, "name string, Timestamp timestamp_ntz, value double")
    got = sorted(tuple(r) for r in stuck_sensors.repeated_values(values, ["name"]).collect())
    first, last = minutes(-30_000, -60)
    assert got == [
        ("a", first, last, 1.5, 500), ("b", first, minutes(-60 * 101)[0], 1.5, 400), ("b", minutes(-60 * 99)[0], last, 1.5, 99),
        ("c", *minutes(0, 60), 3.0, 4),
    ]


def test_stuck_runs_of_several_variables_come_from_the_same_rows(spark):
    sunday = dt.datetime(2024, 1, 7, 22)
    # made-up readings: x stands still over midnight, y only before it and with gaps, z has no value
    rows = [("a", sunday + dt.timedelta(minutes=10 * i), 1.0, None if i % 2 else 2.0 + (i > 10), float("nan")) for i in range(24)]
    readings = spark.createDataFrame(rows, "name string, Timestamp timestamp_ntz, x double, y double, z double")
    got = sorted(tuple(r) for r in stuck_sensors.repeated_values(readings, ["name", "variable"], variables=["x", "y", "z"]).collect())
    assert got == [("a", "x", rows[0][1], rows[23][1], 1.0, 24), ("a", "y", rows[0][1], rows[10][1], 2.0, 6), ("a", "y", rows[12][1], rows[22][1], 3.0, 6)]


def test_each_input_is_taken_at_its_own_dead_time(spark, odd_dir):
    lags = {"FT501": 0, "FT503": 7, "TI516": 30}
    table = spark.read.parquet(os.path.join(odd_dir, "sru_readings.parquet"))
    got = dead_time.at_dead_times(table, "run", lags, SRU_TARGET).toPandas()
    rows = table.select("run", "Timestamp", *lags, SRU_TARGET).toPandas().dropna(subset=["Timestamp"])
    expected = rows[["run", "Timestamp", SRU_TARGET]]
    for c, lag in lags.items():
        moved = rows[["run", "Timestamp", c]].assign(Timestamp=rows["Timestamp"] + pd.Timedelta(minutes=lag))
        expected = expected.merge(moved, how="left", on=["run", "Timestamp"])
    order = [SRU_TARGET, *lags]
    got, expected = (x[order].sort_values(order).to_numpy(float) for x in (got, expected))
    assert len(got) > 1000
    np.testing.assert_array_equal(got, expected)


def test_dead_time_model_fits_the_aligned_rows(spark, odd_dir):
    model = {r["term"]: r for r in dead_time.soft_sensor_dead_time_ai508(spark, odd_dir).collect()}
    lags = {c: r["lag_minutes"] for c, r in model.items() if c != "intercept"}
    assert lags == dead_time.dead_times(spark, odd_dir) and model["intercept"]["lag_minutes"] is None
    table = spark.read.parquet(os.path.join(odd_dir, "sru_readings.parquet"))
    rows = dead_time.at_dead_times(table, "run", lags, SRU_TARGET).toPandas().dropna()
    design = np.column_stack([np.ones(len(rows)), rows[list(lags)]])
    slopes = np.linalg.lstsq(design, rows[SRU_TARGET], rcond=None)[0]
    np.testing.assert_allclose([model[c]["coefficient"] for c in ("intercept", *lags)], slopes, rtol=1e-5)
    assert {r["n"] for r in model.values()} == {len(rows)}
