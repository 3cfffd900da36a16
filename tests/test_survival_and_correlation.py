"""Survival curves and sensor correlations on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from machine_health.operators.correlation import sensor_correlations
from machine_health.operators.survival import pump_survival, running_spells
from tests.fixtures import NAN

READING = "row_id long, pump_id long, timestamp string, machine_status string"


def _pump(first_id, pump, statuses):
    """One reading a second; N, B, R and x stand for the known statuses and an unknown one."""
    names = {"N": "NORMAL", "B": "BROKEN", "R": "RECOVERING", "x": "broken"}
    return [(first_id + i, pump, f"2026-03-01 00:00:{i:02d}", names[s]) for i, s in enumerate(statuses)]


def test_spells_run_from_normal_to_the_next_failure(spark):
    rows = _pump(0, 1, "RNNBBRNxNBN") + _pump(100, 2, "BRR") + _pump(200, 3, "NBRBNN") + [(300, 3, "junk", "BROKEN")]
    spells = running_spells(spark.createDataFrame(rows, READING).repartition(5))
    got = sorted((r.pump_id, r.start.second, r.seconds, r.failed) for r in spells.collect())
    assert got == [(1, 1, 2.0, True), (1, 6, 3.0, True), (1, 10, 0.0, False), (3, 0, 1.0, True), (3, 4, 1.0, False)]


def test_survival_multiplies_the_shares_left(spark):
    rows = _pump(0, 1, "NNBNNNBNN") + _pump(100, 2, "NNBNNNN") + _pump(200, 3, "NB") + _pump(300, 4, "NNB")
    pumps = spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "pump_id long, model string")
    readings = spark.createDataFrame(rows, READING)
    got = {(r.model, r.seconds): (r.at_risk, r.failures, r.survival) for r in pump_survival(readings, pumps).collect()}
    # Model A: spells of 2, 3 and 1 seconds (the last unfailed), then 2 and 3 (unfailed).
    assert got == {
        ("A", 2.0): (4, 2, pytest.approx(0.5)), ("A", 3.0): (2, 1, pytest.approx(0.25)),
        (None, 1.0): (2, 1, pytest.approx(0.5)), (None, 2.0): (1, 1, 0.0),
    }
    assert pump_survival(readings.where("false"), pumps).count() == 0


def test_correlation_ignores_the_levels_of_pumps(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        pump, x = i % 3, rng.normal()
        values = [x + 100 * pump, x * 2 + rng.normal() - 50 * pump, 7.0 * pump, rng.normal() + 3]
        for j, odd in enumerate((None, NAN, float("inf"))):
            if rng.random() < 0.1:
                values[(i + j) % 4] = odd
        rows.append((pump if pump else None, "NORMAL", *values))
    rows += [(1, "BROKEN", 1e6, -1e6, 5.0, 1.0), (1, "NORMAL ", 1e6, 1e6, 5.0, 1.0)]
    names = [f"sensor_0{i}" for i in range(4)]
    readings = spark.createDataFrame(rows, "pump_id long, machine_status string, " + ", ".join(f"{s} double" for s in names))
    got = {(r.sensor_a, r.sensor_b): (r.n_readings, r.correlation) for r in sensor_correlations(readings.repartition(7)).collect()}
    assert len(got) == 6
    values = np.array([[np.nan if v is None else v for v in r[2:]] for r in rows[:600]], float)
    pumps = np.arange(600) % 3
    for a in range(4):
        for b in range(a + 1, 4):
            both = np.isfinite(values[:, a]) & np.isfinite(values[:, b])
            x, y = values[both][:, a].copy(), values[both][:, b].copy()
            for p in range(3):
                here = pumps[both] == p
                x[here] -= x[here].mean()
                y[here] -= y[here].mean()
            n, r = got[names[a], names[b]]
            assert n == both.sum()
            assert r is None if 2 in (a, b) else r == pytest.approx((x * y).sum() / np.sqrt((x**2).sum() * (y**2).sum()), abs=1e-9)
    shifted = readings.withColumn("sensor_00", F.col("sensor_00") + F.when(F.col("pump_id") == 1, 1000.0).otherwise(0.0))
    for r in sensor_correlations(shifted).collect():
        assert r.correlation == pytest.approx(got[r.sensor_a, r.sensor_b][1], abs=1e-9)
    empty = sensor_correlations(readings.where("false")).collect()
    assert len(empty) == 6 and all(r.n_readings == 0 and r.correlation is None for r in empty)
