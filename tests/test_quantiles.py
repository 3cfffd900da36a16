"""Approximate quantiles stay within the promised rank error of the exact ones."""

from __future__ import annotations

import math
import os

import numpy as np

from machine_health.operators.profiling import sensor_quantiles_approx
from tests.conftest import tables_dir


def test_quantiles_within_rank_tolerance(spark):
    raw = spark.read.parquet(os.path.join(tables_dir("odd"), "pump_readings.parquet"))
    got = {r["sensor"]: r for r in sensor_quantiles_approx(raw).collect()}
    pdf = raw.toPandas()
    for sensor in [c for c in pdf.columns if c.startswith("sensor_")]:
        values = np.sort(pdf[sensor].dropna().to_numpy())
        values = values[~np.isnan(values)]
        if len(values) == 0:
            assert sensor not in got
            continue
        row = got[sensor]
        n = len(values)
        assert row["n_values"] == n
        for q, name in [(0.01, "p01"), (0.5, "p50"), (0.99, "p99")]:
            target = math.ceil(q * n)
            lo = np.searchsorted(values, row[name], side="left") + 1
            hi = np.searchsorted(values, row[name], side="right")
            assert lo <= target + 0.01 * n and hi >= target - 0.01 * n, (sensor, name)
