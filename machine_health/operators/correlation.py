"""Correlation of sensors in normal operation, for finding redundant channels.

Pumps run at different levels, which would make unrelated sensors look alike,
so each value counts as its difference from the pump's own mean.  Sums of
products over all readings need no grouping by pump: every task multiplies its
readings as matrices and returns one small table.  What the pumps' means take
off these sums follows from the readings' sums per pump and set of present sensors,
which Spark aggregates before it shuffles them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machine_health.functions.status import is_exactly
from machine_health.schema import DEAD_SENSORS, NORMAL, PUMP_ID, SENSORS, sensor_columns
from machine_health.workspace import reliable_checkpoint

_PAIR_SUMS = "sensor_a string, sensor_b string, n long, ab double, aa double, bb double, a_varies boolean, b_varies boolean"


def sensor_correlations(raw: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of live sensors over the ``NORMAL`` readings.

    A reading counts for a pair when both values are finite numbers.  Returns
    ``sensor_a, sensor_b, n_readings, correlation`` with ``sensor_a`` first by
    name; the correlation is NULL when a sensor never varies within a pump.
    """
    sensors = sorted(set(sensor_columns(raw.columns)) - set(DEAD_SENSORS))
    size = (len(sensors), len(sensors))

    def pair_sums(n, products, squares, varies) -> pd.DataFrame:
        """Upper triangles of matrices as rows; entry (i, j) of ``squares`` and ``varies`` is about i where j is present."""
        a, b = np.triu_indices(len(sensors), 1)
        names = np.array(sensors, object)
        return pd.DataFrame({
            "sensor_a": names[a], "sensor_b": names[b], "n": n[a, b].astype(np.int64), "ab": products[a, b],
            "aa": squares[a, b], "bb": squares[b, a], "a_varies": varies[a, b], "b_varies": varies[b, a],
        })

    # NaN is above infinity in Spark's order, so one test finds both.
    finite = [F.when(F.abs(s) < F.lit(float("inf")), F.col(s)).alias(s) for s in sensors]
    normal = raw.where(is_exactly(NORMAL)).select(PUMP_ID, *finite)
    present = F.concat(*[F.when(F.col(s).isNull(), "0").otherwise("1") for s in sensors])
    by_presence = reliable_checkpoint(
        normal.groupBy(PUMP_ID, present.alias("present")).agg(
            F.count("*").alias("n"),
            *[f(s).alias(f"{name}_{s}") for name, f in (("sum", F.sum), ("min", F.min), ("max", F.max)) for s in sensors],
        )
    )
    # Values are taken from the fleet's means, so that little precision is lost in the sums.
    fleet = by_presence.agg(*[F.sum(f"sum_{s}") / F.sum(F.when(F.col(f"sum_{s}").isNotNull(), F.col("n"))) for s in sensors]).first()
    centre = np.array([0.0 if m is None else m for m in fleet])

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ab, aa = np.zeros(size), np.zeros(size)
        for frame in frames:
            values = frame.to_numpy(float)
            there = np.isfinite(values)
            values = np.where(there, values - centre, 0.0)
            ab += values.T @ values
            aa += (values**2).T @ there.astype(float)
        yield pair_sums(np.zeros(size), ab, aa, np.zeros(size, bool))

    def pump_means(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Readings of each pair, and what the means of the pumps take off its sums; a pump's rows come together."""
        totals = np.zeros(size), np.zeros(size), np.zeros(size), np.zeros(size, bool)
        pump, sums = None, None

        def close() -> None:
            if sums is not None:
                n, a, low, high = sums
                some = np.maximum(n, 1)
                for total, part in zip(totals[:3], (n, -a * a.T / some, -a * a / some), strict=True):
                    total += part
                np.logical_or(totals[3], high > low, out=totals[3])

        for frame in frames:
            for key, rows in frame.groupby(frame[PUMP_ID].astype("Int64").astype(str), sort=False):
                if key != pump:
                    close()
                    pump, sums = key, (np.zeros(size), np.zeros(size), np.full(size, np.inf), np.full(size, -np.inf))
                there = np.array([[c == "1" for c in p] for p in rows["present"]])
                n = rows["n"].to_numpy(float)[:, None]
                of = {k: rows[[f"{k}_{s}" for s in sensors]].to_numpy(float) for k in ("sum", "min", "max")}
                sums[0][:] += (there * n).T @ there.astype(float)
                sums[1][:] += np.where(there, of["sum"] - n * centre, 0.0).T @ there.astype(float)
                for j in range(len(sensors)):
                    both = there & there[:, [j]]
                    sums[2][:, j] = np.minimum(sums[2][:, j], np.where(both, of["min"], np.inf).min(0))
                    sums[3][:, j] = np.maximum(sums[3][:, j], np.where(both, of["max"], -np.inf).max(0))
        close()
        yield pair_sums(*totals)

    by_pump = by_presence.repartition(PUMP_ID).sortWithinPartitions(PUMP_ID)
    nothing = pair_sums(np.zeros(size), np.zeros(size), np.zeros(size), np.zeros(size, bool))
    parts = (
        normal.select(*sensors).mapInPandas(products, _PAIR_SUMS)
        .union(by_pump.mapInPandas(pump_means, _PAIR_SUMS))
        .union(raw.sparkSession.createDataFrame(nothing, _PAIR_SUMS))
    )
    totals = parts.groupBy("sensor_a", "sensor_b").agg(
        F.sum("n").alias("n_readings"), *[F.sum(c).alias(c) for c in ("ab", "aa", "bb")],
        (F.bool_or("a_varies") & F.bool_or("b_varies")).alias("vary"),
    )
    correlation = F.try_divide("ab", F.sqrt(F.col("aa")) * F.sqrt(F.col("bb")))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return totals.select("sensor_a", "sensor_b", "n_readings", F.when(F.col("vary"), clamped).alias("correlation"))


_LIVE = [s for s in SENSORS if s not in DEAD_SENSORS]

# Correlation of each pair of live sensors around the pumps' own means, as DuckDB SQL over ``pump_readings``.
SENSOR_CORRELATIONS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS reading, * FROM pump_readings WHERE machine_status = 'NORMAL'),
v AS (SELECT reading, pump_id, sensor, value FROM r UNPIVOT (value FOR sensor IN ({", ".join(_LIVE)})) WHERE isfinite(value)),
p AS (SELECT a.sensor AS sensor_a, b.sensor AS sensor_b, count(*) AS n, covar_pop(a.value, b.value) * count(*) AS ab,
        var_pop(a.value) * count(*) AS aa, var_pop(b.value) * count(*) AS bb,
        max(a.value) > min(a.value) AS a_varies, max(b.value) > min(b.value) AS b_varies
      FROM v a JOIN v b ON a.reading = b.reading AND a.sensor < b.sensor GROUP BY a.pump_id, 1, 2),
names AS (SELECT unnest({_LIVE}) AS sensor)
SELECT x.sensor AS sensor_a, y.sensor AS sensor_b, coalesce(sum(n), 0)::BIGINT AS n_readings,
    CASE WHEN bool_or(a_varies) AND bool_or(b_varies) THEN sum(ab) / sqrt(sum(aa) * sum(bb)) END AS correlation
FROM names x JOIN names y ON x.sensor < y.sensor LEFT JOIN p ON p.sensor_a = x.sensor AND p.sensor_b = y.sensor
GROUP BY 1, 2
"""
