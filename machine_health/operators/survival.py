"""How long pumps run between failures, as survival curves for maintenance planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machine_health.functions.status import is_exactly
from machine_health.functions.timestamps import READING_TIME_SQL, parse_reading_time, seconds_between
from machine_health.operators.series import number_series, running_totals
from machine_health.schema import BROKEN, NORMAL, PUMP_ID, ROW_ID, STATUS, TIMESTAMP


def running_spells(raw: DataFrame) -> DataFrame:
    """Spells of operation: ``pump_id, start, seconds, failed``.

    A spell starts at a pump's first ``NORMAL`` reading, and at its first one
    after each failure.  It ends at the next ``BROKEN`` reading or, unfailed,
    at the pump's last reading.
    """
    timed = raw.select(ROW_ID, PUMP_ID, parse_reading_time(TIMESTAMP).alias("ts"), STATUS)
    series = number_series(timed, carry=(STATUS,), following={"failure": (is_exactly(BROKEN), ("ts",))})
    # All NORMAL readings with the same next failure belong to one spell.
    spells = series.where(is_exactly(NORMAL)).groupBy(PUMP_ID, "failure").agg(F.min("ts").alias("start"))
    last = timed.groupBy(PUMP_ID).agg(F.max("ts").alias("last"))
    end = F.coalesce(F.col("failure")["ts"], F.col("last"))
    return spells.join(last, PUMP_ID).select(
        PUMP_ID, "start", seconds_between("start", end).alias("seconds"), F.col("failure").isNotNull().alias("failed")
    )


def pump_survival(raw: DataFrame, pumps: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of each pump model, a row per length at which a spell failed.

    ``at_risk`` counts the model's spells that are at least ``seconds`` long,
    ``failures`` those that fail at that length, and ``survival`` is the share
    expected to run longer.  Pumps missing in the registry share the model NULL.
    """
    spells = running_spells(raw).join(pumps.select(PUMP_ID, "model"), PUMP_ID, "left")
    lengths = spells.groupBy("model", "seconds").agg(F.count("*").alias("spells"), F.count_if("failed").alias("failures"))
    failing = (
        running_totals(lengths, "spells", order="seconds", key="model")
        .where("failures > 0")
        .select("model", "seconds", (F.col("total") - F.col("before")).alias("at_risk"), "failures")
    )
    # Only a model's longest spells can all fail at once, so no later row needs the logarithm of zero.
    none_left = F.col("failures") == F.col("at_risk")
    failing = failing.withColumn("log_share", F.when(none_left, 0.0).otherwise(F.log1p(-F.col("failures") / F.col("at_risk"))))
    survival = F.when(none_left, 0.0).otherwise(F.exp(F.col("before") + F.col("log_share")))
    curve = running_totals(failing, "log_share", order="seconds", key="model")
    return curve.select("model", "seconds", "at_risk", "failures", survival.alias("survival"))


# Kaplan-Meier curves per pump model, as DuckDB SQL over ``pump_readings`` and ``pumps``.
PUMP_SURVIVAL_SQL = f"""
WITH t AS (SELECT row_id, pump_id, {READING_TIME_SQL.format(col='"timestamp"')} AS ts, machine_status FROM pump_readings),
s AS (SELECT *, machine_status = 'BROKEN' AND lag(machine_status) OVER w IS DISTINCT FROM 'BROKEN' AS fails
      FROM t WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY pump_id ORDER BY ts, row_id)),
n AS (SELECT *, count(*) FILTER (WHERE fails) OVER (PARTITION BY pump_id ORDER BY ts, row_id) AS failed_before,
        max(ts) OVER (PARTITION BY pump_id) AS last FROM s),
spells AS (SELECT pump_id, failed_before, min(ts) AS start, min(last) AS last FROM n WHERE machine_status = 'NORMAL' GROUP BY 1, 2),
l AS (SELECT p.model, (epoch_us(coalesce(f.ts, spells.last)) - epoch_us(spells.start)) / 1e6 AS seconds, f.ts IS NOT NULL AS failed
      FROM spells LEFT JOIN n f ON f.fails AND f.pump_id = spells.pump_id AND f.failed_before = spells.failed_before + 1
      LEFT JOIN pumps p ON p.pump_id = spells.pump_id),
g AS (SELECT model, seconds, count(*) AS spells, count(*) FILTER (WHERE failed) AS failures FROM l GROUP BY 1, 2),
r AS (SELECT *, sum(spells) OVER (PARTITION BY model ORDER BY seconds DESC)::BIGINT AS at_risk FROM g)
SELECT model, seconds, at_risk, failures,
    product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY seconds) AS survival
FROM r WHERE failures > 0
"""
