"""The daily health record of each pump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machine_health.functions.timestamps import seconds_between
from machine_health.operators.daily import daily_completeness, daily_failure_summary, daily_status_stats, stage_daily_stats
from machine_health.operators.failures import dropout_runs, reading_gaps
from machine_health.schema import DEAD_SENSORS, PUMP_ID, sensor_columns


def _gaps_by_day(raw: DataFrame) -> DataFrame:
    """Logger gaps starting on each day, and the seconds of the day inside any gap."""
    start, end = F.to_date("gap_start"), F.to_date("gap_end")
    days = reading_gaps(raw).select("*", F.explode(F.sequence(start, end)).alias("date"))
    midnight, next_midnight = F.col("date").cast("timestamp_ntz"), F.date_add("date", 1).cast("timestamp_ntz")
    inside = seconds_between(F.greatest("gap_start", midnight), F.least("gap_end", next_midnight))
    return days.groupBy(PUMP_ID, "date").agg(
        F.count_if(F.col("date") == start).alias("gaps"), F.sum(inside).alias("gap_seconds")
    )


def pump_health_daily(raw: DataFrame) -> DataFrame:
    """One row per pump and calendar day from its first to its last reading, empty days included.

    Joins the failure summary, the missing minutes, the logger gaps and the
    sensor dropouts of the day.  A dropout is a run of the day's readings in
    which one channel reports nothing; the dead channel is left out.  Readings
    without a valid time are ignored.  Each part is reduced to a row per pump
    and day before it is joined.
    """
    by = (PUMP_ID,)
    summary = daily_failure_summary(stage_daily_stats(daily_status_stats(raw, by=by), by=by), by=by)
    sensors = [s for s in sensor_columns(raw.columns) if s not in DEAD_SENSORS]
    dropouts = dropout_runs(raw, sensors, daily=True).groupBy("series").agg(
        F.count(F.lit(1)).alias("dropouts"), F.max("readings").alias("longest_dropout")
    )
    day = [PUMP_ID, "date"]
    record = (
        daily_completeness(raw).select(*day, "missing")
        .join(summary, day, "left")
        .join(_gaps_by_day(raw), day, "left")
        .join(dropouts.select("series.*", "dropouts", "longest_dropout"), day, "left")
    )
    counts = ("total_count", "total_broken", "recovering_count")
    return record.fillna(0, [*counts, "gaps", "gap_seconds", "dropouts", "longest_dropout"]).select(
        *day, *counts, "broken_rate", "missing", "gaps", "gap_seconds", "dropouts", "longest_dropout"
    )
