"""A full-width, five-month history of one pump, generated with Spark.

Made up for the test: 220,320 once-a-minute readings from 2018-04-01 to
2018-08-31 with all 52 channels (sensor_15 always empty), seven failures
between April and July, each NORMAL -> BROKEN -> RECOVERING, 205,836 NORMAL,
7 BROKEN and 14,477 RECOVERING readings.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from machine_health.operators import cleaning, daily, failures, profiling
from machine_health.schema import SENSORS

ROWS = 220_320
FAILURE_ROWS = [10_000, 40_000, 70_000, 100_000, 120_000, 140_000, 160_000]
# Recovery lengths chosen so that the RECOVERING total is 14,477.
RECOVERY = [2_000, 2_000, 2_000, 2_000, 2_000, 2_000, 2_477]


@pytest.fixture(scope="module")
def history(spark):
    ids = spark.range(ROWS).withColumnRenamed("id", "row_id")
    status = F.lit("NORMAL")
    for start, length in zip(reversed(FAILURE_ROWS), reversed(RECOVERY)):
        status = (
            F.when(F.col("row_id") == start, F.lit("BROKEN"))
            .when((F.col("row_id") > start) & (F.col("row_id") <= start + length), F.lit("RECOVERING"))
            .otherwise(status)
        )
    minute = F.expr("timestamp_ntz'2018-04-01 00:00:00' + make_dt_interval(0, 0, row_id, 0)")
    sensors = [
        (F.lit(None).cast("double") if s == "sensor_15" else (F.col("row_id") % 97 + i).cast("double")).alias(s)
        for i, s in enumerate(SENSORS)
    ]
    return ids.select(
        "row_id",
        F.lit(1).cast("long").alias("pump_id"),
        F.date_format(minute, "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        *sensors,
        status.alias("machine_status"),
    ).cache()


def test_published_totals(spark, history):
    counts = {r[0]: r[1] for r in profiling.status_counts(history).collect()}
    assert counts == {"NORMAL": 205_836, "RECOVERING": 14_477, "BROKEN": 7}
    assert profiling.readings_shape(history).first()["n_columns"] == 55
    assert [r[0] for r in profiling.dead_sensors(history).collect()] == ["sensor_15"]


def test_daily_summary_over_the_full_history(spark, history):
    stats = daily.daily_status_stats(cleaning.clean_readings(history))
    summary = daily.daily_failure_summary(daily.stage_daily_stats(stats)).orderBy("date").collect()
    assert len(summary) == 153
    assert all(r["total_count"] == 1440 for r in summary)
    assert sum(r["total_broken"] for r in summary) == 7
    assert sum(r["recovering_count"] for r in summary) == 14_477
    assert {r["broken_rate"] for r in summary if r["total_broken"] == 1} == {0.0694}
    assert str(summary[0]["date"]) == "2018-04-01" and str(summary[-1]["date"]) == "2018-08-31"


def test_failures_and_completeness(spark, history):
    episodes = failures.failure_episodes(history).orderBy("first_row_id").collect()
    assert [r["first_row_id"] for r in episodes] == FAILURE_ROWS
    assert [r["downtime_seconds"] for r in episodes] == [60.0 * (n + 1) for n in RECOVERY]
    months = {str(r["month"]): r["failures"] for r in failures.failures_by_month(history).collect()}
    assert sum(months.values()) == 7 and months["2018-08-01"] == 0
    completeness = daily.daily_completeness(history)
    assert completeness.count() == 153 and completeness.where("missing > 0").count() == 0
