"""Every job with a SQL statement of its result agrees with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from machine_health import jobs
from machine_health.operators import cleaning, correlation, daily, drift, failures, messages, profiling, survival, validation
from machine_health.plans import lake
from machine_health.sources import readings
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (jobs.clean_readings, cleaning.CLEANED_READINGS_SQL),
    (jobs.status_readings, cleaning.BROKEN_READINGS_SQL),
    (jobs.non_normal_readings, cleaning.NON_NORMAL_READINGS_SQL),
    (jobs.status_timeline, cleaning.STATUS_TIMELINE_SQL),
    (jobs.pump_daily_status_stats, daily.PUMP_DAILY_STATUS_STATS_SQL),
    (jobs.pump_daily_failure_summary, daily.PUMP_DAILY_FAILURE_SUMMARY_SQL),
    (jobs.site_daily_failure_summary, daily.SITE_DAILY_FAILURE_SUMMARY_SQL),
    (jobs.hourly_status_counts, daily.HOURLY_STATUS_COUNTS_SQL),
    (jobs.daily_completeness, daily.DAILY_COMPLETENESS_SQL),
    (jobs.readings_shape, profiling.READINGS_SHAPE_SQL),
    (jobs.column_profile, profiling.COLUMN_PROFILE_SQL),
    (jobs.status_counts, profiling.STATUS_COUNTS_SQL),
    (jobs.status_share, profiling.STATUS_SHARE_SQL),
    (jobs.time_range, profiling.TIME_RANGE_SQL),
    (jobs.status_dates, profiling.RECOVERING_DATES_SQL),
    (jobs.readings_preview, profiling.READINGS_PREVIEW_SQL),
    (jobs.dead_sensors, profiling.DEAD_SENSORS_SQL),
    (jobs.duplicate_readings, profiling.DUPLICATE_READINGS_SQL),
    (jobs.failure_lead_up, failures.FAILURE_LEAD_UP_SQL),
    (jobs.failure_context, failures.FAILURE_CONTEXT_SQL),
    (jobs.status_transitions, failures.STATUS_TRANSITIONS_SQL),
    (jobs.failure_episodes, failures.FAILURE_EPISODES_SQL),
    (jobs.failures_by_month, failures.FAILURES_BY_MONTH_SQL),
    (jobs.pump_reliability, failures.PUMP_RELIABILITY_SQL),
    (jobs.sensor_failure_profile, failures.SENSOR_FAILURE_PROFILE_SQL),
    (jobs.failure_sensor_traces, failures.FAILURE_SENSOR_TRACES_SQL),
    (jobs.reading_gaps, failures.READING_GAPS_SQL),
    (jobs.site_monthly_downtime, failures.SITE_MONTHLY_DOWNTIME_SQL),
    (jobs.alert_latency, messages.ALERT_LATENCY_SQL),
    (jobs.sensor_drift_daily, drift.SENSOR_DRIFT_DAILY_SQL),
    (jobs.sensor_dropouts, failures.SENSOR_DROPOUTS_SQL),
    (jobs.pump_survival, survival.PUMP_SURVIVAL_SQL),
    (jobs.sensor_correlations, correlation.SENSOR_CORRELATIONS_SQL),
    (jobs.decode_messages, messages.DECODE_MESSAGES_SQL),
    (jobs.message_quarantine, messages.MESSAGE_QUARANTINE_SQL),
    (jobs.failure_alert_stream, messages.FAILURE_ALERTS_SQL),
    (jobs.stream_lake_archive, messages.LAKE_READINGS_SQL),
    (jobs.stream_daily_status_counts, messages.STREAM_DAILY_STATUS_COUNTS_SQL),
    (jobs.live_pump_status, messages.LIVE_PUMP_STATUS_SQL),
    (jobs.readings_validation, validation.READINGS_VALIDATION_SQL),
    (jobs.lake_backfill, lake.MERGED_SOURCES_SQL),
    (jobs.daily_batch_refresh, daily.DAILY_STATUS_STATS_SQL),
    (jobs.summary_models_refresh, daily.DAILY_FAILURE_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    from tests.conftest import tables_dir

    where = tables_dir(folder)
    got = job(spark, where).toPandas()
    expected = duck(where).sql(sql).df()
    assert_same_rows(got, expected)


def test_parsed_readings_sql_names_every_column():
    assert readings.READINGS_WITH_PARSED_TIME_SQL.count("sensor_") == 52
