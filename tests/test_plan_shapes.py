"""Physical plans: no Python UDFs, no pair-producing joins, pushed-down scans.

Plans are read with ``explain`` output captured from the JVM, as a reviewer
of the jobs would read them.
"""

from __future__ import annotations

import pytest

from machine_health import jobs
from machine_health.operators import profiling
from tests.fixtures import edge_readings
from tests.conftest import tables_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

READING_JOBS = [
    jobs.clean_readings,
    jobs.pump_daily_status_stats,
    jobs.pump_daily_failure_summary,
    jobs.site_daily_failure_summary,
    jobs.hourly_status_counts,
    jobs.daily_completeness,
    jobs.duplicate_readings,
    jobs.failure_lead_up,
    jobs.failure_context,
    jobs.status_transitions,
    jobs.failure_episodes,
    jobs.failures_by_month,
    jobs.pump_reliability,
    jobs.sensor_failure_profile,
    jobs.failure_sensor_traces,
    jobs.reading_gaps,
    jobs.sensor_dropouts,
    jobs.sensor_drift_daily,
    jobs.site_monthly_downtime,
    jobs.alert_latency,
    jobs.decode_messages,
    jobs.sensor_quantiles_approx,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    """The text ``df.explain("formatted")`` prints, with per-node scan details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", READING_JOBS, ids=[j.__name__ for j in READING_JOBS])
def test_no_python_or_pairwise_operators(spark, job):
    text = plan_text(job(spark, tables_dir("sf0.001")))
    for name in FORBIDDEN:
        assert name not in text, name


def test_series_jobs_never_window_over_a_whole_pump(spark):
    import re

    text = plan_text(jobs.failure_episodes(spark, tables_dir("sf0.001")))
    whole_pump = re.compile(r"\], \[pump_id#\d+L\], \[")
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert any("_block" in line for line in windows)
    for line in windows:
        if whole_pump.search(line):
            # Whole-pump windows run only over the block-edge table.
            assert re.search(r"\b_e_\w+#", line), line


def test_filters_and_columns_reach_the_scan(spark):
    text = formatted_plan(jobs.status_readings(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [EqualNullSafe(machine_status,BROKEN)]" in text
    stats = formatted_plan(jobs.pump_daily_status_stats(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<pump_id:bigint,timestamp:string,machine_status:string>" in stats


def test_series_broadcasts_only_block_bounded_tables(spark):
    text = plan_text(jobs.failure_episodes(spark, tables_dir("sf0.001")))
    assert "BroadcastExchange" in text
    assert "SortMergeJoin" not in text


def test_site_summary_aggregates_before_joining(spark):
    text = plan_text(jobs.site_daily_failure_summary(spark, tables_dir("sf0.001")))
    join_at = min(text.find("Join"), len(text))
    assert "HashAggregate" in text[join_at:], "readings are reduced per pump and day below the join"


def test_cleaning_is_one_code_generated_projection(spark):
    text = plan_text(jobs.clean_readings(spark, tables_dir("sf0.001")))
    assert "*(1) Project" in text or "WholeStageCodegen" in formatted_plan(jobs.clean_readings(spark, tables_dir("sf0.001")))
    assert "Exchange" not in text


def test_duplicate_search_never_shuffles_sensor_values(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4096")
    try:
        plan = profiling.duplicate_readings(edge_readings(spark))._jdf.queryExecution().executedPlan()
        assert "Join" not in plan.toString()
        below_shuffle = plan.toString().split("Exchange hashpartitioning")[1].splitlines()[1]
        assert "HashAggregate" in below_shuffle and "sensor_" not in below_shuffle
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
