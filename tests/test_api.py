"""The composable entry points: batch job, views, stream jobs, readers and writers."""

from __future__ import annotations

import os

from machine_health.operators import messages, profiling
from machine_health.plans.batch import register_views, run_batch
from machine_health.sources.messages import read_messages
from machine_health.sources.tables import load_table
from machine_health.streaming.alerts import run_alerts, run_until_caught_up
from machine_health.streaming.archive import archive_stream
from tests.conftest import tables_dir
from tests.fixtures import edge_readings, message_log


def test_run_batch_and_views(spark, scratch):
    stats = run_batch(spark, os.path.join(tables_dir("sf0.001"), "pump_readings.parquet"), scratch, table="api_stats")
    assert stats.count() == spark.table("api_stats").count() > 0
    summary = register_views(spark, "api_stats")
    assert summary.count() == spark.sql("SELECT * FROM daily_failure_summary").count()
    assert load_table(spark, f"{scratch}/daily_status_stats", "api_stats_copy").count() == stats.count()


def test_stream_entry_points(spark, scratch):
    folder = os.path.join(scratch, "log")
    message_log(spark).write.parquet(folder)
    query = run_alerts(spark, folder, f"{scratch}/alerts", f"{scratch}/ck/alerts", trigger={"availableNow": True})
    lake = archive_stream(read_messages(spark, "parquet", folder), f"{scratch}/lake", f"{scratch}/ck/lake", trigger={"availableNow": True})
    run_until_caught_up([query, lake])
    assert spark.read.parquet(f"{scratch}/alerts").count() == 7
    assert spark.read.parquet(f"{scratch}/lake").count() == 11


def test_preview_and_decoded_sensors(spark):
    first = profiling.preview(edge_readings(spark), 3, order_by=("timestamp",)).collect()
    assert [r["row_id"] for r in first] == [11, 0, 1]
    decoded = {r["msg_id"]: r for r in messages.decode_messages(message_log(spark), sensors=("sensor_00",)).collect()}
    assert decoded[10]["sensor_00"] is None and decoded[10]["valid"]
    assert decoded[2]["sensor_00"] != decoded[2]["sensor_00"]
    assert profiling.shape(edge_readings(spark)).first()["n_columns"] == 6
