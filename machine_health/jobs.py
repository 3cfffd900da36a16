"""Job entry points over a folder of pump tables.

Each function takes a ``SparkSession`` and the folder holding the tables
``pump_readings.parquet``, ``pump_messages.parquet`` and ``pumps.parquet``, and
returns the job's result as a DataFrame.  Jobs that write outputs (Parquet
folders, catalog tables, streaming sinks and checkpoints) put them in a new
folder below ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from machine_health.operators import cleaning, correlation, daily, drift, failures, health, models, profiling, survival, validation
from machine_health.operators import messages as msg_ops
from machine_health.plans import exploration, lake
from machine_health.plans.batch import BatchOutputs, register_summary_views, run_daily_batch
from machine_health.sources.messages import publish_messages, read_message_log, read_message_stream
from machine_health.sources.readings import read_readings
from machine_health.streaming.alerts import StreamOutputs, run_until_caught_up, start_alert_stream
from machine_health.streaming.archive import compact_archive, read_archive, start_lake_archive
from machine_health.streaming.boards import read_board, start_board
from machine_health.streaming.daily_counts import read_daily_counts, start_daily_counts
from machine_health.workspace import new_run_folder, written


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a table folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_readings(spark, table_path(tables_dir, "pump_readings"))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_log(spark, table_path(tables_dir, "pump_messages"))


def pumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "pumps"))


# Cleaning and daily statistics -------------------------------------------------


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readings: dead channel dropped, time parsed, sensors zero-filled, flags added."""
    return cleaning.clean_readings(readings(spark, tables_dir))


def pump_daily_status_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per pump, day and exact status."""
    return daily.daily_status_stats(readings(spark, tables_dir), by=("pump_id",))


def pump_daily_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure summary per pump and day, re-aggregated from the per-pump statistics."""
    stats = daily.daily_status_stats(readings(spark, tables_dir), by=("pump_id",))
    return daily.daily_failure_summary(daily.stage_daily_stats(stats, by=("pump_id",)), by=("pump_id",))


def site_daily_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure summary per site and day, with the number of pumps reporting."""
    return daily.site_daily_failure_summary(readings(spark, tables_dir), pumps(spark, tables_dir))


def hourly_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per hour of day and exact status."""
    return daily.hourly_status_counts(readings(spark, tables_dir))


def daily_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrived and missing once-a-minute readings per pump and calendar day."""
    return daily.daily_completeness(readings(spark, tables_dir))


# Profiling ----------------------------------------------------------------------


def readings_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.readings_shape(readings(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_profile(readings(spark, tables_dir))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.status_counts(readings(spark, tables_dir))


def status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.status_share(readings(spark, tables_dir))


def time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.time_range(readings(spark, tables_dir))


def status_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with at least one RECOVERING reading."""
    return profiling.status_dates(readings(spark, tables_dir))


def status_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings with status exactly BROKEN."""
    return cleaning.with_status(readings(spark, tables_dir))


def non_normal_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.non_normal(readings(spark, tables_dir))


def status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.status_timeline(readings(spark, tables_dir))


def readings_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.readings_preview(readings(spark, tables_dir))


def dead_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dead_sensors(readings(spark, tables_dir))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_readings(readings(spark, tables_dir))


def readings_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split readings into an accepted table and a quarantine; return what was set aside, and why."""
    root = new_run_folder(spark, "readings-validation")
    validation.split_readings(readings(spark, tables_dir), f"{root}/accepted", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("row_id", "pump_id", "timestamp", "machine_status", "reasons")


def sensor_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.sensor_quantiles_approx(readings(spark, tables_dir))


# Series and failures -------------------------------------------------------------


def failure_lead_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from five places before every BROKEN reading up to it."""
    return failures.failure_lead_up(readings(spark, tables_dir))


def failure_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NORMAL readings from thirty places before to five after every BROKEN reading."""
    return failures.failure_context(readings(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.status_transitions(readings(spark, tables_dir))


def failure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.failure_episodes(readings(spark, tables_dir))


def failures_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.failures_by_month(readings(spark, tables_dir))


def pump_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.pump_reliability(readings(spark, tables_dir))


def sensor_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.sensor_failure_profile(readings(spark, tables_dir))


def failure_sensor_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.failure_sensor_traces(readings(spark, tables_dir))


def site_monthly_downtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures and downtime per site and month."""
    return failures.site_monthly_downtime(readings(spark, tables_dir), pumps(spark, tables_dir))


def sensor_drift_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sensor means per pump scored against the pump's own normal baseline."""
    return drift.sensor_drift_daily(readings(spark, tables_dir))


def sensor_dropouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of readings in which a sensor channel reports nothing, per pump and sensor."""
    return failures.sensor_dropouts(readings(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.reading_gaps(readings(spark, tables_dir))


def pump_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, missing minutes, logger gaps and sensor dropouts per pump and day."""
    return health.pump_health_daily(readings(spark, tables_dir))


def pump_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of each pump model to run longer than a given time without failure."""
    return survival.pump_survival(readings(spark, tables_dir), pumps(spark, tables_dir))


def sensor_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every pair of sensors in normal operation, levels of pumps taken out."""
    return correlation.sensor_correlations(readings(spark, tables_dir))


# Messages and streaming ----------------------------------------------------------


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pump, timestamp text and status per message, with a validity flag."""
    return msg_ops.decode_messages(messages(spark, tables_dir))


def alert_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds between each failure alert's reading time and its arrival at the broker."""
    return msg_ops.alert_latency(messages(spark, tables_dir))


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are not JSON objects, written to their own folder and read back."""
    folder = new_run_folder(spark, "message-quarantine")
    quarantined = msg_ops.quarantined_messages(messages(spark, tables_dir))
    quarantined.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def message_retry_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of messages that a producer sent again within seconds."""
    return msg_ops.message_retry_groups(messages(spark, tables_dir))


def message_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading encoded as one JSON message and published to a text folder."""
    encoded = written(msg_ops.encode_messages(readings(spark, tables_dir)), "encoded-messages")
    publish_messages(encoded, new_run_folder(spark, "published-messages"), fmt="text")
    return encoded


def _stream_outputs(spark: SparkSession, label: str, quarantine: bool = True) -> StreamOutputs:
    root = new_run_folder(spark, label)
    return StreamOutputs(
        sink=f"{root}/output",
        checkpoint=f"{root}/checkpoints/output",
        quarantine=f"{root}/quarantine" if quarantine else None,
        quarantine_checkpoint=f"{root}/checkpoints/quarantine" if quarantine else None,
    )


def failure_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the message log once to the end; return the alerts the file sink holds."""
    outputs = _stream_outputs(spark, "failure-alerts")
    log = read_message_stream(spark, table_path(tables_dir, "pump_messages"))
    run_until_caught_up(start_alert_stream(log, outputs, trigger={"availableNow": True}))
    return spark.read.parquet(outputs.sink)


def stream_lake_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the message log into the date-partitioned lake, compact it, and return its rows."""
    outputs = _stream_outputs(spark, "lake-archive")
    log = read_message_stream(spark, table_path(tables_dir, "pump_messages"))
    run_until_caught_up(start_lake_archive(log, outputs, trigger={"availableNow": True}))
    compacted = f"{outputs.sink}_compacted"
    compact_archive(spark, outputs.sink, compacted)
    return read_archive(spark, outputs.sink, compacted)


def stream_daily_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep daily statistics from the message stream; return the result table when caught up."""
    root = new_run_folder(spark, "stream-daily-counts")
    log = read_message_stream(spark, table_path(tables_dir, "pump_messages"))
    query = start_daily_counts(log, f"{root}/result", f"{root}/checkpoint", trigger={"availableNow": True})
    run_until_caught_up([query])
    return read_daily_counts(spark, f"{root}/result")


def live_pump_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a board of each pump's latest status from the message stream; return it with silent pumps."""
    root = new_run_folder(spark, "live-pump-status")
    statuses = msg_ops.latest_statuses(read_message_stream(spark, table_path(tables_dir, "pump_messages")))
    board = start_board(statuses, f"{root}/board", ("pump_id",), f"{root}/checkpoint", trigger={"availableNow": True})
    run_until_caught_up([board])
    board = read_board(spark, f"{root}/board", statuses.schema, ("pump_id",))
    return msg_ops.with_registered_pumps(board, pumps(spark, tables_dir))


# Batch refresh and summary models ------------------------------------------------


def daily_batch_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of cleaned readings, daily statistics and the statistics table."""
    outputs = BatchOutputs(new_run_folder(spark, "daily-batch"))
    return run_daily_batch(spark, table_path(tables_dir, "pump_readings"), outputs)


def summary_models_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the statistics table, then expose staging and summary as SQL views."""
    daily_batch_refresh(spark, tables_dir)
    return register_summary_views(spark)


def lake_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported readings and streamed messages merged into one table, a row per pump and reading time."""
    streamed = msg_ops.decode_readings(messages(spark, tables_dir))
    return lake.merge_sources(readings(spark, tables_dir), streamed, f"{new_run_folder(spark, 'lake-backfill')}/readings")


# Models ----------------------------------------------------------------------------


def status_from_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Down-or-not scores for held-out pumps' labelled readings, from sensor values only."""
    return models.status_from_sensors(readings(spark, tables_dir))


def failure_precursor_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure-warning scores for held-out pumps' NORMAL readings, from sensor values only."""
    return models.failure_precursor_model(readings(spark, tables_dir))


def exploration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, types, status counts and shares, time range, failure slices, recovering days, preview."""
    return exploration.exploration_report(readings(spark, tables_dir))
