"""Streaming failure alerts, with a quarantine for payloads that are not JSON objects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from machine_health.operators.messages import failure_alerts, quarantined_messages
from machine_health.sources.messages import read_message_stream


@dataclass(frozen=True)
class StreamOutputs:
    """Where a streaming job writes: sink folders and their checkpoints."""

    sink: str
    checkpoint: str
    quarantine: str | None = None
    quarantine_checkpoint: str | None = None


def _start(df: DataFrame, path: str, checkpoint: str, fmt: str, trigger: dict, name: str | None, partition_by=()):
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if name is not None:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def start_alert_stream(
    log_stream: DataFrame,
    outputs: StreamOutputs,
    fmt: str = "parquet",
    trigger: dict | None = None,
    name: str | None = None,
) -> list[StreamingQuery]:
    """Start the alert query, and the quarantine query when a folder is given.

    ``log_stream`` is the message log as a streaming DataFrame.  Alerts are
    appended to ``outputs.sink``; payloads that are not JSON objects go to
    ``outputs.quarantine`` with their ``msg_id``, raw value and reason.  The
    two queries share the source but keep separate checkpoints, so each sink
    is exactly-once on its own.  ``name`` names the queries (``<name>`` and
    ``<name>_quarantine``) for monitoring; names must be unique among active
    queries.
    """
    trigger = trigger or {"processingTime": "10 seconds"}
    queries = [_start(failure_alerts(log_stream), outputs.sink, outputs.checkpoint, fmt, trigger, name)]
    if outputs.quarantine is not None:
        queries.append(
            _start(
                quarantined_messages(log_stream),
                outputs.quarantine,
                outputs.quarantine_checkpoint,
                fmt,
                trigger,
                f"{name}_quarantine" if name else None,
            )
        )
    return queries


def write_alerts(alerts: DataFrame, fmt: str, checkpoint: str, path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of alerts to a sink (``parquet``, ``json``, ``console``...) with a checkpoint."""
    writer = (
        alerts.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    if path is not None:
        writer = writer.option("path", path)
    return writer.start()


def run_alerts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None
) -> StreamingQuery:
    """The whole alert job: message files at ``source`` -> alerts -> ``sink``."""
    return write_alerts(failure_alerts(read_message_stream(spark, source)), fmt, checkpoint, sink, trigger)


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
