"""Streaming archive of the message log into a date-partitioned Parquet lake.

Every micro-batch adds a small file to each date it touches.  Compaction copies
the rows of finished batches into a few files per date, while the stream goes on,
and records which files they came from.  A reader takes the copies of recorded
files, and all other files as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from machine_health.operators.messages import PAYLOAD_SCHEMA, decode_readings, quarantined_messages
from machine_health.schema import PUMP_ID, SENSORS, STATUS, TIMESTAMP
from machine_health.sources.tables import table_exists
from machine_health.streaming.alerts import StreamOutputs, _start

#: The columns of the lake, with the parsed time.
LAKE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), PAYLOAD_SCHEMA[PUMP_ID], T.StructField(TIMESTAMP, T.TimestampNTZType()),
    PAYLOAD_SCHEMA[STATUS], *[PAYLOAD_SCHEMA[s] for s in SENSORS], T.StructField("date", T.DateType()),
])


def start_lake_archive(
    log_stream: DataFrame,
    outputs: StreamOutputs,
    trigger: dict | None = None,
    name: str | None = None,
) -> list[StreamingQuery]:
    """Append decoded readings to a Parquet lake partitioned by ``date``.

    Readings without a parsable time land in the NULL-date partition.  Repeated
    and late messages are all kept.  Payloads that are not JSON objects go to
    the quarantine folder when one is given.
    """
    trigger = trigger or {"processingTime": "1 minute"}
    queries = [
        _start(
            decode_readings(log_stream),
            outputs.sink,
            outputs.checkpoint,
            "parquet",
            trigger,
            name,
            partition_by=("date",),
        )
    ]
    if outputs.quarantine is not None:
        queries.append(
            _start(
                quarantined_messages(log_stream),
                outputs.quarantine,
                outputs.quarantine_checkpoint,
                "parquet",
                trigger,
                f"{name}_quarantine" if name else None,
            )
        )
    return queries


def archive_stream(log_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the decoded readings of a message stream to a date-partitioned Parquet lake."""
    return start_lake_archive(log_stream, StreamOutputs(sink=path, checkpoint=checkpoint), trigger)[0]


def _compacted_files(spark: SparkSession, compacted: str) -> dict[str, str]:
    """The copy that holds each compacted file.  Spark itself lists as many names to read the lake."""
    place = f"{compacted}/files"
    return dict(spark.read.parquet(place).select("file", "copy").collect()) if table_exists(spark, place) else {}


def _files_left(spark: SparkSession, lake: str, done: dict[str, str]) -> list[str]:
    """Files of finished micro-batches that are not compacted; no file is opened."""
    return [f for f in spark.read.schema(LAKE_SCHEMA).parquet(lake).inputFiles() if f not in done]


def _read_files(spark: SparkSession, lake: str, files: list[str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], LAKE_SCHEMA)
    return spark.read.schema(LAKE_SCHEMA).option("basePath", lake).parquet(*files)


def compact_archive(spark: SparkSession, lake: str, compacted: str) -> None:
    """Copy what the stream has added to ``lake`` since the last compaction into few files per date.

    A copy counts once its files are recorded; a run that stops before that
    leaves the lake as it was, and can be repeated.  The small files stay for
    the storage's own clean-up.
    """
    files = _files_left(spark, lake, _compacted_files(spark, compacted))
    if not files:
        return
    copy = uuid.uuid4().hex
    rows = _read_files(spark, lake, files).hint("rebalance", "date").withColumn("copy", F.lit(copy))
    rows.write.mode("append").partitionBy("copy", "date").parquet(f"{compacted}/rows")
    record = spark.createDataFrame([(f, copy) for f in files], "file string, copy string")
    record.coalesce(1).write.mode("append").parquet(f"{compacted}/files")


def read_archive(spark: SparkSession, lake: str, compacted: str) -> DataFrame:
    """All rows of the lake, each once, from compacted files as far as there are any."""
    done = _compacted_files(spark, compacted)
    rest = _read_files(spark, lake, _files_left(spark, lake, done))
    if not done:
        return rest
    copies = spark.read.schema(T.StructType([*LAKE_SCHEMA, T.StructField("copy", T.StringType())])).parquet(f"{compacted}/rows")
    return copies.where(F.col("copy").isin(*set(done.values()))).drop("copy").unionByName(rest)
