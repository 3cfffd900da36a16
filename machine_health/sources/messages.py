"""The telemetry message log: batch and streaming reads, and publishing.

A message log row is ``msg_id, topic_partition, received_at, value`` where
``value`` is the UTF-8 JSON text of one reading.  The log can come from a Kafka
topic or from files holding those columns (Parquet, or text with one payload
per line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machine_health.schema import MESSAGE_LOG_SCHEMA


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """The message log stored as Parquet, as a batch DataFrame."""
    return spark.read.parquet(path)


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file-stream source needs a folder; a single file becomes folder + name filter.

    The path's own file system tells which it is, since table folders that
    Spark writes may also end in ``.parquet``.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isDirectory():
        return path, None
    if path.endswith(".parquet") and "/" in path:
        folder, name = path.rsplit("/", 1)
        return folder, name
    return path, None


def read_message_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """The message log as a streaming DataFrame, from the earliest record.

    ``fmt="parquet"`` streams Parquet files holding the log columns; a path to
    one ``.parquet`` file streams its folder filtered to that name.
    ``fmt="kafka"`` subscribes to a topic (pass ``kafka.bootstrap.servers`` and
    ``subscribe``) and maps partition, offset order and broker time onto the
    log columns.  No watermark is set: late records are processed like any
    other.
    """
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .options(**options)
            .load()
        )
        return raw.select(
            # Offsets are unique per partition; the pair makes a stable message id.
            (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
            F.col("partition").alias("topic_partition"),
            F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
            F.col("value").cast("string").alias("value"),
        )
    folder, name = _split_file(spark, path)
    reader = spark.readStream.format(fmt).schema(MESSAGE_LOG_SCHEMA).options(**options)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_messages(spark: SparkSession, fmt: str = "kafka", path: str | None = None, **options: str) -> DataFrame:
    """The message log as a stream from ``fmt`` -- ``kafka`` with its options, or files at ``path``."""
    return read_message_stream(spark, path, fmt=fmt, **options)


def publish_messages(messages: DataFrame, target: str, fmt: str = "text", **options: str) -> None:
    """Write encoded messages (``row_id, value``) to a folder or a topic.

    ``fmt="text"`` writes one JSON payload per line into the folder ``target``;
    ``fmt="kafka"`` sends each payload to the topic ``target`` keyed by nothing,
    as the original producer did.  The write returns only after every message
    has been flushed.
    """
    if fmt == "kafka":
        (
            messages.select(F.col("value"))
            .write.format("kafka")
            .option("topic", target)
            .options(**options)
            .save()
        )
        return
    messages.select("value").write.mode("overwrite").options(**options).format(fmt).save(target)
