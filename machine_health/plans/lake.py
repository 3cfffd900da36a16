"""One table of readings from two sources: the loggers' exports and the message stream.

Either source can fail for hours.  Together they leave a hole only where both
did.  Which record stands for a reading is decided on narrow rows of pump, time
and record id; only then are the wide records of the winners fetched, and
payloads of messages that lost are never decoded in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machine_health.functions.timestamps import READING_TIME_SQL, parse_reading_time
from machine_health.operators.messages import LAKE_READINGS_SQL
from machine_health.schema import PUMP_ID, ROW_ID, SENSORS, STATUS, TIMESTAMP
from machine_health.sources.tables import write_parquet
from machine_health.workspace import written


def choose_records(exported: DataFrame, streamed: DataFrame) -> DataFrame:
    """For every pump and reading time, the record that stands for it and where the reading occurs.

    The exported record with the smallest ``row_id`` wins; without one, the
    streamed record with the smallest ``msg_id``.  The other id is NULL.
    Records without a pump or a time are left out.
    """
    nothing = F.lit(None).cast("long")
    records = exported.select(PUMP_ID, TIMESTAMP, ROW_ID, nothing.alias("msg_id")).union(
        streamed.select(PUMP_ID, TIMESTAMP, nothing, "msg_id")
    )
    readings = records.where(F.col(PUMP_ID).isNotNull() & F.col(TIMESTAMP).isNotNull()).groupBy(PUMP_ID, TIMESTAMP)
    found = readings.agg(F.min(ROW_ID).alias(ROW_ID), F.min("msg_id").alias("msg_id"))
    source = F.when(F.col("msg_id").isNull(), "export").when(F.col(ROW_ID).isNull(), "stream").otherwise("both")
    return found.select(
        ROW_ID, F.when(F.col(ROW_ID).isNull(), F.col("msg_id")).alias("msg_id"), source.alias("source")
    )


def merge_sources(raw: DataFrame, streamed: DataFrame, path: str) -> DataFrame:
    """Write one row per pump and reading time to ``path``, partitioned by date; returns the table.

    ``raw`` are exported readings with the time as text, ``streamed`` decoded
    messages as the lake archive holds them.  Status and sensors come unchanged
    from a single record, chosen by :func:`choose_records`; ``source`` is
    ``both``, ``export`` or ``stream``.  Ids must be unique within a source.
    """
    spark = raw.sparkSession
    exported = raw.withColumn(TIMESTAMP, parse_reading_time(TIMESTAMP))
    chosen = written(choose_records(exported, streamed), "chosen-records")
    columns = [PUMP_ID, TIMESTAMP, *SENSORS, STATUS, "source"]
    merged = exported.join(chosen.where(F.col(ROW_ID).isNotNull()).drop("msg_id"), ROW_ID).select(*columns).union(
        streamed.join(chosen.where(F.col("msg_id").isNotNull()).drop(ROW_ID), "msg_id").select(*columns)
    ).withColumn("date", F.to_date(TIMESTAMP))
    write_parquet(merged, path, partition_by=("date",), balance=True)
    return spark.read.schema(merged.schema).parquet(path)


# One row per pump and reading time found in either source, as DuckDB SQL.
MERGED_SOURCES_SQL = f"""
WITH r AS (
    SELECT row_id AS id, 0 AS late, pump_id, {READING_TIME_SQL.format(col='"timestamp"')} AS "timestamp", {", ".join(SENSORS)}, machine_status
    FROM pump_readings
    UNION ALL
    SELECT msg_id, 1, pump_id, "timestamp", {", ".join(SENSORS)}, machine_status FROM ({LAKE_READINGS_SQL})),
w AS (
    SELECT *, row_number() OVER (PARTITION BY pump_id, "timestamp" ORDER BY late, id) AS place,
        min(late) OVER (PARTITION BY pump_id, "timestamp") AS first_source, max(late) OVER (PARTITION BY pump_id, "timestamp") AS last_source
    FROM r WHERE pump_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT pump_id, "timestamp", {", ".join(SENSORS)}, machine_status,
    CASE WHEN first_source < last_source THEN 'both' WHEN last_source = 0 THEN 'export' ELSE 'stream' END AS source,
    CAST("timestamp" AS DATE) AS date
FROM w WHERE place = 1
"""
