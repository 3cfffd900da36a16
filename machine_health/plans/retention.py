"""Readings that leave the lake after some days, and the hourly statistics that stay.

A run first condenses the expired readings, then records which files it has
condensed, and only then removes their partitions from the lake.  The record
decides what counts: statistics without one, left by a run that stopped before
it, are ignored and made again, and a file with one is never condensed twice.  So
a run can stop anywhere and be repeated.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machine_health.functions.timestamps import READING_TIME_SQL
from machine_health.schema import PUMP_ID, SENSORS, TIMESTAMP, sensor_columns
from machine_health.sources.tables import table_exists
from machine_health.workspace import reliable_checkpoint

_KEYS = (PUMP_ID, "hour", "sensor")
_CONDENSED = "file string, batch string"


def hourly_sensor_totals(readings: DataFrame) -> DataFrame:
    """Number, least, greatest and sum of the values of each pump, hour and sensor; NULL and NaN are no values.

    ``readings`` have a parsed ``timestamp``.  Totals of parts of the readings
    can be added up.
    """
    sensors = sensor_columns(readings.columns)
    hourly = readings.select(PUMP_ID, F.date_trunc("hour", TIMESTAMP).cast("timestamp_ntz").alias("hour"), *sensors)
    values = hourly.unpivot([PUMP_ID, "hour"], sensors, "sensor", "value").where(F.col("value").isNotNull() & ~F.isnan("value"))
    return values.groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("n_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.sum("value").alias("total"),
    )


def expire_readings(spark: SparkSession, lake: str, stats_path: str, as_of: datetime.date, keep_days: int = 30) -> None:
    """Condense the dates that are ``keep_days`` or more before ``as_of``, then remove them from the lake.

    ``lake`` names an external catalog table partitioned by ``date``.  Removed
    partitions leave the table; their files stay in place for the storage's own
    clean-up, and are listed in ``<stats_path>/condensed``.  A managed table is
    refused, as dropping its partitions would delete files.  Other partitions,
    the one without a date included, are not touched.  Readings that arrive for
    an expired date later are condensed by the next run and added to its
    statistics.
    """
    if spark.catalog.getTable(lake).tableType != "EXTERNAL":
        raise ValueError(f"{lake} must be an external table, so that removing partitions deletes no files")
    last = as_of - datetime.timedelta(days=keep_days)
    condense_readings(spark, lake, stats_path, last)
    remove_condensed(spark, lake, stats_path, last)


def _up_to(spark: SparkSession, lake: str, last: datetime.date) -> DataFrame:
    spark.catalog.refreshTable(lake)
    return spark.table(lake).where(F.col("date") <= F.lit(last)).withColumn("file", F.col("_metadata.file_path"))


def condense_readings(spark: SparkSession, lake: str, stats_path: str, last: datetime.date) -> None:
    """Add the readings up to the date ``last`` to the hourly statistics, each file once."""
    readings = _up_to(spark, lake, last)
    files = reliable_checkpoint(readings.select("file").distinct().join(_condensed(spark, stats_path), "file", "left_anti"))
    if files.isEmpty():
        return
    batch = F.lit(uuid.uuid4().hex).alias("batch")
    totals = hourly_sensor_totals(readings.join(files, "file", "left_semi"))
    totals.select("*", batch).write.mode("append").partitionBy("batch").parquet(f"{stats_path}/hours")
    # A single file, so that the record appears whole or not at all.
    files.select("file", batch).coalesce(1).write.mode("append").parquet(f"{stats_path}/condensed")


def remove_condensed(spark: SparkSession, lake: str, stats_path: str, last: datetime.date) -> None:
    """Remove the dates up to ``last`` from the lake; one with a file that is not condensed yet stays."""
    files = _up_to(spark, lake, last).select("date", "file").distinct()
    known = files.join(_condensed(spark, stats_path).withColumn("known", F.lit(True)), "file", "left")
    days = known.groupBy("date").agg(F.every(F.col("known").isNotNull()).alias("done")).where("done").collect()
    if days:
        partitions = ", ".join(f"PARTITION (date = '{day['date']}')" for day in days)
        spark.sql(f"ALTER TABLE {lake} DROP IF EXISTS {partitions}")


def _condensed(spark: SparkSession, stats_path: str) -> DataFrame:
    place = f"{stats_path}/condensed"
    return spark.read.schema(_CONDENSED).parquet(place) if table_exists(spark, place) else spark.createDataFrame([], _CONDENSED)


def read_hourly_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    """Hourly statistics of all expired readings: one row per pump, hour and sensor with a value."""
    schema = f"{PUMP_ID} long, hour timestamp_ntz, sensor string, n_values long, min_value double, max_value double, total double, batch string"
    place = f"{stats_path}/hours"
    totals = spark.read.schema(schema).parquet(place) if table_exists(spark, place) else spark.createDataFrame([], schema)
    counted = totals.join(_condensed(spark, stats_path).select("batch").distinct(), "batch", "left_semi")
    return counted.groupBy(*_KEYS).agg(
        F.sum("n_values").alias("n_values"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        (F.sum("total") / F.sum("n_values")).alias("mean_value"),
    )


# Hourly sensor statistics of readings up to 2026-03-16, as DuckDB SQL.
EXPIRED_READINGS_STATS_SQL = f"""
WITH r AS (SELECT *, {READING_TIME_SQL.format(col='"timestamp"')} AS ts FROM pump_readings),
v AS (
    SELECT pump_id, date_trunc('hour', ts) AS hour, unnest({list(SENSORS)}) AS sensor, unnest([{", ".join(SENSORS)}]) AS value
    FROM r WHERE ts < '2026-03-17')
SELECT pump_id, hour, sensor, count(*) AS n_values, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM v WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
"""
