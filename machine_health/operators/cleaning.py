"""Cleaning of raw readings and the simple row filters.

All steps are native column expressions, so a chain of them collapses into a
single projection inside one whole-stage-codegen span, and they work on batch
and streaming frames alike.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machine_health.functions.status import anomaly_flag, is_exactly, not_exactly
from machine_health.functions.timestamps import READING_TIME_SQL, parse_reading_time
from machine_health.schema import (
    BROKEN,
    DEAD_SENSORS,
    KNOWN_STATUSES,
    NORMAL,
    PUMP_ID,
    ROW_ID,
    SENSORS,
    STATUS,
    TIMESTAMP,
    sensor_columns,
)


def drop_sensors(df: DataFrame, names: Iterable[str] = DEAD_SENSORS) -> DataFrame:
    """Drop dead sensor channels by name; names that are absent are ignored."""
    return df.drop(*names)


def select_sensors(df: DataFrame, prefix: str = "sensor_") -> DataFrame:
    """Only the columns whose names start with ``prefix``, in their original order."""
    return df.select(*sensor_columns(df.columns, prefix))


def parse_timestamp(df: DataFrame, column: str = TIMESTAMP, on_error: str = "null") -> DataFrame:
    """Replace the timestamp text with ``timestamp_ntz``.

    ``on_error="null"`` turns unparsable text into NULL; ``on_error="fail"``
    stops the job at the first non-empty text that does not parse.
    """
    parsed = parse_reading_time(column)
    if on_error == "fail":
        bad = parsed.isNull() & F.col(column).isNotNull() & (F.col(column) != F.lit(""))
        parsed = F.when(bad, F.raise_error(F.concat(F.lit("unparsable reading time: "), F.col(column)))).otherwise(parsed)
    elif on_error != "null":
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    return df.withColumn(column, parsed.cast("timestamp_ntz"))


def with_reading_time(df: DataFrame, column: str = TIMESTAMP, name: str = "ts") -> DataFrame:
    """Add the parsed reading time as ``name`` and keep the original text."""
    return df.withColumn(name, parse_reading_time(column))


def with_date(df: DataFrame, ts: str = TIMESTAMP) -> DataFrame:
    """Add ``date``, the calendar day of the reading time (NULL when it is)."""
    return df.withColumn("date", F.to_date(ts))


def with_hour(df: DataFrame, ts: str = TIMESTAMP) -> DataFrame:
    """Add ``hour`` (0-23) of the reading time."""
    return df.withColumn("hour", F.hour(ts))


def flag_anomalies(df: DataFrame) -> DataFrame:
    """Add ``is_anomaly``: 0 for exactly ``NORMAL``, 1 for anything else including NULL."""
    return df.withColumn("is_anomaly", anomaly_flag(STATUS))


def filled(column: str, value: float = 0.0):
    """The sensor value with NULL and NaN replaced by ``value``."""
    return F.coalesce(F.nanvl(F.col(column), F.lit(value)), F.lit(value))


def fill_sensors(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace NULL and NaN by ``value`` in every sensor column, and only there."""
    sensors = set(sensor_columns(df.columns))
    return df.select(*[filled(c, value).alias(c) if c in sensors else F.col(c) for c in df.columns])


def clean_readings(raw: DataFrame, dead: Iterable[str] = DEAD_SENSORS, fill_value: float = 0.0) -> DataFrame:
    """Cleaned readings: one row per raw row, repeats kept.

    Drops the dead channels, parses the timestamp, zero-fills the remaining
    sensors, and appends ``date``, ``hour`` and ``is_anomaly``.  Written as one
    projection so the optimizer evaluates the time parse once per row.
    """
    dead = set(dead)
    sensors = set(sensor_columns(raw.columns))
    ts = parse_reading_time(TIMESTAMP)
    out = []
    for c in raw.columns:
        if c in dead:
            continue
        if c == TIMESTAMP:
            out.append(ts.alias(TIMESTAMP))
        elif c in sensors:
            out.append(filled(c, fill_value).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out).select(
        "*",
        F.to_date(TIMESTAMP).alias("date"),
        F.hour(TIMESTAMP).alias("hour"),
        anomaly_flag(STATUS).alias("is_anomaly"),
    )


def with_status(df: DataFrame, status: str = BROKEN) -> DataFrame:
    """Rows whose status is exactly ``status``; NULL never matches."""
    return df.where(is_exactly(status))


def non_normal(df: DataFrame) -> DataFrame:
    """Rows whose status is anything but exactly ``NORMAL``; NULL and unknown text kept."""
    return df.where(not_exactly(NORMAL))


def status_timeline(raw: DataFrame) -> DataFrame:
    """(row_id, pump_id, timestamp, status) points of readings with a known status and time."""
    ts = parse_reading_time(TIMESTAMP)
    return raw.select(ROW_ID, PUMP_ID, ts.alias(TIMESTAMP), STATUS).where(
        F.col(STATUS).isin(*KNOWN_STATUSES) & F.col(TIMESTAMP).isNotNull()
    )


_TS = READING_TIME_SQL.format(col='"timestamp"')
_CLEAN_SENSORS = ",\n    ".join(
    f"CASE WHEN {s} IS NULL OR isnan({s}) THEN 0.0 ELSE {s} END AS {s}" for s in SENSORS if s not in DEAD_SENSORS
)
_RAW_SENSORS = ", ".join(SENSORS)

# Cleaned readings, as DuckDB SQL over the raw ``pump_readings`` table.
CLEANED_READINGS_SQL = f"""
WITH parsed AS (SELECT *, {_TS} AS ts FROM pump_readings)
SELECT row_id, pump_id, ts AS "timestamp",
    {_CLEAN_SENSORS},
    machine_status,
    CAST(ts AS DATE) AS date,
    CAST(hour(ts) AS INTEGER) AS hour,
    CAST(CASE WHEN machine_status IS NOT DISTINCT FROM 'NORMAL' THEN 0 ELSE 1 END AS INTEGER) AS is_anomaly
FROM parsed
"""

# Raw readings with status exactly BROKEN, as DuckDB SQL.
BROKEN_READINGS_SQL = f"""
SELECT row_id, pump_id, "timestamp", {_RAW_SENSORS}, machine_status
FROM pump_readings WHERE machine_status = 'BROKEN'
"""

# Raw readings whose status is not exactly NORMAL, NULL included, as DuckDB SQL.
NON_NORMAL_READINGS_SQL = f"""
SELECT row_id, pump_id, "timestamp", {_RAW_SENSORS}, machine_status
FROM pump_readings WHERE machine_status IS DISTINCT FROM 'NORMAL'
"""

# Known-status points with a parsable time, as DuckDB SQL.
STATUS_TIMELINE_SQL = f"""
SELECT row_id, pump_id, ts AS "timestamp", machine_status
FROM (SELECT *, {_TS} AS ts FROM pump_readings)
WHERE machine_status IN ('NORMAL', 'BROKEN', 'RECOVERING') AND ts IS NOT NULL
"""
