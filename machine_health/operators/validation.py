"""Checking exported readings before a refresh, and setting aside those that break a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machine_health.functions.status import is_exactly
from machine_health.functions.timestamps import READING_TIME_SQL, parse_reading_time
from machine_health.operators.profiling import content_hashes
from machine_health.schema import BROKEN, NORMAL, RECOVERING, ROW_ID, SENSORS, STATUS, TIMESTAMP
from machine_health.sources.tables import write_parquet
from machine_health.workspace import written


def check_readings(raw: DataFrame) -> DataFrame:
    """The readings with ``reasons``, the rules each breaks; empty for a usable one.

    ``time``: the timestamp is no valid reading time.  ``status``: the status is
    none of the three known ones, exactly.  ``repeat``: a row with a smaller row
    index is equal in every other column (NULL equals NULL, NaN equals NaN).

    Repeats are found by hashes of the content.  Only groups of equal rows are
    joined back, so without many of them the readings stay where they are.
    """
    hashes = dict(zip(("_hash_1", "_hash_2"), content_hashes(raw, (ROW_ID,)), strict=True))
    hashed = raw.withColumns(hashes)
    groups = hashed.groupBy(*hashes).agg(F.min(ROW_ID).alias("_first"), F.count(F.lit(1)).alias("_copies"))
    known = is_exactly(NORMAL) | is_exactly(BROKEN) | is_exactly(RECOVERING)
    reasons = F.array(
        F.when(parse_reading_time(TIMESTAMP).isNull(), "time"),
        F.when(~F.coalesce(known, F.lit(False)), "status"),
        F.when(F.col(ROW_ID) > F.col("_first"), "repeat"),
    )
    # Written once, as both tables of a split need them.
    repeated = written(groups.where("_copies > 1"), "repeated-readings")
    checked = hashed.join(repeated, list(hashes), "left")
    return checked.select(*raw.columns, F.array_compact(reasons).alias("reasons"))


def split_readings(raw: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write usable readings unchanged to one table, and all others with their reasons to another."""
    checked = check_readings(raw)
    write_parquet(checked.where(F.size("reasons") == 0).drop("reasons"), accepted_path)
    write_parquet(checked.where(F.size("reasons") > 0), quarantine_path)


# Readings that break a rule, with the rules, as DuckDB SQL.
READINGS_VALIDATION_SQL = f"""
WITH r AS (SELECT *, min(row_id) OVER (PARTITION BY pump_id, "timestamp", machine_status, {", ".join(SENSORS)}) AS first_row FROM pump_readings),
c AS (SELECT row_id, pump_id, "timestamp", machine_status, list_filter([
        CASE WHEN ({READING_TIME_SQL.format(col='"timestamp"')}) IS NULL THEN 'time' END,
        CASE WHEN machine_status IS NULL OR machine_status NOT IN ('NORMAL', 'BROKEN', 'RECOVERING') THEN 'status' END,
        CASE WHEN row_id > first_row THEN 'repeat' END], lambda x: x IS NOT NULL) AS reasons FROM r)
SELECT * FROM c WHERE len(reasons) > 0
"""
