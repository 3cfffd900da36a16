"""Daily sensor drift of each pump against its own normal operation.

For every pump, sensor and day the daily mean of the sensor is set against the
pump's baseline -- mean and sample deviation over all of its ``NORMAL``
readings -- as a z-score.  Slow drift before a failure, or a channel that
degrades, shows up as a growing score, in units a pump's own history defines.

Readings are turned into (pump, date, sensor, value) in long form and reduced
in one pass, with map-side combining, to one row per (pump, date, sensor)
holding the day's mean and its share of the normal moments (count, sum, sum
of squares).  A window over those rows -- at most one per day for each pump
and sensor -- folds the moments into the baseline, so the readings are
scanned once and a pump with a large share of them costs no more than any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from machine_health.functions.status import is_exactly
from machine_health.functions.timestamps import READING_TIME_SQL, parse_reading_time
from machine_health.schema import NORMAL, PUMP_ID, SENSORS, STATUS, TIMESTAMP, sensor_columns


def sensor_drift_daily(raw: DataFrame) -> DataFrame:
    """Per (pump, date, sensor) with values: daily mean, the pump's normal baseline, and the z-score.

    Values are unfilled (NULL and NaN skipped) and readings without a
    parsable time are left out.  ``z_score`` is NULL when the baseline has no
    deviation (fewer than two normal values, or all equal).
    """
    sensors = sensor_columns(raw.columns)
    dated = raw.select(
        PUMP_ID,
        F.to_date(parse_reading_time(TIMESTAMP)).alias("date"),
        is_exactly(NORMAL).alias("_normal"),
        *sensors,
    ).where(F.col("date").isNotNull())
    long = dated.unpivot([PUMP_ID, "date", "_normal"], sensors, "sensor", "value").where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    normal_value = F.when(F.col("_normal"), F.col("value"))
    # One pass: per-day mean plus the day's share of the normal moments.
    days = long.groupBy(PUMP_ID, "date", "sensor").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("value").alias("daily_mean"),
        F.count(normal_value).alias("_n"),
        F.avg(normal_value).alias("_mean"),
        F.var_pop(normal_value).alias("_var"),
        F.min(normal_value).alias("_lo"),
        F.max(normal_value).alias("_hi"),
    )
    # The baseline folds the daily moments of the pump and sensor: a window
    # over at most one row per day.
    pump_sensor = Window.partitionBy(PUMP_ID, "sensor")
    n = F.sum("_n").over(pump_sensor)
    mean = F.try_divide(F.sum(F.col("_n") * F.col("_mean")).over(pump_sensor), n)
    days = days.withColumn("_base", mean)
    # Squared deviations within the days and between them; sums of squares
    # would lose a small deviation of large values.
    between = (F.col("_mean") - F.col("_base")) * (F.col("_mean") - F.col("_base"))
    squares = F.sum(F.col("_n") * (F.col("_var") + between)).over(pump_sensor)
    # A baseline whose normal values are all equal has no deviation, exactly;
    # min and max tell that apart from rounding noise in the sums.
    constant = F.min("_lo").over(pump_sensor) == F.max("_hi").over(pump_sensor)
    variance = F.when(n > 1, F.when(constant, F.lit(0.0)).otherwise(
        squares / (n - 1)
    ))
    scored = days.select(
        PUMP_ID,
        "date",
        "sensor",
        "readings",
        "daily_mean",
        F.col("_base").alias("baseline_mean"),
        F.sqrt(variance).alias("baseline_stddev"),
    )
    return scored.select(
        "*",
        F.when(
            F.col("baseline_stddev") > 0, (F.col("daily_mean") - F.col("baseline_mean")) / F.col("baseline_stddev")
        ).alias("z_score"),
    )


_TS = READING_TIME_SQL.format(col='"timestamp"')

# Daily sensor means against each pump's normal baseline, as DuckDB SQL.
SENSOR_DRIFT_DAILY_SQL = f"""
WITH d AS (
    SELECT pump_id, CAST({_TS} AS DATE) AS date, machine_status = 'NORMAL' AS is_normal, {", ".join(SENSORS)}
    FROM pump_readings),
l AS (
    SELECT pump_id, date, coalesce(is_normal, false) AS is_normal, sensor, value
    FROM (d UNPIVOT (value FOR sensor IN ({", ".join(SENSORS)})))
    WHERE date IS NOT NULL AND NOT isnan(value)),
b AS (SELECT pump_id, sensor, avg(value) AS baseline_mean, stddev_samp(value) AS baseline_stddev
      FROM l WHERE is_normal GROUP BY ALL),
x AS (SELECT pump_id, date, sensor, count(*)::BIGINT AS readings, avg(value) AS daily_mean FROM l GROUP BY ALL)
SELECT x.pump_id, x.date, x.sensor, x.readings, x.daily_mean, b.baseline_mean, b.baseline_stddev,
    CASE WHEN b.baseline_stddev <> 0 THEN (x.daily_mean - b.baseline_mean) / b.baseline_stddev END AS z_score
FROM x LEFT JOIN b USING (pump_id, sensor)
"""
