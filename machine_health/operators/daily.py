"""Daily status statistics and failure summaries.

The statistics are one row per (date, exact status), optionally per pump; the
summary re-aggregates them to one row per date.  Summaries are always computed
from the statistics, never from readings: the statistics are orders of
magnitude smaller, and both aggregations run with map-side partial
aggregation, so a hot pump or the dominant ``NORMAL`` label costs nothing
extra in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from machine_health.functions.status import is_exactly, not_exactly
from machine_health.functions.timestamps import READING_TIME_SQL, parse_reading_time
from machine_health.schema import BROKEN, MINUTES_PER_DAY, NORMAL, PUMP_ID, RECOVERING, STATUS, TIMESTAMP

STATS_COLUMNS = ("date", STATUS, "count", "anomaly_count", "anomaly_rate", "broken_count")
SUMMARY_COLUMNS = ("date", "total_count", "total_broken", "recovering_count", "broken_rate")


def with_reading_date(raw: DataFrame) -> DataFrame:
    """Add ``date`` from the timestamp text (NULL when it does not parse)."""
    if "date" in raw.columns:
        return raw
    ts = raw[TIMESTAMP] if dict(raw.dtypes)[TIMESTAMP] != "string" else parse_reading_time(TIMESTAMP)
    return raw.withColumn("date", F.to_date(ts))


def daily_status_stats(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Four measures per (``by``..., date, exact status), NULL date and status groups kept.

    ``count`` rows; ``anomaly_count`` rows not exactly ``NORMAL``;
    ``anomaly_rate`` their percentage (0 or 100, since the status is a key);
    ``broken_count`` rows exactly ``BROKEN``.  Accepts raw or cleaned readings.
    """
    df = with_reading_date(readings)
    stats = df.groupBy(*by, "date", STATUS).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(not_exactly(NORMAL)).alias("anomaly_count"),
        F.count_if(is_exactly(BROKEN)).alias("broken_count"),
    )
    return stats.select(
        *by,
        "date",
        STATUS,
        "count",
        "anomaly_count",
        (F.col("anomaly_count") / F.col("count") * F.lit(100.0)).alias("anomaly_rate"),
        "broken_count",
    )


def order_daily(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort daily rows by date, with the grouping keys as tie-breaks."""
    keys = ["date", *by] + ([STATUS] if STATUS in df.columns else [])
    return df.orderBy(*keys)


def stage_daily_stats(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The staging relation: statistics rows with a date, the six columns only."""
    return stats.where(F.col("date").isNotNull()).select(*by, *STATS_COLUMNS)


def break_rate(broken: F.Column, total: F.Column) -> F.Column:
    """``broken * 100 / total`` in doubles, rounded half up to 4 places; NULL for a zero total."""
    return F.round(F.try_divide((broken * F.lit(100)).cast("double"), total.cast("double")), 4)


def daily_failure_summary(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (``by``..., date) from staged statistics.

    ``total_count`` readings of every status, NULL included; ``total_broken``
    exactly ``BROKEN``; ``recovering_count`` exactly ``RECOVERING``;
    ``broken_rate`` their share in percent, 4 places.
    """
    summary = staged.groupBy(*by, "date").agg(
        F.sum("count").alias("total_count"),
        F.sum("broken_count").alias("total_broken"),
        F.sum(F.when(is_exactly(RECOVERING), F.col("count")).otherwise(F.lit(0))).alias("recovering_count"),
    )
    return summary.select(
        *by,
        "date",
        "total_count",
        "total_broken",
        "recovering_count",
        break_rate(F.col("total_broken"), F.col("total_count")).alias("broken_rate"),
    )


def normalise_site(site: F.Column) -> F.Column:
    """Site codes compared without surrounding white space and case: ``'plant-a '`` is ``PLANT-A``."""
    return F.upper(F.regexp_replace(site, r"^\s+|\s+$", ""))


def site_daily_failure_summary(readings: DataFrame, pumps: DataFrame) -> DataFrame:
    """One row per (site, date) with readings, and the number of pumps reporting.

    Readings are first reduced to one row per (pump, date) -- a partial
    aggregate no larger than pumps x days -- and only that is joined to the
    registry.  Each (pump, date) row is one reporting pump, so ``pumps`` is a
    plain count and needs no distinct aggregate.  Pumps missing from the
    registry, or registered without a site, form the NULL site.
    """
    df = with_reading_date(readings).where(F.col("date").isNotNull())
    per_pump = df.groupBy(PUMP_ID, "date").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(is_exactly(BROKEN)).alias("total_broken"),
        F.count_if(is_exactly(RECOVERING)).alias("recovering_count"),
    )
    sites = pumps.select(PUMP_ID, normalise_site(F.col("site")).alias("site"))
    joined = per_pump.join(sites, PUMP_ID, "left")
    out = joined.groupBy("site", "date").agg(
        F.count(F.lit(1)).alias("pumps"),
        F.sum("total_count").alias("total_count"),
        F.sum("total_broken").alias("total_broken"),
        F.sum("recovering_count").alias("recovering_count"),
    )
    return out.select(
        "site",
        "date",
        "pumps",
        "total_count",
        "total_broken",
        "recovering_count",
        break_rate(F.col("total_broken"), F.col("total_count")).alias("broken_rate"),
    )


def hourly_status_counts(readings: DataFrame) -> DataFrame:
    """Readings per (hour of day, exact status) and their share of the hour, in percent.

    The share divides by the hour's total with a window over the aggregate,
    which has at most 24 x statuses rows.
    """
    ts = parse_reading_time(TIMESTAMP)
    counts = (
        readings.select(F.hour(ts).alias("hour"), STATUS)
        .where(F.col("hour").isNotNull())
        .groupBy("hour", STATUS)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    hour_total = F.sum("count").over(Window.partitionBy("hour"))
    return counts.select("hour", STATUS, "count", (F.col("count") * F.lit(100.0) / hour_total).alias("share_pct"))


def daily_completeness(readings: DataFrame, expected: int = MINUTES_PER_DAY) -> DataFrame:
    """Per pump and calendar day from its first to last dated reading: arrivals and gaps.

    ``count`` distinct reading times that day (a repeated reading counts once);
    ``missing`` = ``expected - count``, never below 0.  Days without readings
    come from a per-pump calendar built with ``sequence`` over the pump's own
    date range, so the calendar is no larger than pumps x days.
    """
    ts = parse_reading_time(TIMESTAMP)
    stamped = readings.select(PUMP_ID, ts.alias("ts")).where(F.col("ts").isNotNull())
    per_day = stamped.groupBy(PUMP_ID, F.to_date("ts").alias("date")).agg(
        F.count_distinct("ts").alias("count")
    )
    spans = per_day.groupBy(PUMP_ID).agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = spans.select(PUMP_ID, F.explode(F.sequence("first", "last")).alias("date"))
    days = calendar.join(per_day, [PUMP_ID, "date"], "left")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return days.select(
        PUMP_ID,
        "date",
        count.alias("count"),
        F.greatest(F.lit(expected).cast("long") - count, F.lit(0).cast("long")).alias("missing"),
    )


_TS = READING_TIME_SQL.format(col='"timestamp"')

_STATS_SELECT = """
    count(*)::BIGINT AS count,
    count(*) FILTER (WHERE machine_status IS DISTINCT FROM 'NORMAL')::BIGINT AS anomaly_count,
    (count(*) FILTER (WHERE machine_status IS DISTINCT FROM 'NORMAL'))::DOUBLE / count(*) * 100.0 AS anomaly_rate,
    count(*) FILTER (WHERE machine_status = 'BROKEN')::BIGINT AS broken_count"""

# Statistics per (date, exact status) over all readings, as DuckDB SQL.
DAILY_STATUS_STATS_SQL = f"""
SELECT CAST({_TS} AS DATE) AS date, machine_status,{_STATS_SELECT}
FROM pump_readings GROUP BY ALL
"""

# Statistics per (pump, date, exact status), as DuckDB SQL.
PUMP_DAILY_STATUS_STATS_SQL = f"""
SELECT pump_id, CAST({_TS} AS DATE) AS date, machine_status,{_STATS_SELECT}
FROM pump_readings GROUP BY ALL
"""

_SUMMARY_SELECT = """
    count(*)::BIGINT AS total_count,
    count(*) FILTER (WHERE machine_status = 'BROKEN')::BIGINT AS total_broken,
    count(*) FILTER (WHERE machine_status = 'RECOVERING')::BIGINT AS recovering_count,
    round((count(*) FILTER (WHERE machine_status = 'BROKEN'))::DOUBLE * 100 / count(*), 4) AS broken_rate"""

# Failure summary per date over all dated readings, as DuckDB SQL.
DAILY_FAILURE_SUMMARY_SQL = f"""
SELECT date,{_SUMMARY_SELECT}
FROM (SELECT *, CAST({_TS} AS DATE) AS date FROM pump_readings)
WHERE date IS NOT NULL GROUP BY date ORDER BY date
"""

# Failure summary per (pump, date), as DuckDB SQL.
PUMP_DAILY_FAILURE_SUMMARY_SQL = f"""
SELECT pump_id, date,{_SUMMARY_SELECT}
FROM (SELECT *, CAST({_TS} AS DATE) AS date FROM pump_readings)
WHERE date IS NOT NULL GROUP BY pump_id, date
"""

# Failure summary per (normalised site, date) with reporting pumps, as DuckDB SQL.
SITE_DAILY_FAILURE_SUMMARY_SQL = f"""
SELECT upper(trim(p.site)) AS site, r.date,
    count(DISTINCT r.pump_id)::BIGINT AS pumps,
    count(*)::BIGINT AS total_count,
    count(*) FILTER (WHERE r.machine_status = 'BROKEN')::BIGINT AS total_broken,
    count(*) FILTER (WHERE r.machine_status = 'RECOVERING')::BIGINT AS recovering_count,
    round((count(*) FILTER (WHERE r.machine_status = 'BROKEN'))::DOUBLE * 100 / count(*), 4) AS broken_rate
FROM (SELECT *, CAST({_TS} AS DATE) AS date FROM pump_readings) r
LEFT JOIN pumps p ON r.pump_id = p.pump_id
WHERE r.date IS NOT NULL
GROUP BY 1, 2
"""

# Readings per (hour, exact status) and share of the hour, as DuckDB SQL.
HOURLY_STATUS_COUNTS_SQL = f"""
WITH c AS (
    SELECT CAST(hour(ts) AS INTEGER) AS hour, machine_status, count(*)::BIGINT AS count
    FROM (SELECT *, {_TS} AS ts FROM pump_readings) WHERE ts IS NOT NULL GROUP BY ALL)
SELECT hour, machine_status, count, count * 100.0 / sum(count) OVER (PARTITION BY hour) AS share_pct FROM c
"""

# Arrivals and missing minutes per pump and calendar day, as DuckDB SQL.
DAILY_COMPLETENESS_SQL = f"""
WITH t AS (SELECT pump_id, ts FROM (SELECT *, {_TS} AS ts FROM pump_readings) WHERE ts IS NOT NULL),
d AS (SELECT pump_id, CAST(ts AS DATE) AS date, count(DISTINCT ts)::BIGINT AS count FROM t GROUP BY ALL),
s AS (SELECT pump_id, min(date) AS lo, max(date) AS hi FROM d GROUP BY pump_id),
cal AS (SELECT pump_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT cal.pump_id, cal.date, coalesce(d.count, 0)::BIGINT AS count,
    greatest({MINUTES_PER_DAY} - coalesce(d.count, 0), 0)::BIGINT AS missing
FROM cal LEFT JOIN d USING (pump_id, date)
"""
