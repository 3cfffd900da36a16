"""Failures and the readings around them.

A *failure* is a series reading with status exactly ``BROKEN``; a failure
*starts* where its predecessor in the series is not exactly ``BROKEN`` (or it
is first).  All operators here build on :func:`series.number_series`, so no
step gathers a pump's whole series into one task.

Frames are counted in readings, not minutes: they cross midnight and logger
gaps, and stop at the ends of the series.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machine_health.functions.status import is_exactly, not_exactly
from machine_health.functions.timestamps import READING_TIME_SQL, parse_reading_time, seconds_between
from machine_health.operators.daily import normalise_site
from machine_health.operators.series import frames_around, index_series, number_series
from machine_health.schema import BROKEN, NORMAL, PUMP_ID, RECOVERING, ROW_ID, SENSORS, STATUS, TIMESTAMP, sensor_columns
from machine_health.workspace import written


def _timed(raw: DataFrame) -> DataFrame:
    """The thin columns of the readings, with the parsed time as ``ts``."""
    return raw.select(ROW_ID, PUMP_ID, parse_reading_time(TIMESTAMP).alias("ts"), STATUS)


def failure_frames(raw: DataFrame, before: int = 30, after: int = 5) -> DataFrame:
    """Every reading from ``before`` places ahead of each ``BROKEN`` reading to ``after`` behind, any status."""
    return _frames(raw, before, after)


def _frames(raw: DataFrame, before: int, after: int) -> DataFrame:
    series = index_series(_timed(raw), carry=(STATUS,))
    frames = frames_around(series, is_exactly(BROKEN), before, after)
    return frames.select(
        F.col(f"anchor_{ROW_ID}").alias("failure_row_id"),
        "row_offset",
        ROW_ID,
        PUMP_ID,
        F.col("ts").alias(TIMESTAMP),
        STATUS,
    )


def failure_lead_up(raw: DataFrame, before: int = 5) -> DataFrame:
    """For every ``BROKEN`` reading, the readings of its pump from ``before`` places ahead up to it."""
    return _frames(raw, before, 0)


def failure_context(raw: DataFrame, before: int = 30, after: int = 5) -> DataFrame:
    """For every ``BROKEN`` reading, the non-``NORMAL`` readings from ``before`` places ahead to ``after`` behind."""
    return _frames(raw, before, after).where(not_exactly(NORMAL))


def status_transitions(raw: DataFrame) -> DataFrame:
    """Count of status changes between neighbouring readings of each pump.

    Text is compared exactly and NULL is a status of its own, equal to NULL.
    """
    series = number_series(_timed(raw), carry=(STATUS,), previous=(STATUS,))
    changes = series.where((F.col("pos") > 0) & ~F.col(f"prev_{STATUS}").eqNullSafe(F.col(STATUS)))
    return changes.groupBy(F.col(f"prev_{STATUS}").alias("from_status"), F.col(STATUS).alias("to_status")).agg(
        F.count(F.lit(1)).alias("count")
    )


def failure_starts(raw: DataFrame) -> DataFrame:
    """One row per failure start, with the reading after its run and the next ``NORMAL`` reading.

    Columns: ``row_id, pump_id, ts, pos, series_length`` and the structs
    ``run_end`` (first later reading not exactly ``BROKEN``: pos, ts, status)
    and ``next_normal`` (first later reading exactly ``NORMAL``: pos, ts).
    """
    series = number_series(
        _timed(raw),
        carry=(STATUS,),
        previous=(STATUS,),
        following={
            "run_end": (not_exactly(BROKEN), ("ts", STATUS)),
            "next_normal": (is_exactly(NORMAL), ("ts",)),
        },
    )
    starts = is_exactly(BROKEN) & ((F.col("pos") == 0) | not_exactly(BROKEN, F.col(f"prev_{STATUS}")))
    return series.where(starts).select(ROW_ID, PUMP_ID, "ts", "pos", "series_length", "run_end", "next_normal")


def failure_episodes(raw: DataFrame) -> DataFrame:
    """One row per failure: start, length of the break, start of recovery, return to normal.

    ``recovery_start`` is the time of the reading right after the break when it
    is exactly ``RECOVERING``; ``normal_again`` the time of the first later
    ``NORMAL`` reading; ``downtime_seconds`` the seconds between the break and
    that.  A break during recovery is a failure of its own.
    """
    starts = failure_starts(raw)
    run_end = F.col("run_end")
    return starts.select(
        F.col(ROW_ID).alias("first_row_id"),
        PUMP_ID,
        F.col("ts").alias("broken_start"),
        (F.coalesce(run_end["pos"], F.col("series_length")) - F.col("pos")).cast("long").alias("broken_rows"),
        F.when(is_exactly(RECOVERING, run_end[STATUS]), run_end["ts"]).alias("recovery_start"),
        F.col("next_normal")["ts"].alias("normal_again"),
        seconds_between(F.col("ts"), F.col("next_normal")["ts"]).alias("downtime_seconds"),
    )


def site_monthly_downtime(raw: DataFrame, pumps: DataFrame) -> DataFrame:
    """Failures and downtime per site and calendar month of the failure start.

    Failure episodes are computed per pump, then joined to the registry (one
    row per failure, so the join is no larger than the failure count);
    pumps missing from the registry or without a site form the NULL site.
    ``downtime_seconds`` sums the downtime of failures that returned to
    ``NORMAL``; ``open_failures`` counts those that did not.
    """
    episodes = failure_episodes(raw).select(
        PUMP_ID, F.trunc(F.to_date("broken_start"), "month").alias("month"), "downtime_seconds"
    )
    sites = pumps.select(PUMP_ID, normalise_site(F.col("site")).alias("site"))
    joined = episodes.join(sites, PUMP_ID, "left")
    return joined.groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_if(F.col("downtime_seconds").isNull()).alias("open_failures"),
        F.sum("downtime_seconds").alias("downtime_seconds"),
        F.avg("downtime_seconds").alias("mean_downtime_seconds"),
    )


def failures_by_month(raw: DataFrame) -> DataFrame:
    """Readings, ``BROKEN`` readings and failure starts per calendar month of the fleet."""
    month = F.trunc(F.to_date("ts"), "month")
    timed = _timed(raw).where(F.col("ts").isNotNull())
    monthly = timed.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(is_exactly(BROKEN)).alias("broken_readings")
    )
    started = failure_starts(raw).groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("failures"))
    return monthly.join(started, "month", "left").select(
        "month", "readings", "broken_readings", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")
    )


def pump_reliability(raw: DataFrame) -> DataFrame:
    """Per pump: readings, time covered, failures, BROKEN/RECOVERING readings, mean downtime.

    Every pump of the readings appears, registered or not; a failure's downtime
    runs to the next ``NORMAL`` reading, and failures without one are left out
    of the mean.
    """
    timed = _timed(raw)
    per_pump = timed.groupBy(PUMP_ID).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(is_exactly(BROKEN)).alias("broken_readings"),
        F.count_if(is_exactly(RECOVERING)).alias("recovering_readings"),
    )
    downtime = seconds_between(F.col("ts"), F.col("next_normal")["ts"])
    failures = failure_starts(raw).groupBy(PUMP_ID).agg(
        F.count(F.lit(1)).alias("failures"), F.avg(downtime).alias("mean_downtime_seconds")
    )
    return per_pump.join(failures, PUMP_ID, "left").select(
        PUMP_ID,
        "readings",
        "first_ts",
        "last_ts",
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        "broken_readings",
        "recovering_readings",
        "mean_downtime_seconds",
    )


def _near_failure_ids(raw: DataFrame, before: int, after: int) -> DataFrame:
    """Row ids of readings inside at least one failure frame, each once."""
    return _frames(raw, before, after).select(ROW_ID).distinct()


def sensor_failure_profile(raw: DataFrame, before: int = 30, after: int = 5) -> DataFrame:
    """Each sensor near failures against normal operation far from any failure.

    ``near`` readings are in at least one failure frame (any status);
    ``normal`` readings are exactly ``NORMAL``, timed, and in no frame.  Values
    are unfilled: NULL and NaN are skipped.  Only the thin series is numbered;
    the wide readings are scanned once, matched to the frame members by row
    id, and the values are aggregated in long form, one group per sensor,
    with map-side partial aggregation.  Row ids must be unique.
    """
    near_ids = written(_near_failure_ids(raw, before, after), "near-failures").withColumn("_near", F.lit(True))
    sensors = sensor_columns(raw.columns)
    wide = raw.select(ROW_ID, parse_reading_time(TIMESTAMP).alias("ts"), STATUS, *sensors).join(
        near_ids, ROW_ID, "left"
    )
    near = F.coalesce(F.col("_near"), F.lit(False))
    normal = is_exactly(NORMAL) & F.col("ts").isNotNull() & ~near
    flagged = wide.select(near.alias("_near"), normal.alias("_normal"), *sensors)
    long = flagged.unpivot(["_near", "_normal"], sensors, "sensor", "value")
    # One empty row per channel, so every sensor has a group even without values.
    every_sensor = raw.sparkSession.createDataFrame(
        [(False, False, s, None) for s in sensors], "_near boolean, _normal boolean, sensor string, value double"
    )
    value = F.when(~F.isnan("value"), F.col("value"))
    return long.unionByName(every_sensor).groupBy("sensor").agg(
        F.avg(F.when(F.col("_near"), value)).alias("near_mean"),
        F.avg(F.when(F.col("_normal"), value)).alias("normal_mean"),
        F.stddev_samp(F.when(F.col("_normal"), value)).alias("normal_stddev"),
    )


def failure_sensor_traces(raw: DataFrame, before: int = 30, after: int = 5) -> DataFrame:
    """Sensor values around every failure in long form, one row per (failure, offset, sensor).

    Raw values are kept, NULL and NaN included.  Frames are built on the thin
    series and joined to the wide readings by row id (which must be unique);
    ``unpivot`` then turns each frame member into one row per sensor.
    """
    frames = written(_frames(raw, before, after).select("failure_row_id", "row_offset", ROW_ID), "failure-frames")
    sensors = sensor_columns(raw.columns)
    values = raw.select(ROW_ID, *sensors)
    joined = frames.join(values, ROW_ID)
    return joined.unpivot(["failure_row_id", "row_offset", ROW_ID], sensors, "sensor", "value")


def _missing_mask(sensors: list[str]) -> F.Column:
    """One bit per channel, set where it reports nothing (NULL or NaN)."""
    bits = [F.when(F.col(s).isNull() | F.isnan(s), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, s in enumerate(sensors)]
    return functools.reduce(lambda a, b: a.bitwiseOR(b), bits)


def dropout_runs(raw: DataFrame, sensors: list[str], daily: bool = False) -> DataFrame:
    """Runs of readings in which a channel reports nothing, along each pump's series or, if ``daily``, each day's.

    Returns ``series`` (a struct of ``pump_id`` and, if ``daily``, ``date``),
    ``sensor``, ``dropout_start``, ``resumed_at`` and ``readings``.  The
    readings are numbered once, with the missing channels as bits of one
    number; only bits that change from one reading to the next become rows,
    the starts and ends of runs.  Both steps use the block-bounded numbering of
    the pump series, so neither a hot pump nor a flapping channel lands in one
    task.
    """
    ts = parse_reading_time(TIMESTAMP)
    series = F.struct(PUMP_ID, F.to_date(ts).alias("date")) if daily else F.struct(PUMP_ID)
    timed = raw.select(series.alias("series"), ts.alias("ts"), ROW_ID, _missing_mask(sensors).alias("_mask"))
    numbered = number_series(timed, carry=("_mask",), previous=("_mask",), key="series")
    changed = F.col("_mask").bitwiseXOR(F.coalesce("prev__mask", F.lit(0).cast("long")))
    channels = F.array(*[
        F.when(changed.bitwiseAND(F.lit(1 << i)) != 0, F.struct(
            F.lit(name).alias("sensor"), (F.col("_mask").bitwiseAND(F.lit(1 << i)) != 0).alias("missing")
        ))
        for i, name in enumerate(sensors)
    ])
    changes = numbered.where(changed != 0).select(
        "series", "ts", ROW_ID, F.col("pos").alias("_at"), F.col("series_length").alias("_length"),
        F.explode(F.array_compact(channels)).alias("_change"),
    ).select(
        F.struct("series", "_change.sensor").alias("_channel"), "ts", ROW_ID, "_at", "_length",
        F.col("_change.missing").alias("_missing"),
    )
    runs = number_series(
        changes, carry=("_at", "_length", "_missing"), following={"_back": (~F.col("_missing"), ("ts", "_at"))}, key="_channel"
    ).where("_missing")
    return runs.select(
        "_channel.series",
        "_channel.sensor",
        F.col("ts").alias("dropout_start"),
        F.col("_back.ts").alias("resumed_at"),
        (F.coalesce("_back._at", "_length") - F.col("_at")).cast("long").alias("readings"),
    )


def sensor_dropouts(raw: DataFrame) -> DataFrame:
    """Runs of consecutive readings in which a sensor channel reports nothing.

    Per pump and sensor, along the pump's series: a run starts at a reading
    whose value is NULL or NaN and whose predecessor had a value (or is first),
    and lasts until the next reading with a value.  ``dropout_start`` is the
    time of its first reading, ``resumed_at`` the time of the reading that
    ends it (NULL if the channel never comes back), ``readings`` how many
    readings it spans and ``seconds`` from start to resumption.
    """
    return dropout_runs(raw, sensor_columns(raw.columns)).select(
        F.col(f"series.{PUMP_ID}"),
        "sensor",
        "dropout_start",
        "resumed_at",
        "readings",
        seconds_between("dropout_start", "resumed_at").alias("seconds"),
    )


def reading_gaps(raw: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Logger outages: consecutive distinct reading times of a pump more than a minute apart."""
    stamps = raw.select(PUMP_ID, parse_reading_time(TIMESTAMP).alias("ts")).where(F.col("ts").isNotNull()).distinct()
    series = number_series(stamps, previous=("ts",), order=("ts",))
    gap = seconds_between(F.col("prev_ts"), F.col("ts"))
    return series.where((F.col("pos") > 0) & (gap > threshold_seconds)).select(
        PUMP_ID, F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), gap.alias("gap_seconds")
    )


_TS = READING_TIME_SQL.format(col='"timestamp"')

# The numbered series of every pump, as a DuckDB SQL common table expression.
_SERIES_CTE = f"""
WITH t AS (SELECT *, {_TS} AS ts FROM pump_readings),
s AS (
    SELECT *, row_number() OVER (PARTITION BY pump_id ORDER BY ts, row_id) - 1 AS pos,
        lag(machine_status) OVER (PARTITION BY pump_id ORDER BY ts, row_id) AS prev_status,
        count(*) OVER (PARTITION BY pump_id) AS series_length
    FROM t WHERE ts IS NOT NULL)
"""


def _frames_sql(before: int, after: int, where: str = "") -> str:
    return f"""{_SERIES_CTE},
f AS (SELECT pump_id, row_id AS failure_row_id, pos AS fpos FROM s WHERE machine_status = 'BROKEN'),
o AS (SELECT f.*, CAST(unnest(generate_series({-before}, {after})) AS INTEGER) AS row_offset FROM f)
SELECT o.failure_row_id, o.row_offset, s.row_id, s.pump_id, s.ts AS "timestamp", s.machine_status
FROM o JOIN s ON s.pump_id = o.pump_id AND s.pos = o.fpos + o.row_offset {where}
"""


# Readings from five places before each BROKEN reading up to it, as DuckDB SQL.
FAILURE_LEAD_UP_SQL = _frames_sql(5, 0)

# Non-NORMAL readings from thirty before to five after each BROKEN reading, as DuckDB SQL.
FAILURE_CONTEXT_SQL = _frames_sql(30, 5, "WHERE s.machine_status IS DISTINCT FROM 'NORMAL'")

# Status changes between neighbouring readings, as DuckDB SQL.
STATUS_TRANSITIONS_SQL = f"""{_SERIES_CTE}
SELECT prev_status AS from_status, machine_status AS to_status, count(*)::BIGINT AS count
FROM s WHERE pos > 0 AND prev_status IS DISTINCT FROM machine_status GROUP BY 1, 2
"""

_STARTS_CTE = f"""{_SERIES_CTE},
st AS (SELECT * FROM s WHERE machine_status = 'BROKEN' AND (pos = 0 OR prev_status IS DISTINCT FROM 'BROKEN')),
ep AS (
    SELECT st.row_id, st.pump_id, st.ts, st.pos, st.series_length,
        (SELECT min(x.pos) FROM s x WHERE x.pump_id = st.pump_id AND x.pos > st.pos
            AND x.machine_status IS DISTINCT FROM 'BROKEN') AS end_pos,
        (SELECT min(x.ts) FROM s x WHERE x.pump_id = st.pump_id AND x.pos > st.pos
            AND x.machine_status = 'NORMAL') AS normal_again
    FROM st)
"""

# One row per failure with its break length, recovery start and return to normal, as DuckDB SQL.
FAILURE_EPISODES_SQL = f"""{_STARTS_CTE}
SELECT ep.row_id AS first_row_id, ep.pump_id, ep.ts AS broken_start,
    (coalesce(ep.end_pos, ep.series_length) - ep.pos)::BIGINT AS broken_rows,
    CASE WHEN e.machine_status = 'RECOVERING' THEN e.ts END AS recovery_start,
    ep.normal_again,
    (epoch_us(ep.normal_again) - epoch_us(ep.ts)) / 1e6 AS downtime_seconds
FROM ep LEFT JOIN s e ON e.pump_id = ep.pump_id AND e.pos = ep.end_pos
"""

# Readings, BROKEN readings and failure starts per month, as DuckDB SQL.
FAILURES_BY_MONTH_SQL = f"""{_STARTS_CTE},
m AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*)::BIGINT AS readings,
        count(*) FILTER (WHERE machine_status = 'BROKEN')::BIGINT AS broken_readings
      FROM t WHERE ts IS NOT NULL GROUP BY 1),
fm AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS failures FROM st GROUP BY 1)
SELECT m.month, m.readings, m.broken_readings, coalesce(fm.failures, 0)::BIGINT AS failures
FROM m LEFT JOIN fm USING (month)
"""

# Per-pump readings, time span, failures and mean downtime, as DuckDB SQL.
PUMP_RELIABILITY_SQL = f"""{_STARTS_CTE},
p AS (SELECT pump_id, count(*)::BIGINT AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
        count(*) FILTER (WHERE machine_status = 'BROKEN')::BIGINT AS broken_readings,
        count(*) FILTER (WHERE machine_status = 'RECOVERING')::BIGINT AS recovering_readings
      FROM t GROUP BY pump_id),
f AS (SELECT pump_id, count(*) AS failures,
        avg((epoch_us(normal_again) - epoch_us(ts)) / 1e6) AS mean_downtime_seconds
      FROM ep GROUP BY pump_id)
SELECT p.pump_id, p.readings, p.first_ts, p.last_ts, coalesce(f.failures, 0)::BIGINT AS failures,
    p.broken_readings, p.recovering_readings, f.mean_downtime_seconds
FROM p LEFT JOIN f USING (pump_id)
"""

_NEAR_CTE = f"""{_SERIES_CTE},
f AS (SELECT pump_id, pos AS fpos FROM s WHERE machine_status = 'BROKEN'),
near AS (SELECT DISTINCT s.row_id FROM f JOIN s ON s.pump_id = f.pump_id AND s.pos BETWEEN f.fpos - 30 AND f.fpos + 5),
w AS (SELECT t.*, n.row_id IS NOT NULL AS is_near,
        n.row_id IS NULL AND t.machine_status = 'NORMAL' AND t.ts IS NOT NULL AS is_normal
      FROM t LEFT JOIN near n USING (row_id))
"""

# Mean of each sensor near failures against mean and deviation in normal operation, as DuckDB SQL.
SENSOR_FAILURE_PROFILE_SQL = _NEAR_CTE + " UNION ALL ".join(
    f"SELECT '{s}' AS sensor, "
    f"avg(CASE WHEN is_near AND NOT isnan({s}) THEN {s} END) AS near_mean, "
    f"avg(CASE WHEN is_normal AND NOT isnan({s}) THEN {s} END) AS normal_mean, "
    f"stddev_samp(CASE WHEN is_normal AND NOT isnan({s}) THEN {s} END) AS normal_stddev FROM w"
    for s in SENSORS
)

# Raw sensor values around every failure, one row per (failure, offset, sensor), as DuckDB SQL.
FAILURE_SENSOR_TRACES_SQL = f"""
WITH fr AS ({_frames_sql(30, 5)})
SELECT fr.failure_row_id, fr.row_offset, fr.row_id, u.sensor, u.value
FROM fr JOIN ((SELECT row_id, {", ".join(SENSORS)} FROM pump_readings)
              UNPIVOT INCLUDE NULLS (value FOR sensor IN ({", ".join(SENSORS)}))) u USING (row_id)
"""

# Consecutive distinct times of a pump more than a minute apart, as DuckDB SQL.
READING_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT pump_id, {_TS} AS ts FROM pump_readings),
g AS (SELECT pump_id, lag(ts) OVER (PARTITION BY pump_id ORDER BY ts) AS gap_start, ts AS gap_end
      FROM d WHERE ts IS NOT NULL)
SELECT pump_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 60
"""

# Failures and downtime per normalised site and month, as DuckDB SQL.
SITE_MONTHLY_DOWNTIME_SQL = f"""WITH e AS ({FAILURE_EPISODES_SQL})
SELECT upper(trim(p.site)) AS site, CAST(date_trunc('month', e.broken_start) AS DATE) AS month,
    count(*)::BIGINT AS failures, count(*) FILTER (WHERE e.downtime_seconds IS NULL)::BIGINT AS open_failures,
    sum(e.downtime_seconds) AS downtime_seconds, avg(e.downtime_seconds) AS mean_downtime_seconds
FROM e LEFT JOIN pumps p ON e.pump_id = p.pump_id GROUP BY 1, 2
"""

# Runs of missing values per pump and sensor along the series, as DuckDB SQL.
SENSOR_DROPOUTS_SQL = f"""
WITH t AS (SELECT row_id, pump_id, {_TS} AS ts, {", ".join(SENSORS)} FROM pump_readings),
l AS (SELECT row_id, pump_id, ts, sensor, value IS NULL OR isnan(value) AS missing
      FROM (SELECT * FROM t WHERE ts IS NOT NULL) UNPIVOT INCLUDE NULLS (value FOR sensor IN ({", ".join(SENSORS)}))),
s AS (SELECT *, row_number() OVER w - 1 AS pos, lag(missing) OVER w AS prev_missing,
          count(*) OVER (PARTITION BY pump_id, sensor) AS n
      FROM l WINDOW w AS (PARTITION BY pump_id, sensor ORDER BY ts, row_id)),
st AS (SELECT * FROM s WHERE missing AND (pos = 0 OR NOT prev_missing)),
nx AS (SELECT st.pump_id, st.sensor, st.ts, st.pos, st.n,
          (SELECT min(x.pos) FROM s x WHERE x.pump_id = st.pump_id AND x.sensor = st.sensor
              AND x.pos > st.pos AND NOT x.missing) AS back_pos
       FROM st)
SELECT nx.pump_id, nx.sensor, nx.ts AS dropout_start, b.ts AS resumed_at,
    (coalesce(nx.back_pos, nx.n) - nx.pos)::BIGINT AS readings,
    (epoch_us(b.ts) - epoch_us(nx.ts)) / 1e6 AS seconds
FROM nx LEFT JOIN s b ON b.pump_id = nx.pump_id AND b.sensor = nx.sensor AND b.pos = nx.back_pos
"""
