"""Profiling of raw readings: shape, column completeness, labels, time span.

Each profile is one aggregation pass with map-side combining; per-column
results are computed as one wide row and turned into one row per column with
``stack``, so the table is scanned once however many columns it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from machine_health.functions.status import is_exactly
from machine_health.functions.timestamps import READING_TIME_SQL, parse_reading_time
from machine_health.schema import RECOVERING, ROW_ID, SENSORS, STATUS, TIMESTAMP, sensor_columns


def _present(df: DataFrame, name: str) -> F.Column:
    """A value is present when it is not NULL and, for floating columns, not NaN."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _presence(raw: DataFrame, names: list[str], key: str) -> DataFrame:
    """Per column: present values and the row count, in one aggregation pass.

    A ``count_if`` per column runs as one code-generated aggregate with
    map-side combining; the one-row result is then turned into one row per
    column with ``inline``.
    """
    wide = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_present(raw, c)).alias(f"present_{i}") for i, c in enumerate(names)],
    )
    rows = [
        F.struct(F.lit(n).alias(key), F.col(f"present_{i}").alias("present"), F.col("rows").alias("rows"))
        for i, n in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*rows)))


def readings_shape(raw: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_columns`` (columns other than the row index)."""
    n_columns = len([c for c in raw.columns if c != ROW_ID])
    return raw.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(n_columns).cast("int").alias("n_columns"))


def shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_columns``, not counting the row index."""
    return readings_shape(df)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column except the index: type, present values and missing percentage."""
    return column_profile(df)


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column except the index: Spark SQL type, present values and missing percentage."""
    names = [c for c in raw.columns if c != ROW_ID]
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    type_of = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(types[n]))])
    counts = _presence(raw, names, "column_name")
    return counts.select(
        "column_name",
        type_of[F.col("column_name")].alias("data_type"),
        F.col("present").alias("non_null"),
        F.try_divide((F.col("rows") - F.col("present")) * F.lit(100.0), F.col("rows")).alias("missing_pct"),
    )


def status_counts(raw: DataFrame) -> DataFrame:
    """Rows per exact non-NULL status text, most frequent first."""
    return (
        raw.where(F.col(STATUS).isNotNull())
        .groupBy(STATUS)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), STATUS)
    )


def status_share(raw: DataFrame) -> DataFrame:
    """Percentage of rows per exact status over rows that have a status.

    The total is a scalar subquery, so labels are never gathered in one task.
    """
    labelled = raw.where(F.col(STATUS).isNotNull())
    counts = labelled.groupBy(STATUS).agg(F.count(F.lit(1)).alias("count"))
    total = labelled.agg(F.count(F.lit(1))).scalar()
    return counts.select(STATUS, (F.col("count") * F.lit(100.0) / total).alias("pct")).orderBy(F.desc("pct"), STATUS)


def time_range(raw: DataFrame) -> DataFrame:
    """First and last parsable reading time and the whole seconds between them."""
    ts = parse_reading_time(TIMESTAMP)
    span = raw.agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    return span.select(
        "first_ts",
        "last_ts",
        F.timestamp_diff("SECOND", F.col("first_ts"), F.col("last_ts")).cast("long").alias("span_seconds"),
    )


def status_dates(raw: DataFrame, status: str = RECOVERING) -> DataFrame:
    """Distinct calendar days with at least one reading of exactly ``status``, in order."""
    ts = parse_reading_time(TIMESTAMP)
    return (
        raw.where(is_exactly(status))
        .select(F.to_date(ts).alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
        .orderBy("date")
    )


def preview(df: DataFrame, n: int, order_by=(ROW_ID,)) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order; Spark runs it as a per-task top-n, not a full sort."""
    return df.orderBy(*order_by).limit(n)


def readings_preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` readings with the smallest row index, in index order."""
    return preview(raw, n, (ROW_ID,))


def dead_sensors(raw: DataFrame) -> DataFrame:
    """Sensor channels in which every row is NULL or NaN, with the table's row count."""
    counts = _presence(raw, sensor_columns(raw.columns), "sensor")
    return counts.where(F.col("present") == 0).select("sensor", "rows")


def sensor_quantiles_approx(raw: DataFrame, quantiles=(0.01, 0.5, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of every sensor with at least one real value.

    Values are turned into (sensor, value) pairs and grouped by sensor;
    ``percentile_approx`` keeps a mergeable quantile sketch per task and
    group, so no value is sorted or shuffled, and its rank error is at most
    ``n / accuracy``.  NaN is excluded (Spark orders it above every number).
    ``n_values`` is exact.
    """
    sensors = sensor_columns(raw.columns)
    long = raw.select(*sensors).unpivot([], sensors, "sensor", "value").where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    stats = long.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n_values"), F.percentile_approx("value", qs, accuracy).alias("q")
    )
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return stats.select("sensor", "n_values", *[F.col("q")[i].alias(name) for i, name in enumerate(names)])


def _hash_input(df: DataFrame, name: str) -> F.Column:
    """A column as hashed for grouping: -0.0 and 0.0 hash alike, as they group alike."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def content_hashes(raw: DataFrame, skip: tuple[str, ...]) -> list[F.Column]:
    """Two 64-bit hashes, with different seeds, of all columns but those in ``skip``."""
    # xxhash64 skips NULL, so each column also contributes whether it is NULL.
    values = [v for c in raw.columns if c not in skip for v in (F.col(c).isNull(), _hash_input(raw, c))]
    return [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]


def duplicate_readings(raw: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but the row index.

    NULL equals NULL and NaN equals NaN, as in Spark grouping.  One scan groups
    the rows by pump, time text, status and two 64-bit hashes of all other
    columns with different seeds, so the sensor values never cross the network
    and a block exported many times is collapsed before the shuffle.
    """
    named = ("pump_id", TIMESTAMP, STATUS)
    hashes = [h.alias(f"_hash_{k}") for k, h in enumerate(content_hashes(raw, (ROW_ID, *named)), 1)]
    groups = raw.select(ROW_ID, *named, *hashes).groupBy(*named, "_hash_1", "_hash_2").agg(
        F.min(ROW_ID).alias("first_row_id"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select("first_row_id", *named, "copies")


_TS = READING_TIME_SQL.format(col='"timestamp"')

# Row and data-column count of the raw readings, as DuckDB SQL.
READINGS_SHAPE_SQL = f"SELECT count(*)::BIGINT AS n_rows, CAST({len(SENSORS) + 3} AS INTEGER) AS n_columns FROM pump_readings"

def _present_sql(column: str, kind: str) -> str:
    return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END" if kind == "double" else column


_PROFILED = [("pump_id", "pump_id", "bigint"), ("timestamp", '"timestamp"', "string")]
_PROFILED += [(s, s, "double") for s in SENSORS] + [("machine_status", "machine_status", "string")]

# Per-column type, present values and missing percentage, as DuckDB SQL.
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{kind}' AS data_type, count({_present_sql(ref, kind)})::BIGINT AS non_null, "
    f"(count(*) - count({_present_sql(ref, kind)})) * 100.0 / count(*) AS missing_pct FROM pump_readings"
    for name, ref, kind in _PROFILED
)

# Rows per exact non-NULL status, most frequent first, as DuckDB SQL.
STATUS_COUNTS_SQL = """
SELECT machine_status, count(*)::BIGINT AS count FROM pump_readings
WHERE machine_status IS NOT NULL GROUP BY 1 ORDER BY count DESC, machine_status
"""

# Share of rows per exact non-NULL status, as DuckDB SQL.
STATUS_SHARE_SQL = """
SELECT machine_status, count(*) * 100.0 / sum(count(*)) OVER () AS pct FROM pump_readings
WHERE machine_status IS NOT NULL GROUP BY 1 ORDER BY pct DESC, machine_status
"""

# First and last parsable time and whole seconds between, as DuckDB SQL.
TIME_RANGE_SQL = f"""
SELECT min(ts) AS first_ts, max(ts) AS last_ts,
    CAST(floor(epoch_us(max(ts)) / 1e6 - epoch_us(min(ts)) / 1e6) AS BIGINT) AS span_seconds
FROM (SELECT {_TS} AS ts FROM pump_readings)
"""

# Days with a RECOVERING reading, as DuckDB SQL.
RECOVERING_DATES_SQL = f"""
SELECT DISTINCT CAST({_TS} AS DATE) AS date FROM pump_readings
WHERE machine_status = 'RECOVERING' AND {_TS} IS NOT NULL ORDER BY date
"""

# First five readings in file order, as DuckDB SQL.
READINGS_PREVIEW_SQL = "SELECT * FROM pump_readings ORDER BY row_id LIMIT 5"

# Channels with no real value, as DuckDB SQL.
DEAD_SENSORS_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS sensor, count(*)::BIGINT AS rows FROM pump_readings HAVING count(CASE WHEN isnan({s}) THEN NULL ELSE {s} END) = 0"
    for s in SENSORS
)

# Groups of rows equal in all columns but row_id, as DuckDB SQL.
DUPLICATE_READINGS_SQL = f"""
SELECT min(row_id) AS first_row_id, pump_id, "timestamp", machine_status, count(*)::BIGINT AS copies
FROM pump_readings GROUP BY pump_id, "timestamp", machine_status, {", ".join(SENSORS)}
HAVING count(*) >= 2
"""
