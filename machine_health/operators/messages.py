"""JSON messages: encoding readings, decoding the log, alerts and quarantine.

Every function here is a native column expression over the message log, so
the same code runs on a batch DataFrame and inside a streaming query.

A payload is *valid* when it is a JSON object; bare ``NaN`` and ``Infinity``
tokens count as numbers, as the producer writes them.  Validity is decided by
a parse that keeps no fields (the parser still checks the whole text), and
values come from a second, typed parse with partial results, so a malformed
sensor value only nulls that one field and never invalidates a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from machine_health.functions.status import is_exactly
from machine_health.functions.timestamps import READING_TIME_SQL, parse_reading_time, seconds_between
from machine_health.schema import ALERT_PREFIX, BROKEN, PUMP_ID, ROW_ID, SENSORS, STATUS, TIMESTAMP

_CORRUPT = "_corrupt_record"
_PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT, "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"
}

# The fields of a reading payload, with the types the lake stores them as.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(PUMP_ID, T.LongType()),
        T.StructField(TIMESTAMP, T.StringType()),
        T.StructField(STATUS, T.StringType()),
        *[T.StructField(s, T.DoubleType()) for s in SENSORS],
    ]
)
_HEADER_SCHEMA = T.StructType(PAYLOAD_SCHEMA.fields[:3])


def encode_messages(raw: DataFrame) -> DataFrame:
    """One JSON message per reading: ``row_id`` and ``value``.

    The object holds ``pump_id``, the timestamp and status text unchanged, and
    every sensor (``sensor_15`` too).  NULL is written as JSON ``null`` and NaN
    as the text ``"NaN"``; nothing is filled or trimmed, and the row index is
    not part of the payload.
    """
    fields = [c for c in raw.columns if c != ROW_ID]
    payload = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    return raw.select(ROW_ID, payload.alias("value"))


def is_json_object(value: Column | str = "value") -> Column:
    """True when the text is a JSON object (bare NaN/Infinity allowed); false for NULL or empty."""
    col = F.col(value) if isinstance(value, str) else value
    anything = T.StructType([T.StructField("_", T.StringType())])
    # The parser stops at the end of the first value.  In a list, text behind it
    # shows up as more items; as a member, it breaks the object around it.
    items = F.from_json(_strict(F.concat(F.lit("["), col, F.lit("]"))), T.ArrayType(anything), _PARSE_OPTIONS)
    member = T.StructType([T.StructField("v", anything), T.StructField(_CORRUPT, T.StringType())])
    whole = F.from_json(_strict(F.concat(F.lit('{"v": '), col, F.lit("}"))), member, _PARSE_OPTIONS)
    one = (F.size(items) == 1) & items[0].isNotNull()
    return F.coalesce(one & whole["v"].isNotNull() & whole[_CORRUPT].isNull(), F.lit(False))


def parse_payload(value: Column | str = "value", schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Typed fields of a payload; a field of the wrong type becomes NULL on its own."""
    col = F.col(value) if isinstance(value, str) else value
    return F.from_json(col, schema, {"allowNonNumericNumbers": "true"})


def _strict(col: Column) -> Column:
    """JSON inside an object or a list, with NaN, Infinity and -Infinity replaced by null; no other such token is a number."""
    return F.regexp_replace(col, r"([:,\[]\s*)(NaN|-?Infinity)(?=\s*[,}\]])", "$1null")


def quarantine_reason(value: Column | str = "value") -> Column:
    """Why a payload is not a JSON object: ``empty``, ``not_object`` or ``malformed``.

    NULL for valid payloads.  ``empty`` is NULL, empty or white-space-only
    text; ``not_object`` is valid JSON of another kind (null, array, number,
    string, boolean); anything else, truncated payloads included, is
    ``malformed``.
    """
    col = F.col(value) if isinstance(value, str) else value
    # Both forms, as text behind the value can close only one of them.
    in_list = F.try_parse_json(_strict(F.concat(F.lit("["), col, F.lit("]"))))
    in_object = F.try_parse_json(_strict(F.concat(F.lit('{"v": '), col, F.lit("}"))))
    return (
        F.when(is_json_object(col), F.lit(None).cast("string"))
        .when(col.isNull() | col.rlike(r"^\s*$"), F.lit("empty"))
        .when(~col.rlike(r"^\s*\{") & in_list.isNotNull() & in_object.isNotNull(), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def decode_messages(log: DataFrame, on_error: str = "keep", sensors=()) -> DataFrame:
    """Pump, timestamp text and status of every message, marking invalid payloads.

    ``valid`` is false for payloads that are not JSON objects; their fields are
    NULL and the job goes on.  For valid ones ``timestamp`` and
    ``machine_status`` are the payload text, or ``''`` when absent or JSON
    null, and ``pump_id`` is NULL unless the payload holds an integer.  With
    ``on_error="fail"`` the first invalid payload stops the job instead.
    ``sensors`` names channels to decode as well, as doubles; by default none
    are, so a malformed sensor value never matters.
    """
    valid = is_json_object("value")
    if on_error == "fail":
        valid = F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("payload is not a JSON object, msg_id "), F.col("msg_id").cast("string")))
        ).cast("boolean")
    elif on_error != "keep":
        raise ValueError(f"on_error must be 'keep' or 'fail', not {on_error!r}")
    schema = T.StructType(_HEADER_SCHEMA.fields + [T.StructField(s, T.DoubleType()) for s in sensors])
    head = parse_payload("value", schema)
    return log.select(
        "msg_id",
        valid.alias("valid"),
        F.when(valid, head[PUMP_ID]).alias(PUMP_ID),
        F.when(valid, F.coalesce(head[TIMESTAMP], F.lit(""))).alias(TIMESTAMP),
        F.when(valid, F.coalesce(head[STATUS], F.lit(""))).alias(STATUS),
        *[F.when(valid, head[s]).alias(s) for s in sensors],
    )


def failure_alerts(log: DataFrame, prefix: str = ALERT_PREFIX) -> DataFrame:
    """One alert per valid message whose status is exactly ``BROKEN``.

    The alert text is ``prefix`` followed by the payload's own timestamp text,
    which is never parsed.  Duplicates alert again and late messages alert
    like any other; invalid payloads give nothing.
    """
    decoded = decode_messages(log).where(F.col("valid") & is_exactly(BROKEN))
    return decoded.select(
        "msg_id", PUMP_ID, TIMESTAMP, STATUS, F.concat(F.lit(prefix), F.col(TIMESTAMP)).alias("alert")
    )


def quarantined_messages(log: DataFrame) -> DataFrame:
    """Messages whose payload is not a JSON object, unchanged, with the reason."""
    reason = quarantine_reason("value")
    return log.select("msg_id", "received_at", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def decode_readings(log: DataFrame) -> DataFrame:
    """Valid messages decoded into readings for the lake, with ``date`` last.

    ``timestamp`` is parsed (NULL when absent or unparsable), the status is the
    payload text (NULL when absent), sensors are doubles with NaN kept and NULL
    for anything that is not a number.  Extra keys are ignored; nothing is
    filled.
    """
    payload = parse_payload("value")
    ts = parse_reading_time(payload[TIMESTAMP])
    return log.where(is_json_object("value")).select(
        "msg_id",
        payload[PUMP_ID].alias(PUMP_ID),
        ts.alias(TIMESTAMP),
        payload[STATUS].alias(STATUS),
        *[payload[s].alias(s) for s in SENSORS],
        F.to_date(ts).alias("date"),
    )


def message_status_stats(log: DataFrame) -> DataFrame:
    """Valid messages as (date, status) pairs, for the daily statistics of the stream."""
    payload = parse_payload("value", _HEADER_SCHEMA)
    return log.where(is_json_object("value")).select(
        F.to_date(parse_reading_time(payload[TIMESTAMP])).alias("date"), payload[STATUS].alias(STATUS)
    )


def latest_statuses(log: DataFrame) -> DataFrame:
    """Per pump: its latest reading time and status, its messages and when the last arrived.

    Valid messages with a pump and a reading time count.  The latest is the one
    with the highest reading time, then ``msg_id``, whenever it arrived.
    """
    head = parse_payload("value", _HEADER_SCHEMA)
    sent = log.where(is_json_object("value")).select(
        head[PUMP_ID].alias(PUMP_ID), parse_reading_time(head[TIMESTAMP]).alias("reading_time"),
        "msg_id", head[STATUS].alias(STATUS), "received_at",
    )
    groups = sent.where(F.col(PUMP_ID).isNotNull() & F.col("reading_time").isNotNull()).groupBy(PUMP_ID).agg(
        F.max(F.struct("reading_time", "msg_id", STATUS)).alias("_latest"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("messages"),
    )
    latest = F.col("_latest")
    return groups.select(PUMP_ID, latest[STATUS].alias(STATUS), latest["reading_time"].alias("reading_time"), "last_received_at", "messages")


def with_registered_pumps(statuses: DataFrame, pumps: DataFrame) -> DataFrame:
    """Latest statuses with the asset tag, and a row of no messages for every silent pump."""
    registry = pumps.groupBy(PUMP_ID).agg(F.min("asset_tag").alias("asset_tag"))
    return statuses.join(registry, PUMP_ID, "full").select(
        PUMP_ID, "asset_tag", STATUS, "reading_time", "last_received_at", F.coalesce("messages", F.lit(0)).alias("messages")
    )


def message_retry_groups(log: DataFrame, within_seconds: int = 10) -> DataFrame:
    """Producer retries: the same payload again within seconds under a new ``msg_id``.

    Valid messages with equal text form a group as long as each follows the
    one before by at most ``within_seconds``.  One row per group of two or
    more: ``msg_ids`` in order of arrival, the first of them, their number, the
    seconds from first to last, and how many alerts were repeats.  Messages are
    grouped by a SHA-256 digest, so payloads are not shuffled.
    """
    head = parse_payload("value", _HEADER_SCHEMA)
    sent = log.where(is_json_object("value")).select(
        F.sha2("value", 256).alias("payload"),
        "received_at",
        "msg_id",
        head[PUMP_ID].alias(PUMP_ID),
        F.coalesce(is_exactly(BROKEN, head[STATUS]), F.lit(False)).alias("_alerts"),
    )
    groups = sent.groupBy("payload", F.session_window("received_at", f"{within_seconds} seconds")).agg(
        F.array_sort(F.collect_list(F.struct("received_at", "msg_id"))).alias("_sent"),
        F.first(PUMP_ID).alias(PUMP_ID),
        F.first("_alerts").alias("_alerts"),
    )
    copies = F.size("_sent").cast("long")
    return groups.where(copies > 1).select(
        F.col("_sent")[0]["msg_id"].alias("first_msg_id"),
        F.col("_sent.msg_id").alias("msg_ids"),
        copies.alias("copies"),
        PUMP_ID,
        seconds_between(F.col("_sent")[0]["received_at"], F.element_at("_sent", -1)["received_at"]).alias("delay_seconds"),
        F.when(F.col("_alerts"), copies - 1).otherwise(F.lit(0)).cast("long").alias("repeated_alerts"),
    )


# Bare NaN and Infinity tokens replaced by null so that a strict JSON parser accepts the payload.
_LENIENT_SQL = r"""CASE WHEN regexp_full_match(value, '\s*(NaN|-?Infinity)\s*') THEN 'null'
    ELSE regexp_replace(value, '([:,\[]\s*)(NaN|-?Infinity)(\s*[,}\]])', '\1null\3', 'g') END"""

# Decoded pump, timestamp text and status per message, as DuckDB SQL.
DECODE_MESSAGES_SQL = f"""
WITH m AS (SELECT msg_id, {_LENIENT_SQL} AS v FROM pump_messages),
k AS (SELECT msg_id, v, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END, false) AS valid FROM m)
SELECT msg_id, valid,
    CASE WHEN valid AND json_type(v, '$.pump_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.pump_id') AS BIGINT) END AS pump_id,
    CASE WHEN valid THEN coalesce(json_extract_string(v, '$.timestamp'), '') END AS "timestamp",
    CASE WHEN valid THEN coalesce(json_extract_string(v, '$.machine_status'), '') END AS machine_status
FROM k
"""

# Alerts for valid messages with status exactly BROKEN, as DuckDB SQL.
FAILURE_ALERTS_SQL = f"""
WITH d AS ({DECODE_MESSAGES_SQL})
SELECT msg_id, pump_id, "timestamp", machine_status, '{ALERT_PREFIX}' || "timestamp" AS alert
FROM d WHERE valid AND machine_status = 'BROKEN'
"""

# Messages that are not JSON objects, with the reason, as DuckDB SQL.
MESSAGE_QUARANTINE_SQL = f"""
WITH m AS (SELECT msg_id, received_at, value, {_LENIENT_SQL} AS v FROM pump_messages)
SELECT msg_id, received_at, value,
    CASE WHEN value IS NULL OR regexp_full_match(value, '\\s*') THEN 'empty'
         WHEN json_valid(v) THEN 'not_object' ELSE 'malformed' END AS reason
FROM m WHERE NOT coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END, false)
"""

# Bare NaN and Infinity tokens turned into their quoted text, which a typed parse reads back as numbers.
_QUOTED_SPECIALS_SQL = r"""regexp_replace(value, '([:,\[]\s*)(-?Infinity|NaN)(\s*[,}\]])', '\1"\2"\3', 'g')"""


def _sensor_sql(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE WHEN json_type(v, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(v, {path}) AS DOUBLE) "
        f"WHEN json_type(v, {path}) = 'VARCHAR' AND json_extract_string(v, {path}) IN ('NaN', 'Infinity', '-Infinity') "
        f"THEN CAST(json_extract_string(v, {path}) AS DOUBLE) END AS {name}"
    )


_VALID_OBJECTS_SQL = f"""
WITH m AS (SELECT msg_id, {_QUOTED_SPECIALS_SQL} AS v FROM pump_messages),
k AS (SELECT msg_id, v FROM m WHERE coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END, false)),
p AS (SELECT *, {READING_TIME_SQL.format(col="json_extract_string(v, '$.timestamp')")} AS ts FROM k)
"""

# Valid messages decoded into lake readings, as DuckDB SQL.
LAKE_READINGS_SQL = f"""{_VALID_OBJECTS_SQL}
SELECT msg_id,
    CASE WHEN json_type(v, '$.pump_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.pump_id') AS BIGINT) END AS pump_id,
    ts AS "timestamp", json_extract_string(v, '$.machine_status') AS machine_status,
    {", ".join(_sensor_sql(s) for s in SENSORS)},
    CAST(ts AS DATE) AS date
FROM p
"""

# Daily statistics over valid messages, as DuckDB SQL.
STREAM_DAILY_STATUS_COUNTS_SQL = f"""{_VALID_OBJECTS_SQL},
q AS (SELECT CAST(ts AS DATE) AS date, json_extract_string(v, '$.machine_status') AS machine_status FROM p)
SELECT date, machine_status, count(*)::BIGINT AS count,
    count(*) FILTER (WHERE machine_status IS DISTINCT FROM 'NORMAL')::BIGINT AS anomaly_count,
    (count(*) FILTER (WHERE machine_status IS DISTINCT FROM 'NORMAL'))::DOUBLE / count(*) * 100.0 AS anomaly_rate,
    count(*) FILTER (WHERE machine_status = 'BROKEN')::BIGINT AS broken_count
FROM q GROUP BY ALL
"""


def alert_latency(log: DataFrame) -> DataFrame:
    """How late each failure alert reached the broker, in seconds after its reading time.

    One row per alert (valid message with status exactly ``BROKEN``).
    ``reading_ts`` is the parsed payload time (NULL when it does not parse, and
    then so is the latency); ``latency_seconds`` is ``received_at`` minus it,
    fractions kept.  Late and repeated messages show up as large latencies.
    """
    valid = is_json_object("value")
    head = parse_payload("value", _HEADER_SCHEMA)
    alerts = log.where(valid & is_exactly(BROKEN, head[STATUS]))
    reading_ts = parse_reading_time(head[TIMESTAMP])
    return alerts.select(
        "msg_id",
        head[PUMP_ID].alias(PUMP_ID),
        reading_ts.alias("reading_ts"),
        "received_at",
        (F.timestamp_diff("MICROSECOND", reading_ts, F.col("received_at")) / F.lit(1_000_000.0)).alias("latency_seconds"),
    )


# Broker delay of every failure alert, as DuckDB SQL.
ALERT_LATENCY_SQL = f"""{_VALID_OBJECTS_SQL}
SELECT p.msg_id,
    CASE WHEN json_type(v, '$.pump_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.pump_id') AS BIGINT) END AS pump_id,
    p.ts AS reading_ts, m.received_at,
    (epoch_us(m.received_at) - epoch_us(p.ts)) / 1e6 AS latency_seconds
FROM p JOIN pump_messages m USING (msg_id)
WHERE json_extract_string(v, '$.machine_status') = 'BROKEN'
"""

# Groups of messages with equal payloads, each at most ten seconds after the one before, as DuckDB SQL.
MESSAGE_RETRY_GROUPS_SQL = f"""{_VALID_OBJECTS_SQL},
o AS (SELECT m.msg_id, m.received_at, m.value, p.v,
        coalesce(m.received_at - lag(m.received_at) OVER w > INTERVAL 10 SECONDS, true) AS opens
    FROM p JOIN pump_messages m USING (msg_id) WINDOW w AS (PARTITION BY m.value ORDER BY m.received_at, m.msg_id)),
g AS (SELECT *, sum(opens::INT) OVER (PARTITION BY value ORDER BY received_at, msg_id) AS part FROM o)
SELECT first(msg_id ORDER BY received_at, msg_id) AS first_msg_id, list(msg_id ORDER BY received_at, msg_id) AS msg_ids,
    count(*)::BIGINT AS copies,
    first(CASE WHEN json_type(v, '$.pump_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.pump_id') AS BIGINT) END) AS pump_id,
    (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS delay_seconds,
    CASE WHEN first(json_extract_string(v, '$.machine_status')) = 'BROKEN' THEN count(*) - 1 ELSE 0 END::BIGINT AS repeated_alerts
FROM g GROUP BY value, part HAVING count(*) > 1
"""

# Latest status of every pump that is registered or has sent a dated message, as DuckDB SQL.
LIVE_PUMP_STATUS_SQL = f"""{_VALID_OBJECTS_SQL},
c AS (SELECT CASE WHEN json_type(v, '$.pump_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.pump_id') AS BIGINT) END AS pump_id,
        p.ts, p.msg_id, json_extract_string(v, '$.machine_status') AS machine_status, m.received_at
    FROM p JOIN pump_messages m USING (msg_id)),
g AS (SELECT pump_id, first(machine_status ORDER BY ts DESC, msg_id DESC) AS machine_status, max(ts) AS reading_time,
        max(received_at) AS last_received_at, count(*)::BIGINT AS messages
    FROM c WHERE pump_id IS NOT NULL AND ts IS NOT NULL GROUP BY pump_id),
r AS (SELECT pump_id, min(asset_tag) AS asset_tag FROM pumps GROUP BY pump_id)
SELECT pump_id, asset_tag, machine_status, reading_time, last_received_at, coalesce(messages, 0)::BIGINT AS messages
FROM g FULL JOIN r USING (pump_id)
"""
