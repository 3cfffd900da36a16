"""Small hand-built inputs with the awkward cases spelled out.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

NAN = float("nan")

# One pump around midnight: a missing day, NULL and NaN sensors, a real zero,
# a NULL status, a NULL timestamp, and two failures whose frames overlap and
# reach both ends of the series.
EDGE_ROWS = [
    (0, 1, "2018-04-01 23:56:00", 2.5, 47.0, None, "NORMAL"),
    (1, 1, "2018-04-01 23:57:00", 2.4, None, None, "NORMAL"),
    (2, 1, "2018-04-01 23:58:00", 0.5, 40.0, None, "BROKEN"),
    (3, 1, "2018-04-01 23:59:00", None, 41.0, None, "RECOVERING"),
    (4, 1, "2018-04-02 00:00:00", 0.0, 42.0, None, "RECOVERING"),
    (5, 1, "2018-04-02 00:01:00", 2.3, 46.0, None, "NORMAL"),
    (6, 1, "2018-04-02 00:02:00", NAN, 46.5, None, "NORMAL"),
    (7, 1, "2018-04-02 00:03:00", 0.4, 39.0, None, "BROKEN"),
    (8, 1, "2018-04-02 00:04:00", 0.1, None, None, "RECOVERING"),
    (9, 1, "2018-04-02 00:05:00", 2.2, 45.0, None, None),
    (10, 1, "2018-04-04 00:00:00", 2.5, 47.5, None, "NORMAL"),
    (11, 1, None, 2.6, 48.0, None, "NORMAL"),
]
EDGE_SCHEMA = (
    "row_id bigint, pump_id bigint, timestamp string, sensor_00 double, sensor_01 double, "
    "sensor_15 double, machine_status string"
)


def edge_readings(spark: SparkSession):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


# Message payloads, made up for the tests: valid objects, duplicates, a late
# one, case variants, absent and null fields, junk and non-objects.
MESSAGES = [
    (0, '{"pump_id": 1, "timestamp": "2018-04-01 23:58:00", "machine_status": "BROKEN", "sensor_15": null}'),
    (1, '{"pump_id": 1, "timestamp": "2018-04-01 23:58:00", "machine_status": "BROKEN", "sensor_15": null}'),
    (2, '{"pump_id": 1, "timestamp": "2018-03-01 10:00:00", "machine_status": "BROKEN", "sensor_00": NaN}'),
    (3, '{"pump_id": 1, "timestamp": "2018-04-01 23:59:00", "machine_status": "NORMAL"}'),
    (4, '{"pump_id": 1, "timestamp": "2018-04-01 23:59:00", "machine_status": "broken"}'),
    (5, '{"pump_id": 1, "timestamp": "2018-04-01 23:59:00", "machine_status": null}'),
    (6, '{"pump_id": 1, "timestamp": "2018-04-01 23:59:00"}'),
    (7, '{"machine_status": "BROKEN"}'),
    (8, '{"machine_status": "BROKEN", "timestamp": null}'),
    (9, '{"machine_status": "BROKEN", "timestamp": "junk", "pump_id": 2.5}'),
    (10, '{"machine_status": "BROKEN", "sensor_00": "x", "fw_trace": "ab12", "pump_id": 3}'),
    (11, "{oops"),
    (12, "[1]"),
    (13, "null"),
    (14, ""),
    (15, None),
    (16, '{"pump_id": 4, "timestamp": "2018-04-01 23:58:00", "machine_status": "BROKEN", "sensor_01": Infinity'),
    (17, "   "),
    (18, "42"),
]


def message_log(spark: SparkSession):
    rows = [(i, i % 3, f"2018-04-02 00:00:{i:02d}", v) for i, v in MESSAGES]
    return spark.createDataFrame(rows, "msg_id bigint, topic_partition int, received_at string, value string").selectExpr(
        "msg_id", "topic_partition", "cast(received_at as timestamp_ntz) as received_at", "value"
    )
