"""Column names, status labels and schemas of the pump telemetry tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Status labels as the loggers write them.  Labels are compared exactly:
# case and white space matter, and any other text is an unknown label.
NORMAL = "NORMAL"
BROKEN = "BROKEN"
RECOVERING = "RECOVERING"
KNOWN_STATUSES = (NORMAL, BROKEN, RECOVERING)

SENSOR_PREFIX = "sensor_"
SENSOR_COUNT = 52
# sensor_00 ... sensor_51, in file order.
SENSORS = tuple(f"{SENSOR_PREFIX}{i:02d}" for i in range(SENSOR_COUNT))
# The channel that never reports a value and is dropped by cleaning.
DEAD_SENSORS = ("sensor_15",)

ROW_ID = "row_id"
PUMP_ID = "pump_id"
TIMESTAMP = "timestamp"
STATUS = "machine_status"

# Readings expected per pump and day at one reading a minute.
MINUTES_PER_DAY = 1440

# Text of a failure alert; the message's own timestamp text follows it.
# It reads "[Alert] BROKEN detected! timestamp: ".
ALERT_PREFIX = "[경보] BROKEN 감지! timestamp: "

RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField(ROW_ID, T.LongType()),
        T.StructField(PUMP_ID, T.LongType()),
        T.StructField(TIMESTAMP, T.StringType()),
        *[T.StructField(s, T.DoubleType()) for s in SENSORS],
        T.StructField(STATUS, T.StringType()),
    ]
)

MESSAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)


def sensor_columns(columns, prefix: str = SENSOR_PREFIX) -> list[str]:
    """Names that start with the sensor prefix, in their original order."""
    return [c for c in columns if c.startswith(prefix)]
