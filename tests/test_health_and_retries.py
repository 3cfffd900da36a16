"""The daily health record and producer retries, on rows made up for the tests."""

from __future__ import annotations

import datetime

from machine_health.operators.health import pump_health_daily
from machine_health.operators.messages import message_retry_groups
from tests.fixtures import edge_readings


def test_daily_health_record(spark):
    got = {str(r.date): tuple(r)[2:] for r in pump_health_daily(edge_readings(spark)).collect()}
    day = 86400.0
    assert got == {
        # Channel 00 is missing at 23:59, channel 01 at 23:57; midnight follows without a gap.
        "2018-04-01": (4, 1, 1, 25.0, 1436, 0, 0.0, 2, 1),
        "2018-04-02": (6, 1, 2, 16.6667, 1434, 1, day - 300, 2, 1),
        "2018-04-03": (0, 0, 0, None, 1440, 0, day, 0, 0),
        "2018-04-04": (1, 0, 0, 0.0, 1439, 0, 0.0, 0, 0),
    }


def test_dropouts_end_with_the_day(spark):
    rows = [(i, 1, f"2018-04-0{d} {t}", v, "NORMAL") for i, (d, t, v) in enumerate(
        [(1, "23:58:00", 1.0), (1, "23:59:00", None), (2, "00:00:00", None), (2, "00:00:00", None), (2, "00:01:00", 1.0)]
    )]
    raw = spark.createDataFrame(rows, "row_id long, pump_id long, timestamp string, sensor_00 double, machine_status string")
    got = {r.date.day: (r.dropouts, r.longest_dropout) for r in pump_health_daily(raw).collect()}
    assert got == {1: (1, 1), 2: (1, 2)}


def test_retries_are_grouped_by_payload_and_time(spark):
    broken = '{"pump_id": 3, "machine_status": "BROKEN"}'
    normal = '{"pump_id": 1.5, "sensor_00": NaN}'
    start = datetime.datetime(2018, 4, 1)
    sent = [(5, 0, broken), (4, 10, broken), (6, 20, broken), (7, 30.000001, broken), (8, 500, broken),
            (9, 0, normal), (10, 0, normal), (11, 0, "oops"), (12, 0, "oops"), (13, 0, None), (14, 0, broken + " ")]
    rows = [(i, start + datetime.timedelta(seconds=s), v) for i, s, v in sent]
    log = spark.createDataFrame(rows, "msg_id long, received_at timestamp_ntz, value string")
    got = sorted(tuple(r) for r in message_retry_groups(log).collect())
    assert got == [(5, [5, 4, 6], 3, 3, 20.0, 2), (9, [9, 10], 2, None, 0.0, 0)]
