"""Cleaning, daily statistics and the summary on hand-built edge cases."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F

from machine_health.functions.timestamps import parse_reading_time
from machine_health.operators import cleaning, daily
from tests.fixtures import edge_readings

D1, D2, D4 = datetime.date(2018, 4, 1), datetime.date(2018, 4, 2), datetime.date(2018, 4, 4)


def test_reading_time_accepts_only_the_logger_layout(spark):
    # Made-up timestamp texts, good and deliberately broken.
    texts = [
        ("2026-03-01 00:00:00", datetime.datetime(2026, 3, 1)),
        ("2026-03-01 00:00:00.250", datetime.datetime(2026, 3, 1, 0, 0, 0, 250000)),
        ("2026-03-01 00:00:00.123456", datetime.datetime(2026, 3, 1, 0, 0, 0, 123456)),
        ("2026-03-01 00:00:00.1234567", None),
        ("2026-02-30 11:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("1900-13-01", None),
        ("2026-03-01", None),
        ("2026-03-01T00:00:00", None),
        (" 2026-03-01 00:00:00", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_reading_time("t")).collect()]
    assert got == [e for _, e in texts]


def test_clean_readings_fills_flags_and_drops(spark):
    rows = {r["row_id"]: r for r in cleaning.clean_readings(edge_readings(spark)).collect()}
    assert "sensor_15" not in rows[0].asDict()
    assert rows[3]["sensor_00"] == 0.0 and rows[6]["sensor_00"] == 0.0
    assert rows[1]["sensor_01"] == 0.0 and rows[8]["sensor_01"] == 0.0
    assert rows[4]["sensor_00"] == 0.0 and rows[0]["sensor_00"] == 2.5
    assert rows[9]["is_anomaly"] == 1 and rows[0]["is_anomaly"] == 0 and rows[2]["is_anomaly"] == 1
    assert rows[11]["timestamp"] is None and rows[11]["date"] is None and rows[11]["hour"] is None
    assert rows[4]["date"] == D2 and rows[3]["hour"] == 23
    for r in rows.values():
        for k, v in r.asDict().items():
            if k.startswith("sensor_"):
                assert v is not None and not math.isnan(v)


def test_daily_statistics_and_summary(spark):
    stats = daily.daily_status_stats(cleaning.clean_readings(edge_readings(spark)))
    got = {(r["date"], r["machine_status"]): tuple(r)[2:] for r in stats.collect()}
    assert got == {
        (D1, "BROKEN"): (1, 1, 100.0, 1),
        (D1, "NORMAL"): (2, 0, 0.0, 0),
        (D1, "RECOVERING"): (1, 1, 100.0, 0),
        (D2, None): (1, 1, 100.0, 0),
        (D2, "BROKEN"): (1, 1, 100.0, 1),
        (D2, "NORMAL"): (2, 0, 0.0, 0),
        (D2, "RECOVERING"): (2, 2, 100.0, 0),
        (D4, "NORMAL"): (1, 0, 0.0, 0),
        (None, "NORMAL"): (1, 0, 0.0, 0),
    }
    summary = daily.daily_failure_summary(daily.stage_daily_stats(stats)).orderBy("date").collect()
    assert [tuple(r) for r in summary] == [
        (D1, 4, 1, 1, 25.0),
        (D2, 6, 1, 2, 16.6667),
        (D4, 1, 0, 0, 0.0),
    ]


def test_anomaly_rate_is_all_or_nothing(spark):
    stats = daily.daily_status_stats(edge_readings(spark))
    assert {r[0] for r in stats.select("anomaly_rate").distinct().collect()} <= {0.0, 100.0}


def test_completeness_covers_missing_days(spark):
    got = daily.daily_completeness(edge_readings(spark)).orderBy("date").collect()
    assert [(r["date"], r["count"], r["missing"]) for r in got] == [
        (D1, 4, 1436),
        (D2, 6, 1434),
        (datetime.date(2018, 4, 3), 0, 1440),
        (D4, 1, 1439),
    ]


def test_filters_keep_null_where_asked(spark):
    raw = edge_readings(spark)
    assert sorted(r[0] for r in cleaning.non_normal(raw).select("row_id").collect()) == [2, 3, 4, 7, 8, 9]
    assert sorted(r[0] for r in cleaning.with_status(raw).select("row_id").collect()) == [2, 7]
    timeline = cleaning.status_timeline(raw)
    assert sorted(r[0] for r in timeline.select("row_id").collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 10]


def test_site_names_are_normalised(spark):
    # A second made-up pump registered under the same site in another spelling.
    raw = edge_readings(spark).union(
        edge_readings(spark).where("row_id < 2").withColumn("pump_id", F.lit(2)).withColumn("row_id", F.col("row_id") + 100)
    )
    pumps = spark.createDataFrame([(1, "plant-a "), (2, "PLANT-A")], "pump_id bigint, site string")
    got = daily.site_daily_failure_summary(raw, pumps).where(F.col("date") == D1).collect()
    assert len(got) == 1 and got[0]["site"] == "PLANT-A" and got[0]["pumps"] == 2 and got[0]["total_count"] == 6


def test_strict_modes_stop_on_bad_input(spark):
    import pytest

    from machine_health.operators.messages import decode_messages
    from tests.fixtures import message_log

    # Made-up inputs: one unparsable time, then made-up messages with invalid payloads.
    bad = spark.createDataFrame([("2026-03-01 00:00:00",), ("N/A",)], "timestamp string")
    with pytest.raises(Exception, match="unparsable reading time"):
        cleaning.parse_timestamp(bad, on_error="fail").collect()
    ok = spark.createDataFrame([("2026-03-01 00:00:00",), ("",), (None,)], "timestamp string")
    assert cleaning.parse_timestamp(ok, on_error="fail").count() == 3
    with pytest.raises(Exception, match="not a JSON object"):
        decode_messages(message_log(spark), on_error="fail").collect()
    assert decode_messages(message_log(spark).where("msg_id < 11"), on_error="fail").count() == 11


def test_select_sensors_keeps_file_order(spark):
    assert cleaning.select_sensors(edge_readings(spark)).columns == ["sensor_00", "sensor_01", "sensor_15"]


def test_duplicates_treat_nan_null_and_signed_zero_as_equal(spark):
    from machine_health.operators.profiling import duplicate_readings

    # Made-up rows: copies that differ only in NaN, NULL, signed zero or a trailing space.
    rows = [
        (1, 1, "t", float("nan"), None, 0.0, "NORMAL"),
        (2, 1, "t", float("nan"), None, -0.0, "NORMAL"),
        (3, 1, "t", float("nan"), None, 0.0, "NORMAL "),
        (4, 1, "t", 1.0, None, 0.0, "NORMAL"),
        (5, 1, "t", 1.0, None, 0.0, "NORMAL"),
        (6, 1, "t", 1.0, None, 0.0, "NORMAL"),
    ]
    df = spark.createDataFrame(rows, "row_id bigint, pump_id bigint, timestamp string, sensor_00 double, sensor_01 double, sensor_02 double, machine_status string")
    got = sorted((r["first_row_id"], r["copies"]) for r in duplicate_readings(df).collect())
    assert got == [(1, 2), (4, 3)]


def test_drift_scores_against_the_pumps_own_baseline(spark):
    import pytest

    from machine_health.operators.drift import sensor_drift_daily

    # Made-up readings: a normal day alternating 10 and 11, then a day at 20; sensor_01 is flat.
    rows = [(i, 1, f"2026-03-01 00:{i:02d}:00", 10.0 + (i % 2), 5.0, "NORMAL") for i in range(10)]
    rows += [(100 + i, 1, f"2026-03-02 00:{i:02d}:00", 20.0, 5.0, "RECOVERING") for i in range(3)]
    df = spark.createDataFrame(rows, "row_id bigint, pump_id bigint, timestamp string, sensor_00 double, sensor_01 double, machine_status string")
    got = {(str(r["date"]), r["sensor"]): r for r in sensor_drift_daily(df).collect()}
    base_sd = pd_std([10.0 + (i % 2) for i in range(10)])
    assert got[("2026-03-01", "sensor_00")]["baseline_mean"] == pytest.approx(10.5)
    assert got[("2026-03-02", "sensor_00")]["z_score"] == pytest.approx((20.0 - 10.5) / base_sd)
    assert got[("2026-03-02", "sensor_01")]["baseline_stddev"] == 0.0
    assert got[("2026-03-02", "sensor_01")]["z_score"] is None


def pd_std(values):
    import statistics

    return statistics.stdev(values)
