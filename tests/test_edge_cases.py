"""Inputs at the edges of what the readers and parsers accept, with results written by hand."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from machine_health.operators import profiling
from machine_health.functions.timestamps import parse_reading_time
from machine_health.operators.daily import normalise_site
from machine_health.operators.drift import sensor_drift_daily
from machine_health.operators.messages import is_json_object, quarantine_reason
from machine_health.sources.messages import read_message_stream

# Made-up payloads, most of them deliberately broken.
PAYLOADS = {
    '{"machine_status": "BROKEN"}': None,
    ' {"a": NaN, "b": [1, {"c": null}]} ': None,
    "{}": None,
    "{'machine_status': 'BROKEN'}": "malformed",
    '{"machine_status": "BROKEN"} trailing': "malformed",
    '{"a": 1}{"a": 2}': "malformed",
    '{"a": 1}, {"a": 2}': "malformed",
    '{"a": 1}] x': "malformed",
    '{"a": 1}} x': "malformed",
    '{"a": ': "malformed",
    "[NaN, NaN]": "not_object",
    "[1]": "not_object",
    "[1] x": "malformed",
    "null": "not_object",
    "": "empty",
}


def test_only_whole_json_objects_are_valid(spark):
    rows = spark.createDataFrame([(p,) for p in PAYLOADS], "value string")
    found = rows.select("value", is_json_object("value").alias("valid"), quarantine_reason("value").alias("reason")).collect()
    assert {r.value: r.reason for r in found} == PAYLOADS
    assert all(r.valid == (PAYLOADS[r.value] is None) for r in found)


def test_table_folder_streams_by_path_and_by_uri(spark, scratch):
    log = spark.createDataFrame([(i, 0, '{"machine_status": "BROKEN"}') for i in range(6)], "msg_id long, topic_partition int, value string")
    log = log.withColumn("received_at", F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"))
    log.select("msg_id", "topic_partition", "received_at", "value").repartition(3).write.parquet(f"{scratch}/log.parquet")
    for k, path in enumerate((f"{scratch}/log.parquet", f"file://{scratch}/log.parquet")):
        query = (
            read_message_stream(spark, path).writeStream.format("parquet")
            .option("checkpointLocation", f"{scratch}/check{k}").trigger(availableNow=True).start(f"{scratch}/out{k}")
        )
        query.awaitTermination(60)
        assert spark.read.parquet(f"{scratch}/out{k}").count() == 6


def test_text_with_a_line_break_is_not_a_time(spark):
    row = spark.range(1).select(
        parse_reading_time(F.lit("2026-03-01 10:00:00")).alias("good"), parse_reading_time(F.lit("2026-03-01 10:00:00\n")).alias("bad")
    ).first()
    assert row.good is not None and row.bad is None


def test_site_names_lose_all_surrounding_white_space(spark):
    assert spark.range(1).select(normalise_site(F.lit("\tplant-a \n"))).first()[0] == "PLANT-A"


def test_small_deviation_of_large_values(spark):
    values = [1_000_000 + 0.0005 * k for k in (-1, 1, -1, 1, 0, 2)]
    rows = [(1, f"2026-03-0{1 + k // 2} 10:00:0{k}", v, "NORMAL") for k, v in enumerate(values)]
    found = sensor_drift_daily(spark.createDataFrame(rows, "pump_id long, timestamp string, sensor_00 double, machine_status string")).collect()
    assert len(found) == 3
    assert all(abs(r.baseline_stddev - statistics.stdev(values)) < 1e-6 for r in found)


def test_duplicates_tell_null_from_its_neighbour_and_match_nan_and_zeros(spark):
    nan = float("nan")
    rows = [
        (1, 1, "t", 1.0, None, "x"), (2, 1, "t", None, 1.0, "x"),
        (3, 1, "t", nan, 0.0, None), (4, 1, "t", nan, -0.0, None), (5, 2, "t", nan, 0.0, None),
    ]
    schema = "row_id long, pump_id long, timestamp string, sensor_00 double, sensor_01 double, machine_status string"
    got = profiling.duplicate_readings(spark.createDataFrame(rows, schema)).collect()
    assert [(r.first_row_id, r.pump_id, r.copies) for r in got] == [(3, 1, 2)]
