"""Message encoding, decoding, alerts, quarantine and the streaming jobs."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from machine_health.operators import messages
from machine_health.schema import ALERT_PREFIX, SENSORS
from machine_health.sources.messages import read_message_stream
from machine_health.streaming.alerts import StreamOutputs, run_until_caught_up, start_alert_stream
from machine_health.streaming.archive import compact_archive, read_archive, start_lake_archive
from machine_health.streaming.boards import read_board, start_board
from machine_health.streaming.daily_counts import read_daily_counts, start_daily_counts
from tests.conftest import tables_dir
from tests.fixtures import message_log


def test_decode_marks_invalid_payloads(spark):
    got = {r["msg_id"]: r for r in messages.decode_messages(message_log(spark)).collect()}
    assert [i for i, r in sorted(got.items()) if not r["valid"]] == [11, 12, 13, 14, 15, 16, 17, 18]
    assert got[2]["valid"] and got[2]["pump_id"] == 1
    assert got[6]["machine_status"] == "" and got[7]["timestamp"] == "" and got[8]["timestamp"] == ""
    assert got[9]["pump_id"] is None and got[9]["timestamp"] == "junk"
    assert got[10]["valid"] and got[10]["pump_id"] == 3
    assert got[11]["pump_id"] is None and got[11]["timestamp"] is None


def test_alerts_for_exact_broken_only(spark):
    got = {r["msg_id"]: r["alert"] for r in messages.failure_alerts(message_log(spark)).collect()}
    assert sorted(got) == [0, 1, 2, 7, 8, 9, 10]
    assert got[0] == ALERT_PREFIX + "2018-04-01 23:58:00"
    assert got[7] == ALERT_PREFIX and got[9] == ALERT_PREFIX + "junk"


def test_quarantine_reasons(spark):
    got = {r["msg_id"]: r["reason"] for r in messages.quarantined_messages(message_log(spark)).collect()}
    assert got == {
        11: "malformed",
        12: "not_object",
        13: "not_object",
        14: "empty",
        15: "empty",
        16: "malformed",
        17: "empty",
        18: "not_object",
    }


def test_only_three_bare_tokens_are_numbers(spark):
    payloads = {
        " NaN ": "not_object", "-Infinity": "not_object", '{"a": +Infinity}': "malformed", '{"a": -NaN}': "malformed",
        '{"a": INF}': "malformed", '{"a": -Infinity, "b": [NaN,NaN]}': None, '{"a": ", NaN,"}': None,
    }
    rows = spark.createDataFrame([(v,) for v in payloads], "value string")
    got = rows.select("value", messages.quarantine_reason("value"), messages.is_json_object("value")).collect()
    assert [tuple(r) for r in got] == [(v, reason, reason is None) for v, reason in payloads.items()]


def test_encode_then_decode_gives_the_row_back(spark):
    raw = spark.read.parquet(os.path.join(tables_dir("odd"), "pump_readings.parquet"))
    encoded = messages.encode_messages(raw)
    log = encoded.select(F.col("row_id").alias("msg_id"), "value")
    decoded = log.select("msg_id", messages.parse_payload("value").alias("p")).select("msg_id", "p.*")
    original = {r["row_id"]: r for r in raw.collect()}
    assert encoded.count() == len(original)
    for r in decoded.collect():
        o = original[r["msg_id"]]
        assert (r["pump_id"], r["timestamp"], r["machine_status"]) == (o["pump_id"], o["timestamp"], o["machine_status"])
        for s in SENSORS:
            a, b = r[s], o[s]
            assert (a is None and b is None) or (a is not None and b is not None and (a == b or (math.isnan(a) and math.isnan(b))))
    assert "row_id" not in encoded.first()["value"]


def test_alert_stream_restarts_without_repeats(spark, scratch):
    log = message_log(spark)
    folder = os.path.join(scratch, "log")
    log.where("msg_id < 8").write.parquet(folder)
    outputs = StreamOutputs(
        sink=f"{scratch}/alerts", checkpoint=f"{scratch}/ck/alerts",
        quarantine=f"{scratch}/quarantine", quarantine_checkpoint=f"{scratch}/ck/quarantine",
    )
    run_until_caught_up(start_alert_stream(read_message_stream(spark, folder), outputs, trigger={"availableNow": True}))
    assert spark.read.parquet(outputs.sink).count() == 4
    run_until_caught_up(start_alert_stream(read_message_stream(spark, folder), outputs, trigger={"availableNow": True}))
    assert spark.read.parquet(outputs.sink).count() == 4
    log.where("msg_id >= 8").write.mode("append").parquet(folder)
    run_until_caught_up(start_alert_stream(read_message_stream(spark, folder), outputs, trigger={"availableNow": True}))
    alerts = spark.read.parquet(outputs.sink)
    assert sorted(r[0] for r in alerts.select("msg_id").collect()) == [0, 1, 2, 7, 8, 9, 10]
    assert sorted(r[0] for r in spark.read.parquet(outputs.quarantine).select("msg_id").collect()) == list(range(11, 19))


def test_lake_archive_partitions_and_keeps_null_dates(spark, scratch):
    folder = os.path.join(scratch, "log")
    message_log(spark).write.parquet(folder)
    outputs = StreamOutputs(sink=f"{scratch}/lake", checkpoint=f"{scratch}/ck/lake")
    for _ in range(2):
        run_until_caught_up(start_lake_archive(read_message_stream(spark, folder), outputs, trigger={"availableNow": True}))
    partitions = sorted(p for p in os.listdir(outputs.sink) if p.startswith("date="))
    assert "date=__HIVE_DEFAULT_PARTITION__" in partitions and "date=2018-04-01" in partitions
    lake = spark.read.parquet(outputs.sink)
    assert lake.count() == 11
    row = lake.where("msg_id = 10").first()
    assert row["sensor_00"] is None and row["pump_id"] == 3 and row["date"] is None
    assert math.isnan(lake.where("msg_id = 2").first()["sensor_00"])


def test_stream_counts_survive_restart(spark, scratch):
    log = message_log(spark)
    folder = os.path.join(scratch, "log")
    log.where("msg_id < 5").write.parquet(folder)
    result, ck = f"{scratch}/counts", f"{scratch}/ck/counts"
    run_until_caught_up([start_daily_counts(read_message_stream(spark, folder), result, ck, trigger={"availableNow": True})])
    log.where("msg_id >= 5").write.mode("append").parquet(folder)
    run_until_caught_up([start_daily_counts(read_message_stream(spark, folder), result, ck, trigger={"availableNow": True})])
    run_until_caught_up([start_daily_counts(read_message_stream(spark, folder), result, ck, trigger={"availableNow": True})])
    got = {(str(r["date"]), r["machine_status"]): r["count"] for r in read_daily_counts(spark, result).collect()}
    assert sum(got.values()) == 11
    assert got[("2018-04-01", "BROKEN")] == 2 and got[("2018-03-01", "BROKEN")] == 1


def _one_batch_per_message(spark, folder, first, last):
    """The message log as a stream that takes in one message at a time."""
    for i in range(first, last):
        message_log(spark).where(F.col("msg_id") == i).coalesce(1).write.mode("append").parquet(folder)
    return read_message_stream(spark, folder, max_files_per_trigger=1)


def test_archive_is_compacted_while_the_stream_goes_on(spark, scratch):
    outputs = StreamOutputs(sink=f"{scratch}/lake", checkpoint=f"{scratch}/ck/lake")
    for first, last, valid in ((0, 6, 6), (6, 11, 11)):
        log = _one_batch_per_message(spark, f"{scratch}/log", first, last)
        run_until_caught_up(start_lake_archive(log, outputs, trigger={"availableNow": True}))
        # Before and after compaction, and after one with nothing to do.
        for _ in range(3):
            rows = read_archive(spark, outputs.sink, f"{scratch}/compacted")
            assert sorted(r.msg_id for r in rows.select("msg_id").collect()) == list(range(valid))
            compact_archive(spark, outputs.sink, f"{scratch}/compacted")
    small, few = len(spark.read.parquet(outputs.sink).inputFiles()), len(rows.inputFiles())
    assert small == 11 and few <= 6
    # A copy that was never recorded does not count.
    rows.limit(2).withColumn("copy", F.lit("stopped")).write.mode("append").partitionBy("copy", "date").parquet(f"{scratch}/compacted/rows")
    assert read_archive(spark, outputs.sink, f"{scratch}/compacted").count() == 11


def test_board_is_read_from_its_newest_snapshot(spark, scratch):
    board, schema = f"{scratch}/board", None
    for first, last in ((0, 5), (5, 11)):
        log = _one_batch_per_message(spark, f"{scratch}/log", first, last)
        counts = messages.message_status_stats(log).groupBy("machine_status").count()
        run_until_caught_up([start_board(counts, board, ("machine_status",), f"{scratch}/ck", {"availableNow": True}, period_batches=4)])
        schema = counts.schema
        expected = messages.message_status_stats(message_log(spark).where(F.col("msg_id") < last)).groupBy("machine_status").count()
        got = read_board(spark, board, schema, ("machine_status",))
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    # Eleven batches: the reader needs those of the third period only.
    opened = got.inputFiles()
    assert opened and all("period=2" in f for f in opened)
    assert read_board(spark, f"{scratch}/none", schema, ("machine_status",)).count() == 0
