"""The merged lake and the retention of readings, on small made-up rows."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from machine_health.functions.timestamps import parse_reading_time
from machine_health.plans import lake, retention
from machine_health.schema import SENSORS
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir
from tests.fixtures import NAN

NINE, TEN, ELEVEN = (f"2026-03-01 {h:02d}:00:00" for h in (9, 10, 11))


def _records(spark, rows, first_id, time_type):
    """Rows of id, pump, time, status and first sensor; the other sensors are NULL."""
    df = spark.createDataFrame(rows, f"{first_id} long, pump_id long, timestamp string, machine_status string, sensor_00 double")
    df = df.withColumns({s: F.lit(None).cast("double") for s in SENSORS[1:]})
    return df.withColumn("timestamp", F.col("timestamp").cast(time_type)).withColumn("date", F.to_date("timestamp"))


def test_one_row_per_pump_and_time_from_either_source(spark, scratch):
    exported = _records(spark, [
        (5, 1, NINE, "BROKEN", 5.0), (3, 1, f"{NINE}.000", None, None),  # the same time twice
        (6, 1, TEN, "NORMAL", NAN), (7, None, TEN, "NORMAL", 1.0), (8, 1, "N/A", "NORMAL", 1.0),
    ], "row_id", "string").drop("date")
    streamed = _records(spark, [
        (2, 1, TEN, "BROKEN", 2.0), (4, 1, ELEVEN, "late", 4.0), (1, 1, ELEVEN, "NORMAL", None), (9, 2, NINE, None, 9.0),
        (10, 2, None, "NORMAL", 1.0), (11, None, NINE, "NORMAL", 1.0),
    ], "msg_id", "timestamp_ntz")
    merged = lake.merge_sources(exported, streamed, f"{scratch}/lake")
    got = {(r.pump_id, r.timestamp.hour): (r.machine_status, str(r.sensor_00), r.source) for r in merged.collect()}
    assert merged.count() == len(got)
    assert got == {
        (1, 9): (None, "None", "export"), (1, 10): ("NORMAL", "nan", "both"),
        (1, 11): ("NORMAL", "None", "stream"), (2, 9): (None, "9.0", "stream"),
    }
    assert os.listdir(f"{scratch}/lake").count("date=2026-03-01") == 1
    assert lake.merge_sources(exported.where("false"), streamed.where("false"), f"{scratch}/none").count() == 0


@pytest.fixture
def readings_lake(spark, scratch, request):
    """An external table of the odd readings by date; its name and folder."""
    name = f"lake_{request.node.name.split('[')[0]}"
    raw = spark.read.parquet(os.path.join(tables_dir("odd"), "pump_readings.parquet"))
    timed = raw.withColumn("timestamp", parse_reading_time("timestamp")).withColumn("date", F.to_date("timestamp"))
    timed.write.partitionBy("date").option("path", f"{scratch}/lake").saveAsTable(name)
    return name, scratch


AS_OF = datetime.date(2026, 4, 15)
LAST = datetime.date(2026, 3, 16)


def _files(folder):
    return {os.path.join(a, f): os.path.getmtime(os.path.join(a, f)) for a, _, names in os.walk(folder) for f in names}


def test_expired_dates_leave_statistics(spark, readings_lake):
    name, folder = readings_lake
    before, kept, files = spark.table(name), spark.table(name).where(F.col("date").isNull() | (F.col("date") > LAST)).toPandas(), _files(f"{folder}/lake")
    values = before.where(F.col("date") <= LAST).select(F.explode(F.array(*SENSORS)).alias("v")).where("v is not null and not isnan(v)").count()
    for _ in range(2):
        retention.expire_readings(spark, name, f"{folder}/stats", AS_OF)
        stats = retention.read_hourly_stats(spark, f"{folder}/stats")
        assert_same_rows(stats.toPandas(), duck(tables_dir("odd")).sql(retention.EXPIRED_READINGS_STATS_SQL).df())
        assert stats.agg(F.sum("n_values")).first()[0] == values > 0
        assert_same_rows(spark.table(name).toPandas(), kept)
    assert _files(f"{folder}/lake") == files


def test_a_stopped_run_can_be_repeated(spark, readings_lake):
    name, folder = readings_lake
    stats = f"{folder}/stats"
    # Stopped before its statistics were recorded: they do not count.
    totals = retention.hourly_sensor_totals(spark.table(name))
    totals.withColumn("batch", F.lit("stopped")).write.partitionBy("batch").parquet(f"{stats}/hours")
    assert retention.read_hourly_stats(spark, stats).count() == 0
    # Stopped before the partitions were removed.
    retention.condense_readings(spark, name, stats, LAST)
    assert spark.table(name).where(F.col("date") <= LAST).count() > 0
    once = retention.read_hourly_stats(spark, stats).toPandas()
    retention.expire_readings(spark, name, stats, AS_OF)
    assert spark.table(name).where(F.col("date") <= LAST).count() == 0
    assert_same_rows(retention.read_hourly_stats(spark, stats).toPandas(), once)


def test_late_readings_of_an_expired_date_are_added(spark, readings_lake):
    name, folder = readings_lake
    stats = f"{folder}/stats"
    late = spark.table(name).where(F.col("date") == spark.table(name).agg(F.min("date")).first()[0]).toPandas()
    retention.condense_readings(spark, name, stats, LAST)
    before = retention.read_hourly_stats(spark, stats).agg(F.sum("n_values"), F.sum(F.col("n_values") * F.col("mean_value"))).first()
    added = spark.createDataFrame(late, spark.table(name).schema)
    n, total = retention.hourly_sensor_totals(added).agg(F.sum("n_values"), F.sum("total")).first()
    added.write.mode("append").partitionBy("date").option("path", f"{folder}/lake").saveAsTable(name)
    # A date with a new file stays until that is condensed, too.
    retention.remove_condensed(spark, name, stats, LAST)
    assert [r.date for r in spark.table(name).where(F.col("date") <= LAST).select("date").distinct().collect()] == [late.date[0]]
    retention.expire_readings(spark, name, stats, AS_OF)
    after = retention.read_hourly_stats(spark, stats).agg(F.sum("n_values"), F.sum(F.col("n_values") * F.col("mean_value"))).first()
    assert after[0] == before[0] + n and after[1] == pytest.approx(before[1] + total)


def test_managed_tables_are_refused(spark, scratch):
    spark.range(1).withColumn("date", F.lit("2026-03-01").cast("date")).write.partitionBy("date").saveAsTable("managed_lake")
    with pytest.raises(ValueError, match="external"):
        retention.expire_readings(spark, "managed_lake", f"{scratch}/stats", AS_OF)
    assert spark.table("managed_lake").count() == 1
