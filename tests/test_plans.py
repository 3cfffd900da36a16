"""Batch refresh, summary views, incremental merges and the CSV reader."""

from __future__ import annotations

import csv
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from machine_health.operators.cleaning import clean_readings
from machine_health.operators.daily import daily_status_stats
from machine_health.plans import incremental
from machine_health.plans.batch import BatchOutputs, register_summary_views, run_daily_batch
from machine_health.sources.readings import read_readings_csv
from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from tests.fixtures import NAN, edge_readings


def _readings(spark, folder="odd"):
    return spark.read.parquet(os.path.join(tables_dir(folder), "pump_readings.parquet"))


def _files(root: str) -> dict[str, float]:
    out = {}
    for base, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                path = os.path.join(base, n)
                out[os.path.relpath(path, root)] = os.path.getmtime(path)
    return out


def test_batch_refresh_is_repeatable(spark, scratch):
    source = os.path.join(tables_dir("odd"), "pump_readings.parquet")
    outputs = BatchOutputs(scratch, table="stats_repeatable")
    first = run_daily_batch(spark, source, outputs).toPandas()
    second = run_daily_batch(spark, source, outputs).toPandas()
    assert_same_rows(first, second)
    assert spark.table("stats_repeatable").count() == len(first)
    assert any(p.startswith("date=__HIVE_DEFAULT_PARTITION__") for p in os.listdir(outputs.cleaned))
    cleaned = spark.read.parquet(outputs.cleaned)
    expected = clean_readings(_readings(spark))
    assert_same_rows(cleaned.select(*expected.columns).toPandas(), expected.toPandas())


def test_summary_views_are_queryable_by_name(spark, scratch):
    source = os.path.join(tables_dir("sf0.01"), "pump_readings.parquet")
    run_daily_batch(spark, source, BatchOutputs(scratch, table="stats_for_views"))
    summary = register_summary_views(spark, table="stats_for_views", staging_view="stg_v", summary_view="summary_v")
    by_sql = spark.sql("SELECT * FROM summary_v ORDER BY date").toPandas()
    assert_same_rows(summary.toPandas(), by_sql)
    assert spark.sql("SELECT count(*) FROM stg_v WHERE date IS NULL").first()[0] == 0


def test_merges_equal_full_refresh_and_are_idempotent(spark, scratch):
    raw = _readings(spark)
    first, second = raw.where(F.col("row_id") % 3 != 0), raw.where(F.col("row_id") % 3 == 0)
    cleaned, stats = f"{scratch}/cleaned", f"{scratch}/stats"
    incremental.build_daily_stats(spark, first, cleaned, stats)
    incremental.upsert_daily_stats(spark, second, cleaned, stats)
    once = spark.read.parquet(stats).toPandas()
    incremental.upsert_daily_stats(spark, second, cleaned, stats)
    assert_same_rows(spark.read.parquet(stats).toPandas(), once)
    full = daily_status_stats(raw)
    cols = full.columns
    assert_same_rows(spark.read.parquet(stats).select(*cols).toPandas(), full.toPandas())
    expected_clean = clean_readings(raw)
    got_clean = spark.read.parquet(cleaned).select(*expected_clean.columns)
    assert got_clean.count() == raw.count()
    assert_same_rows(got_clean.toPandas(), expected_clean.toPandas())


def test_merge_rewrites_only_touched_dates(spark, scratch):
    raw = edge_readings(spark)
    cleaned = f"{scratch}/cleaned"
    incremental.merge_cleaned_readings(spark, raw.where("row_id < 9"), cleaned)
    before = _files(cleaned)
    dates = incremental.merge_cleaned_readings(spark, raw.where("row_id >= 9"), cleaned)
    after = _files(cleaned)
    untouched = [f for f in before if f.startswith("date=2018-04-01")]
    assert untouched and all(after.get(f) == before[f] for f in untouched)
    assert {str(d) for d in dates} == {"2018-04-02", "2018-04-04", "None"}
    assert spark.read.parquet(cleaned).count() == 12
    incremental.merge_cleaned_readings(spark, raw.where("row_id >= 9"), cleaned)
    assert spark.read.parquet(cleaned).count() == 12


def _write_csv(path: str, header: list[str], rows: list[list]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else ("NaN" if isinstance(v, float) and v != v else v) for v in r])


def test_csv_binds_columns_by_name(spark, scratch):
    # Labels with surrounding spaces must survive the round trip untrimmed.
    padded = edge_readings(spark).selectExpr(
        "row_id", "pump_id", "timestamp", "sensor_00", "sensor_01", "sensor_15",
        "CASE WHEN row_id = 0 THEN ' NORMAL' WHEN row_id = 10 THEN 'NORMAL ' ELSE machine_status END AS machine_status",
    )
    pdf = padded.toPandas()
    names = list(pdf.columns)
    header = [""] + names[1:]
    rows = pdf.astype(object).where(pdf.notna(), None).values.tolist()
    _write_csv(f"{scratch}/csv/a.csv", header, rows[:6])
    order = [0, 6, 5, 4, 3, 2, 1]
    _write_csv(f"{scratch}/csv/b.csv", [header[i] for i in order], [[r[i] for i in order] for r in rows[6:]])
    schema = edge_readings(spark).schema
    got = read_readings_csv(spark, f"{scratch}/csv/*.csv", schema=schema, parse_time=False).toPandas()
    expected = pdf.copy()
    expected.loc[expected["sensor_00"].isna() & (expected["row_id"] == 6), "sensor_00"] = NAN
    assert_same_rows(got, expected)
    assert pd.isna(got.loc[got.row_id == 6, "sensor_00"]).all()
    assert got["sensor_15"].isna().all()


def test_batch_refresh_reads_csv_exports(spark, scratch):
    from machine_health.plans.batch import run_batch
    from machine_health.schema import RAW_READINGS_SCHEMA

    # The edge cases widened to the full 55 exported columns (missing channels empty).
    wide = edge_readings(spark).select(
        *[
            (F.col(f.name) if f.name in edge_readings(spark).columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in RAW_READINGS_SCHEMA.fields
        ]
    )
    pdf = wide.toPandas()
    header = [""] + list(pdf.columns)[1:]
    _write_csv(f"{scratch}/raw/export.csv", header, pdf.astype(object).where(pdf.notna(), None).values.tolist())
    from_csv = run_batch(spark, f"{scratch}/raw/*.csv", f"{scratch}/out_csv", table="stats_from_csv", source_format="csv")
    wide.write.parquet(f"{scratch}/raw_parquet")
    from_parquet = run_batch(spark, f"{scratch}/raw_parquet", f"{scratch}/out_pq", table="stats_from_pq")
    assert_same_rows(from_csv.toPandas(), from_parquet.toPandas())
    assert from_csv.count() == 9


def test_csv_files_with_other_columns_keep_every_row(spark, scratch):
    schema = "row_id bigint, pump_id bigint, timestamp string, sensor_00 double, sensor_01 double, machine_status string"
    _write_csv(f"{scratch}/csv/extra.csv", ["", "pump_id", "timestamp", "note", "sensor_00", "sensor_01", "machine_status"],
               [[1, 7, "2018-04-01 00:00:00", "x", 1.5, 2.5, "NORMAL"]])
    _write_csv(f"{scratch}/csv/one pump.csv", ["", "timestamp", "sensor_00", "sensor_01", "machine_status"],
               [[2, "2018-04-01 00:01:00", NAN, None, " BROKEN"], [3, "junk", 1.0, "bad", None]])
    _write_csv(f"{scratch}/csv/missing.csv", ["timestamp", "", "pump_id", "sensor_01", "machine_status"],
               [["2018-04-01 00:02:00", 4, 8, 3.5, "NORMAL"]])
    wanted = spark.createDataFrame([], schema).schema
    got = read_readings_csv(spark, f"{scratch}/csv", schema=wanted, parse_time=False, pump_id=5).orderBy("row_id").collect()
    assert [tuple(r) for r in got if r.row_id != 2] == [
        (1, 7, "2018-04-01 00:00:00", 1.5, 2.5, "NORMAL"),
        (3, 5, "junk", 1.0, None, None),
        (4, 8, "2018-04-01 00:02:00", None, 3.5, "NORMAL"),
    ]
    assert got[1].pump_id == 5 and got[1].sensor_00 != got[1].sensor_00 and got[1].machine_status == " BROKEN"


def test_csv_headers_are_read_by_one_job(spark, scratch):
    schema = spark.createDataFrame([], "row_id bigint, timestamp string, sensor_00 double").schema
    jobs = []
    for files in (40, 60):
        for i in range(files):
            _write_csv(f"{scratch}/{files}/{i}.csv", ["", "timestamp", "sensor_00"], [[i, "x", 0.5]] * 30)
        open(f"{scratch}/{files}/empty.csv", "w").close()
        spark.sparkContext.setJobGroup(f"headers-{files}", "headers")
        readings = read_readings_csv(spark, f"{scratch}/{files}", schema=schema, parse_time=False)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"headers-{files}")))
        assert readings.count() == 30 * files
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_merge_reads_only_dates_that_can_hold_its_rows(spark, scratch):
    cleaned = f"{scratch}/cleaned"
    rows = [(day * 100_000 + i, 1, f"2018-04-{day:02d} 00:{i:02d}:00", 1.0, "NORMAL") for day in range(1, 10) for i in range(5)]
    rows.append((100_007, 1, "2018-04-08 12:00:00", 1.0, "NORMAL"))  # a late row, far from its neighbours
    raw = spark.createDataFrame(rows, "row_id bigint, pump_id bigint, timestamp string, sensor_00 double, machine_status string")
    incremental.merge_cleaned_readings(spark, raw, cleaned)
    batch = clean_readings(raw.where("row_id = 100001").withColumn("timestamp", F.lit("2018-04-20 00:00:00")))
    assert {d.day for d in incremental._same_block_dates(spark, batch, cleaned)} == {1, 8}
    moved = incremental.merge_cleaned_readings(spark, raw.where("row_id = 100001").withColumn("timestamp", F.lit("2018-04-20 00:00:00")), cleaned)
    assert {d.day for d in moved} == {1, 20}
    again = incremental.merge_cleaned_readings(spark, raw.where("row_id = 100001"), cleaned)
    assert {d.day for d in again} == {1, 20}
    assert spark.read.parquet(cleaned).count() == len(rows)


def test_csv_file_without_an_index_column_is_named(spark, scratch):
    _write_csv(f"{scratch}/csv/noindex.csv", ["pump_id", "timestamp", "machine_status"], [[1, "2018-04-01 00:00:00", "NORMAL"]])
    with pytest.raises(ValueError, match="noindex.csv"):
        read_readings_csv(spark, f"{scratch}/csv")


def test_views_follow_the_table(spark, scratch):
    raw = edge_readings(spark)
    raw.where("row_id < 4").write.parquet(f"{scratch}/first")
    raw.write.parquet(f"{scratch}/second")
    raw.where("row_id = 11").write.parquet(f"{scratch}/undated")
    raw.where("row_id < 0").write.parquet(f"{scratch}/empty")
    outputs = BatchOutputs(f"{scratch}/out", table="stats_followed")
    run_daily_batch(spark, f"{scratch}/first", outputs)
    register_summary_views(spark, "stats_followed", "stg_followed", "summary_followed")

    def totals():
        return [tuple(r) for r in spark.newSession().sql(
            "SELECT string(date), total_count, total_broken, recovering_count, broken_rate FROM summary_followed ORDER BY date"
        ).collect()]

    assert totals() == [("2018-04-01", 4, 1, 1, 25.0)]
    both = [("2018-04-01", 4, 1, 1, 25.0), ("2018-04-02", 6, 1, 2, 16.6667), ("2018-04-04", 1, 0, 0, 0.0)]
    run_daily_batch(spark, f"{scratch}/second", outputs)
    assert totals() == both
    for source in ("undated", "empty"):
        table = run_daily_batch(spark, f"{scratch}/{source}", outputs)
        assert dict(table.dtypes)["date"] == "date" and totals() == []
    run_daily_batch(spark, f"{scratch}/second", BatchOutputs(f"{scratch}/elsewhere", table="stats_followed"))
    assert totals() == both


def test_merge_moves_the_only_reading_of_a_day(spark, scratch):
    raw = edge_readings(spark)
    cleaned, stats = f"{scratch}/cleaned", f"{scratch}/stats"
    incremental.build_daily_stats(spark, raw, cleaned, stats)
    before = _files(stats)
    moved = raw.where("row_id = 10").withColumn("timestamp", F.lit("2018-04-05 00:00:00"))
    after = incremental.upsert_daily_stats(spark, moved, cleaned, stats)
    corrected = raw.where("row_id <> 10").unionByName(moved)
    full = daily_status_stats(corrected)
    assert_same_rows(after.select(*full.columns).toPandas(), full.toPandas())
    assert spark.read.parquet(cleaned).where("row_id = 10").count() == 1
    untouched = [f for f in before if not f.startswith("date=2018-04-04")]
    assert untouched and all(_files(stats).get(f) == before[f] for f in untouched)
