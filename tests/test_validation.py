"""Readings that break a rule are set aside with the reasons; the others are left as they are."""

from __future__ import annotations

from machine_health.operators.validation import check_readings, split_readings
from tests.fixtures import EDGE_SCHEMA, NAN

# Made up for the test: equal rows with NULL and NaN, and a row that only differs in where the NULL stands.
ROWS = [
    (0, 1, "2018-04-01 00:00:00", NAN, None, 1.0, "NORMAL"),
    (1, 1, "2018-04-01 00:00:00", NAN, None, 1.0, "NORMAL"),
    (2, 1, "2018-04-01 00:00:00", None, NAN, 1.0, "NORMAL"),
    (3, 1, "2018-02-30 00:00:00", 1.0, 1.0, 1.0, "broken"),
    (4, 1, "2018-02-30 00:00:00", 1.0, 1.0, 1.0, "broken"),
    (5, 1, None, 1.0, 1.0, 1.0, "BROKEN"),
    (6, 1, "2018-04-01 00:00:00", 1.0, 1.0, 1.0, None),
]


def test_reasons_and_tables(spark, scratch):
    raw = spark.createDataFrame(ROWS, EDGE_SCHEMA)
    split_readings(raw, f"{scratch}/accepted", f"{scratch}/quarantine")
    aside = {r.row_id: r.reasons for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert aside == {1: ["repeat"], 3: ["time", "status"], 4: ["time", "status", "repeat"], 5: ["time"], 6: ["status"]}
    accepted = spark.read.parquet(f"{scratch}/accepted")
    assert accepted.columns == raw.columns
    assert sorted(r.row_id for r in accepted.collect()) == [0, 2]
    assert check_readings(accepted).where("size(reasons) > 0").isEmpty()
