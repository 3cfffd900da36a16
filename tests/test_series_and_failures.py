"""Series numbering against a brute-force version, and failure operators on edge cases."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from machine_health.functions.status import is_exactly, not_exactly
from machine_health.operators import failures
from machine_health.operators.series import number_series
from tests.fixtures import edge_readings

STATUSES = ["NORMAL", "NORMAL", "NORMAL", "BROKEN", "RECOVERING", None, "broken"]


def _random_series(n: int, seed: int):
    """Made-up readings: a hot pump with most rows, repeated times, NULL times and statuses."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(n):
        pump = 7 if rng.random() < 0.6 else rng.randint(1, 5)
        ts = None if rng.random() < 0.05 else pd.Timestamp("2026-03-01") + pd.Timedelta(seconds=rng.randint(0, 4000))
        rows.append((row_id, pump, ts.to_pydatetime() if ts is not None else None, rng.choice(STATUSES)))
    return rows


def _brute_force(rows):
    df = pd.DataFrame(rows, columns=["row_id", "pump_id", "ts", "machine_status"]).dropna(subset=["ts"])
    out = {}
    for pump, g in df.groupby("pump_id"):
        g = g.sort_values(["ts", "row_id"]).reset_index(drop=True)
        st = list(g["machine_status"])
        for i, r in g.iterrows():
            later_normal = [j for j in range(i + 1, len(g)) if st[j] == "NORMAL"]
            later_not_broken = [j for j in range(i + 1, len(g)) if st[j] != "BROKEN"]
            out[r["row_id"]] = (
                i,
                len(g),
                st[i - 1] if i > 0 else None,
                later_normal[0] if later_normal else None,
                later_not_broken[0] if later_not_broken else None,
            )
    return out


@pytest.mark.parametrize("partitions", [1, 3, 37])
def test_numbering_matches_brute_force_across_blocks(spark, partitions):
    rows = _random_series(600, seed=partitions)
    df = spark.createDataFrame(rows, "row_id bigint, pump_id bigint, ts timestamp_ntz, machine_status string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        series = number_series(
            df,
            carry=("machine_status",),
            previous=("machine_status",),
            following={
                "next_normal": (is_exactly("NORMAL"), ("ts",)),
                "run_end": (not_exactly("BROKEN"), ("machine_status",)),
            },
        )
        got = {
            r["row_id"]: (
                r["pos"],
                r["series_length"],
                r["prev_machine_status"],
                r["next_normal"]["pos"] if r["next_normal"] else None,
                r["run_end"]["pos"] if r["run_end"] else None,
            )
            for r in series.collect()
        }
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == _brute_force(rows)


def _frames(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["failure_row_id"], []).append(r["row_id"])
    return {k: sorted(v) for k, v in out.items()}


def test_lead_up_and_context_clip_and_overlap(spark):
    raw = edge_readings(spark)
    assert _frames(failures.failure_lead_up(raw)) == {2: [0, 1, 2], 7: [2, 3, 4, 5, 6, 7]}
    assert _frames(failures.failure_context(raw)) == {2: [2, 3, 4, 7], 7: [2, 3, 4, 7, 8, 9]}
    offsets = {r["row_id"]: r["row_offset"] for r in failures.failure_lead_up(raw).where("failure_row_id = 7").collect()}
    assert offsets == {2: -5, 3: -4, 4: -3, 5: -2, 6: -1, 7: 0}


def test_transitions(spark):
    got = {(r[0], r[1]): r[2] for r in failures.status_transitions(edge_readings(spark)).collect()}
    assert got == {
        ("NORMAL", "BROKEN"): 2,
        ("BROKEN", "RECOVERING"): 2,
        ("RECOVERING", "NORMAL"): 1,
        ("RECOVERING", None): 1,
        (None, "NORMAL"): 1,
    }


def test_episodes_and_reliability(spark):
    raw = edge_readings(spark)
    episodes = {r["first_row_id"]: r for r in failures.failure_episodes(raw).collect()}
    assert set(episodes) == {2, 7}
    assert episodes[2]["broken_rows"] == 1 and episodes[2]["downtime_seconds"] == 180.0
    assert str(episodes[2]["recovery_start"]) == "2018-04-01 23:59:00"
    assert str(episodes[7]["normal_again"]) == "2018-04-04 00:00:00"
    rel = failures.pump_reliability(raw).collect()[0]
    assert rel["readings"] == 12 and rel["failures"] == 2 and rel["broken_readings"] == 2
    assert rel["mean_downtime_seconds"] == pytest.approx((180.0 + 172_620.0) / 2)


def test_gaps_ignore_repeats(spark):
    # The edge cases plus a made-up repeat of row 4.
    raw = edge_readings(spark).union(edge_readings(spark).where("row_id = 4").withColumn("row_id", F.lit(99)))
    got = [(str(r["gap_start"]), r["gap_seconds"]) for r in failures.reading_gaps(raw).collect()]
    assert got == [("2018-04-02 00:05:00", 172_500.0)]


def test_profile_separates_near_from_normal(spark):
    # Made-up normal readings a day after the edge cases, far from both failures.
    later = spark.createDataFrame(
        [(20 + i, 1, f"2018-04-05 00:{i:02d}:00", 3.0 + (i % 2), 1.0, None, "NORMAL") for i in range(10)],
        edge_readings(spark).schema,
    )
    got = {r["sensor"]: r for r in failures.sensor_failure_profile(edge_readings(spark).union(later)).collect()}
    # Failure 7 sits at position 7, so its frame reaches position 12: rows 20 and 21.
    near = [2.5, 2.4, 0.5, 0.0, 2.3, 0.4, 0.1, 2.2, 2.5, 3.0, 4.0]
    normal = [3.0 + (i % 2) for i in range(2, 10)]
    assert got["sensor_00"]["near_mean"] == pytest.approx(sum(near) / len(near))
    assert got["sensor_00"]["normal_mean"] == pytest.approx(sum(normal) / len(normal))
    assert got["sensor_00"]["normal_stddev"] == pytest.approx(pd.Series(normal).std())
    assert got["sensor_15"]["near_mean"] is None and got["sensor_15"]["normal_stddev"] is None


def test_traces_keep_raw_values(spark):
    traces = failures.failure_sensor_traces(edge_readings(spark))
    # Failure 2 (position 2) frames positions 0-7; failure 7 frames 0-10, the end of the series.
    assert traces.count() == (8 + 11) * 3
    nan_row = traces.where("failure_row_id = 7 AND row_id = 6 AND sensor = 'sensor_00'").collect()
    assert len(nan_row) == 1 and nan_row[0]["value"] != nan_row[0]["value"]


def _brute_force_frames(rows, before, after):
    df = pd.DataFrame(rows, columns=["row_id", "pump_id", "ts", "machine_status"]).dropna(subset=["ts"])
    out = set()
    for _, g in df.groupby("pump_id"):
        g = g.sort_values(["ts", "row_id"]).reset_index(drop=True)
        for i, r in g.iterrows():
            if r["machine_status"] == "BROKEN":
                for j in range(max(0, i - before), min(len(g), i + after + 1)):
                    out.add((r["row_id"], j - i, g.loc[j, "row_id"]))
    return out


@pytest.mark.parametrize("partitions", [1, 4, 29])
def test_frames_match_brute_force_across_blocks(spark, partitions):
    from machine_health.operators.series import frames_around, index_series

    rows = _random_series(500, seed=100 + partitions)
    df = spark.createDataFrame(rows, "row_id bigint, pump_id bigint, ts timestamp_ntz, machine_status string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        series = index_series(df, carry=("machine_status",))
        frames = frames_around(series, is_exactly("BROKEN"), 4, 2)
        got = {(r["anchor_row_id"], r["row_offset"], r["row_id"]) for r in frames.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == _brute_force_frames(rows, 4, 2)


def test_dropouts_follow_the_series(spark):
    got = sorted(
        (r["sensor"], str(r["dropout_start"]), str(r["resumed_at"]), r["readings"])
        for r in failures.sensor_dropouts(edge_readings(spark)).collect()
    )
    assert got == [
        ("sensor_00", "2018-04-01 23:59:00", "2018-04-02 00:00:00", 1),
        ("sensor_00", "2018-04-02 00:02:00", "2018-04-02 00:03:00", 1),
        ("sensor_01", "2018-04-01 23:57:00", "2018-04-01 23:58:00", 1),
        ("sensor_01", "2018-04-02 00:04:00", "2018-04-02 00:05:00", 1),
        ("sensor_15", "2018-04-01 23:56:00", "None", 11),
    ]
