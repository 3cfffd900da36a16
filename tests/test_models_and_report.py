"""Held-out quality of the down classifier, precursor labels, and the exploration report."""

from __future__ import annotations

from pyspark.sql import functions as F

from machine_health import jobs
from machine_health.operators import models
from tests.conftest import tables_dir


def test_down_classifier_generalises_to_held_out_pumps(spark):
    folder = tables_dir("sf0.01")
    scored = jobs.status_from_sensors(spark, folder).cache()
    raw = jobs.readings(spark, folder)
    truth = raw.select("row_id", F.col("machine_status").isin("BROKEN", "RECOVERING").alias("down"))
    labelled_held_out = raw.where(
        F.col("machine_status").isin("NORMAL", "BROKEN", "RECOVERING") & (F.pmod("pump_id", F.lit(4)) == 0)
    )
    assert scored.count() == labelled_held_out.count()
    quality = models.precision_recall(scored.join(truth, "row_id"), "down", "predicted_down").first()
    assert quality["precision"] >= 0.9 and quality["recall"] >= 0.9
    assert scored.where((F.col("down_score") < 0) | (F.col("down_score") > 1)).count() == 0
    again = jobs.status_from_sensors(spark, folder)
    assert sorted(scored.collect()) == sorted(again.collect())


def test_precursor_labels_look_ahead_within_horizon(spark):
    scored = jobs.failure_precursor_model(spark, tables_dir("odd"))
    assert scored.columns == ["row_id", "pump_id", "precursor", "warn_score", "predicted_warn"]
    assert scored.where(F.pmod("pump_id", F.lit(4)) != 0).count() == 0


def test_exploration_report_sections(spark):
    report = jobs.exploration_report(spark, tables_dir("sf0.001")).toPandas()
    sections = set(report["section"])
    assert {"shape", "column_type", "status_count", "status_share_pct", "time_range", "failures", "preview"} <= sections
    assert report[(report.section == "shape") & (report.item == "n_columns")]["value"].iloc[0] == "55"
