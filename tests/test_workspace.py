"""Where jobs keep intermediate results."""

from __future__ import annotations

import os
from types import SimpleNamespace

from machine_health.workspace import checkpoint_root, new_run_folder, reliable_checkpoint


def test_run_folders_are_fresh_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_without_a_checkpoint_folder_the_warehouse_is_used():
    settings = {"spark.sql.warehouse.dir": "hdfs:///warehouse/"}
    session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    assert checkpoint_root(session) == "hdfs:///warehouse/checkpoints"


def test_checkpoint_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    saved = reliable_checkpoint(df)
    assert sorted(r[0] for r in saved.select("twice").collect()) == [2 * i for i in range(100)]
    assert "Scan ExistingRDD" in saved._jdf.queryExecution().executedPlan().toString()
    assert os.path.isdir(spark.sparkContext.getCheckpointDir().replace("file:", ""))
