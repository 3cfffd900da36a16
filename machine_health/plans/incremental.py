"""Incremental merges of new reading batches into partitioned tables.

The cleaned-readings table is the source of truth: a batch is merged into it
by ``row_id``, rewriting only the ``date`` partitions the batch touches, so a
repeated merge finds its rows already there and changes nothing.  The daily
statistics are then recomputed for the (date, status) groups that the batch
touches, and only the partitions of those groups are replaced -- the result
always equals a full refresh.

``<cleaned_path>_blocks`` lists which blocks of ``ROW_ID_BLOCK`` row ids each date
has held.  A merge looks for the rows it replaces only in dates that share a
block with the batch, so its cost follows the batch and not the table.  Blocks
are listed before their rows are written and never taken back: after a stopped
merge, the list names at most too many dates.

New cleaned partitions are staged in a fresh folder first: the staged copy
cuts the lineage, so the final overwrite never reads the partitions it is
replacing.  The statistics are read from the cleaned table and written to
their own, so they need no staging.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machine_health.operators.cleaning import clean_readings
from machine_health.operators.daily import daily_status_stats
from machine_health.schema import ROW_ID, STATUS
from machine_health.sources.tables import empty_partitions, overwrite_partitions, table_exists, write_parquet
from machine_health.workspace import new_run_folder, written

# Row ids are line numbers of the exports, so neighbours mostly fall on the same date.
ROW_ID_BLOCK = 4096

# The statistics are partitioned by these: ``status_key`` stands for the exact status text.
STATS_PARTITIONS = ("date", "status_key")


def _read_dated(spark: SparkSession, path: str) -> DataFrame:
    """A table partitioned by date; the type holds even if no partition names a date."""
    return spark.read.parquet(path).withColumn("date", F.col("date").cast("date"))


def _on_dates(df: DataFrame, dates: list[datetime.date | None]) -> DataFrame:
    """Rows whose ``date`` partition is one of ``dates`` (NULL included); prunes partitions."""
    known = [d for d in dates if d is not None]
    cond = F.col("date").isin(known) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col("date").isNull()
    return df.where(cond)


def _dates(df: DataFrame) -> list[datetime.date | None]:
    """Distinct dates: one value per calendar day, small by construction."""
    return [r["date"] for r in df.select("date").distinct().collect()]


def _row_id_blocks(rows: DataFrame) -> DataFrame:
    return rows.select("date", F.floor(F.col(ROW_ID) / ROW_ID_BLOCK).alias("block")).distinct()


def _same_block_dates(spark: SparkSession, batch: DataFrame, cleaned_path: str) -> list[datetime.date | None]:
    """Dates of the cleaned table that can hold row ids of the batch."""
    blocks = f"{cleaned_path}_blocks"
    if not table_exists(spark, blocks):
        _row_id_blocks(_read_dated(spark, cleaned_path)).write.parquet(blocks)
    return _dates(spark.read.parquet(blocks).join(_row_id_blocks(batch).select("block"), "block", "left_semi"))


def _touched_rows(spark: SparkSession, batch: DataFrame, cleaned_path: str) -> DataFrame:
    """Date and status of the batch's cleaned rows and of the rows they replace."""
    columns = ("date", STATUS)
    if not table_exists(spark, cleaned_path):
        return batch.select(*columns)
    candidates = _on_dates(_read_dated(spark, cleaned_path), _same_block_dates(spark, batch, cleaned_path))
    replaced = candidates.join(batch.select(ROW_ID), ROW_ID, "left_semi")
    return batch.select(*columns).union(replaced.select(*columns))


def merge_cleaned_readings(spark: SparkSession, batch_raw: DataFrame, cleaned_path: str) -> list:
    """Upsert a batch of raw readings into the cleaned table; returns the dates rewritten.

    Touched dates are the batch's own dates plus the current dates of any
    existing rows with the same ``row_id`` (a corrected reading may move to a
    new day).  Each touched partition is rewritten with its rows not in the
    batch plus the batch's rows for that date, so every ``row_id`` appears
    once; a date whose rows have all moved away is left empty.
    """
    batch = written(clean_readings(batch_raw), "cleaned-batch")
    return _merge(spark, batch, _dates(_touched_rows(spark, batch, cleaned_path)), cleaned_path)


def _merge(spark: SparkSession, batch: DataFrame, dates: list[datetime.date | None], cleaned_path: str) -> list:
    """Put a cleaned batch into the cleaned table, whose rows it replaces lie on ``dates``."""
    exists = table_exists(spark, cleaned_path)
    _row_id_blocks(batch).write.mode("append").parquet(f"{cleaned_path}_blocks")
    if not exists:
        write_parquet(batch, cleaned_path, partition_by=("date",), balance=True)
        return dates
    kept = _on_dates(_read_dated(spark, cleaned_path), dates).join(batch.select(ROW_ID), ROW_ID, "left_anti")
    merged = kept.unionByName(batch)
    staging = new_run_folder(spark, "cleaned-merge")
    write_parquet(merged, staging, partition_by=("date",), balance=True)
    staged = spark.read.schema(merged.schema).parquet(staging)
    # New rows go in before old copies go, so a stopped merge loses nothing and can be repeated.
    overwrite_partitions(staged, cleaned_path, ("date",), balance=False)
    left = set(_dates(staged))
    empty_partitions(spark, merged.schema, cleaned_path, [{"date": d} for d in dates if d not in left])
    return dates


def _partitioned_stats(cleaned: DataFrame) -> DataFrame:
    return daily_status_stats(cleaned).withColumn("status_key", _status_key())


def _status_key() -> F.Column:
    """A folder name for a status, whatever characters its text holds."""
    return F.concat(F.lit("s"), F.hex(F.xxhash64(STATUS)))


def build_daily_stats(spark: SparkSession, batch_raw: DataFrame, cleaned_path: str, stats_path: str) -> DataFrame:
    """First load: cleaned table and statistics, partitioned by date and status, from one batch."""
    merge_cleaned_readings(spark, batch_raw, cleaned_path)
    stats = _partitioned_stats(_read_dated(spark, cleaned_path))
    write_parquet(stats, stats_path, partition_by=STATS_PARTITIONS, balance=True)
    return _read_dated(spark, stats_path)


def upsert_daily_stats(spark: SparkSession, batch_raw: DataFrame, cleaned_path: str, stats_path: str) -> DataFrame:
    """Merge a batch and refresh the statistics of the (date, status) groups it touches.

    Other groups keep their files.  The touched groups are recorded beside the
    statistics, in ``<stats_path>_pending``, before anything is changed: if the
    job stops halfway, the next merge finishes them.  Re-applying a batch finds
    every row already merged and writes the same statistics again.
    """
    pending = f"{stats_path}_pending"
    batch = written(clean_readings(batch_raw), "cleaned-batch")
    touched = written(_touched_rows(spark, batch, cleaned_path).distinct(), "touched-groups")
    touched.select("date", _status_key().alias("status_key")).write.mode("append").parquet(pending)
    _merge(spark, batch, _dates(touched), cleaned_path)

    groups = spark.read.parquet(pending).distinct()
    stats = _partitioned_stats(_on_dates(_read_dated(spark, cleaned_path), _dates(groups)))
    same_group = F.col("s.date").eqNullSafe(F.col("g.date")) & (F.col("s.status_key") == F.col("g.status_key"))
    fresh = stats.alias("s").join(groups.alias("g"), same_group, "left_semi")
    overwrite_partitions(fresh, stats_path, STATS_PARTITIONS)
    # Groups that lost all their readings: only statuses that were corrected away.
    current = _read_dated(spark, stats_path)
    gone = current.alias("s").join(groups.alias("g"), same_group, "left_semi").select(*STATS_PARTITIONS)
    gone = gone.exceptAll(fresh.select(*STATS_PARTITIONS)).collect()
    empty_partitions(spark, fresh.schema, stats_path, [r.asDict() for r in gone])
    write_parquet(spark.createDataFrame([], groups.schema), pending)
    return _read_dated(spark, stats_path)
