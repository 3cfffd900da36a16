"""The daily batch refresh and the SQL summary models on top of it.

The refresh is a full recompute that is safe to repeat: every output is
replaced, never appended.  Readings are read once; the statistics are computed
from the cleaned output just written, whose ``date`` partitions and columnar
layout mean the aggregate reads two columns and no sensor values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from machine_health.operators.cleaning import clean_readings
from machine_health.operators.daily import daily_status_stats, order_daily
from machine_health.sources.readings import read_readings, write_daily_stats, write_readings
from machine_health.sources.tables import replace_table

STATS_TABLE = "daily_status_stats"
STAGING_VIEW = "stg_daily_status_stats"
SUMMARY_VIEW = "daily_failure_summary"

# Statistics of readings with a date.
STAGING_SELECT = """
SELECT date, machine_status, count, anomaly_count, anomaly_rate, broken_count
FROM {table} WHERE date IS NOT NULL
"""

# Readings, breaks and recoveries per date, with the share of breaks in percent.
SUMMARY_SELECT = """
SELECT date, sum(count) AS total_count, sum(broken_count) AS total_broken,
    sum(CASE WHEN machine_status = 'RECOVERING' THEN count ELSE 0 END) AS recovering_count,
    round(sum(broken_count) * 100D / sum(count), 4) AS broken_rate
FROM {staging} GROUP BY date
"""


@dataclass(frozen=True)
class BatchOutputs:
    """Locations a refresh writes to, all below one output folder."""

    root: str
    table: str = STATS_TABLE

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned_readings"

    @property
    def stats(self) -> str:
        return f"{self.root}/daily_status_stats"

    @property
    def table_location(self) -> str:
        return f"{self.root}/tables/{self.table}"


def run_daily_batch(
    spark: SparkSession,
    source: str,
    outputs: BatchOutputs,
    source_format: str = "parquet",
) -> DataFrame:
    """Full refresh: read, clean, write cleaned readings by date, aggregate, write, replace the table.

    Cleaned readings are written partitioned by ``date`` (NULL dates in their
    own partition); statistics per (date, exact status) are written as
    Parquet and then replace the catalog table ``outputs.table``.  Returns the
    table ordered by date.
    """
    raw = read_readings(spark, source, fmt=source_format)
    cleaned = clean_readings(raw)
    write_readings(cleaned, outputs.cleaned)
    # With a known schema, folder names without any date cannot change the type of ``date``.
    stats = daily_status_stats(spark.read.schema(cleaned.schema).parquet(outputs.cleaned))
    write_daily_stats(stats, outputs.stats)
    table = replace_table(spark, outputs.stats, outputs.table, location=outputs.table_location)
    return order_daily(table)


def run_batch(spark: SparkSession, source: str, output_dir: str, table: str = STATS_TABLE, source_format: str = "parquet") -> DataFrame:
    """The full refresh with every output below ``output_dir``; returns the statistics table."""
    return run_daily_batch(spark, source, BatchOutputs(output_dir, table), source_format)


def register_views(spark: SparkSession, table: str = STATS_TABLE) -> DataFrame:
    """Expose staging and summary over ``table`` under their default view names."""
    return register_summary_views(spark, table)


def register_summary_views(
    spark: SparkSession,
    table: str = STATS_TABLE,
    staging_view: str = STAGING_VIEW,
    summary_view: str = SUMMARY_VIEW,
) -> DataFrame:
    """Expose the staging relation and the daily failure summary as named SQL views.

    The views belong to the catalog, so every session can query them, and they
    look the table up at each query, so they show its latest refresh.  Returns
    the summary view ordered by date.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {staging_view} AS {STAGING_SELECT.format(table=table)}")
    spark.sql(f"CREATE OR REPLACE VIEW {summary_view} AS {SUMMARY_SELECT.format(staging=staging_view)}")
    return order_daily(spark.table(summary_view))
