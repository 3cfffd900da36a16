"""A notebook-style exploration of the readings as one long-form report.

Each section is a small Spark aggregate over the readings -- shape, column
types and completeness, status counts and shares, time range, failure slices,
recovering days, a preview -- and the sections are stacked into rows of
``(section, item, value)`` text, so the report can be stored, diffed or shown
as a table.  Nothing is collected to build it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machine_health.functions.status import not_exactly
from machine_health.operators import failures, profiling
from machine_health.operators.cleaning import with_status
from machine_health.schema import NORMAL, ROW_ID, STATUS, TIMESTAMP


def _rows(section: str, df: DataFrame, item, value) -> DataFrame:
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), value.cast("string").alias("value"))


def exploration_report(raw: DataFrame, preview_rows: int = 5) -> DataFrame:
    shape = profiling.readings_shape(raw)
    profile = profiling.column_profile(raw)
    counts = profiling.status_counts(raw)
    shares = profiling.status_share(raw)
    span = profiling.time_range(raw)
    broken = with_status(raw)
    # One set of frames serves both slices: the lead-up is its offsets -5..0,
    # the context its non-NORMAL members.
    frames = failures.failure_frames(raw, before=30, after=5)
    lead_up = frames.where(F.col("row_offset").between(-5, 0))
    context = frames.where(not_exactly(NORMAL))
    recovering = profiling.status_dates(raw)
    preview = profiling.readings_preview(raw, preview_rows)

    parts = [
        _rows("shape", shape, F.lit("n_rows"), F.col("n_rows")),
        _rows("shape", shape, F.lit("n_columns"), F.col("n_columns")),
        _rows("column_type", profile, F.col("column_name"), F.col("data_type")),
        _rows("column_missing_pct", profile, F.col("column_name"), F.round("missing_pct", 4)),
        _rows("status_count", counts, F.col(STATUS), F.col("count")),
        _rows("status_share_pct", shares, F.col(STATUS), F.round("pct", 4)),
        _rows("time_range", span, F.lit("first_ts"), F.col("first_ts")),
        _rows("time_range", span, F.lit("last_ts"), F.col("last_ts")),
        _rows("time_range", span, F.lit("span_seconds"), F.col("span_seconds")),
        _rows("failures", broken.agg(F.count(F.lit(1)).alias("n")), F.lit("broken_readings"), F.col("n")),
        _rows("failures", lead_up.agg(F.count(F.lit(1)).alias("n")), F.lit("lead_up_rows"), F.col("n")),
        _rows("failures", context.agg(F.count(F.lit(1)).alias("n")), F.lit("context_rows"), F.col("n")),
        _rows("recovering_dates", recovering, F.col("date"), F.lit("RECOVERING")),
        _rows("preview", preview, F.col(ROW_ID), F.concat_ws(" | ", F.col(TIMESTAMP), F.col(STATUS))),
    ]
    return reduce(DataFrame.unionByName, parts)
