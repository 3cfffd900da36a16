"""Raw readings: Parquet exports and CSV files with a blank index header."""

from __future__ import annotations

import csv
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from machine_health.functions.timestamps import READING_TIME_SQL, parse_reading_time
from machine_health.schema import PUMP_ID, RAW_READINGS_SCHEMA, ROW_ID, SENSORS, TIMESTAMP
from machine_health.sources.tables import write_parquet


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw readings, columns as exported with the timestamp still text.

    ``fmt="parquet"`` reads Parquet exports; ``fmt="csv"`` reads CSV files with
    a blank index header through :func:`read_readings_csv`, with fixed types.
    """
    if fmt == "csv":
        return read_readings_csv(spark, path, parse_time=False)
    return spark.read.format(fmt).load(path)


def read_readings_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RAW_READINGS_SCHEMA,
    parse_time: bool = True,
    pump_id: int = 1,
) -> DataFrame:
    """Read raw readings from CSV files whose header names the columns.

    The unnamed header column is the row index, bound to ``row_id``; a file
    without one raises an error that names it.  Files are grouped by their
    header, and each group is one read with the fixed types of ``schema``, so
    the order of columns does not matter.  Columns a file lacks are NULL,
    except that exports of a single pump, without a pump column, get the given
    ``pump_id``; columns outside ``schema`` are ignored.  Empty cells are NULL,
    ``NaN`` stays NaN, and status text is kept untrimmed.
    """
    readings = spark.createDataFrame([], schema)
    for header, files in _files_by_header(spark, path).items():
        readings = readings.unionByName(_read_layout(spark, files, header, schema, pump_id))
    if parse_time:
        readings = readings.withColumn(TIMESTAMP, parse_reading_time(TIMESTAMP))
    return readings


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Files with the same header, under its column names; empty files are left out.

    One job reads all headers, with a task for each file that stops after the
    first line.  Its own session keeps these scan settings from other reads.
    """

    # Defined here, so that executors need no copy of this library.
    def first_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, line in enumerate(batch.column("value").to_pylist()):
                if line.strip():
                    yield batch.slice(i, 1)
                    return

    session = spark.newSession()
    whole_file = str(1 << 50)
    session.conf.set("spark.sql.files.maxPartitionBytes", whole_file)
    session.conf.set("spark.sql.files.openCostInBytes", whole_file)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    lines = session.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    files: dict[tuple[str, ...], list[str]] = {}
    for line, file in lines.mapInArrow(first_line, "value string, file string").collect():
        header = next(csv.reader([line.removeprefix("\ufeff")]))
        files.setdefault(tuple(header), []).append(unquote(file))
    return files


def _read_layout(
    spark: SparkSession, files: list[str], header: tuple[str, ...], schema: T.StructType, pump_id: int
) -> DataFrame:
    """The readings of CSV files that share one header."""
    index = next((i for i, name in enumerate(header) if name.strip() in ("", ROW_ID)), None)
    if index is None:
        raise ValueError(f"no unnamed index column in the header of {files[0]}")
    types = {f.name: f.dataType for f in schema.fields}
    cells = T.StructType()
    for i, name in enumerate(header):
        if i == index:
            cells.add(ROW_ID, types[ROW_ID])
        elif name in types and name != ROW_ID and name not in cells.names:
            cells.add(name, types[name])
        else:
            cells.add(f"_ignored_{i}", T.StringType())
    rows = spark.read.schema(cells).option("header", True).csv(files)

    def column(field: T.StructField):
        if field.name not in cells.names:
            return F.lit(pump_id if field.name == PUMP_ID else None).cast(field.dataType)
        return F.nullif(field.name, F.lit("")) if isinstance(field.dataType, T.StringType) else F.col(field.name)

    return rows.select(*[column(f).alias(f.name) for f in schema.fields])


def write_readings(cleaned: DataFrame, path: str) -> None:
    """Replace the cleaned readings at ``path``, partitioned by ``date`` (NULL dates kept)."""
    write_parquet(cleaned, path, partition_by=("date",), balance=True)


def write_daily_stats(stats: DataFrame, path: str) -> None:
    """Replace the daily statistics at ``path`` (a small, unpartitioned Parquet output)."""
    write_parquet(stats, path)


# Raw readings with only the timestamp parsed, as DuckDB SQL over ``pump_readings``.
READINGS_WITH_PARSED_TIME_SQL = (
    "SELECT row_id, pump_id, "
    + READING_TIME_SQL.format(col='"timestamp"')
    + ' AS "timestamp", '
    + ", ".join(SENSORS)
    + ", machine_status FROM pump_readings"
)
