"""Parquet outputs and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _balanced(df: DataFrame, partition_by: tuple[str, ...], balance: bool) -> DataFrame:
    """Optionally group rows by output partition before a partitioned write.

    The ``rebalance`` hint lets adaptive execution size the write tasks: small
    partitions are coalesced into few files, and a large one (a busy day) is
    split over several tasks instead of landing in one.  It costs a shuffle
    of the rows written, so it suits small outputs (statistics, merged
    batches); a full table is written straight from its scan tasks, each of
    which sorts its rows by partition before writing.
    """
    return df.hint("rebalance", *partition_by) if partition_by and balance else df


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), balance: bool = False) -> None:
    """Replace the Parquet output at ``path``; NULL partition values are kept."""
    writer = _balanced(df, partition_by, balance).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...], balance: bool = True) -> None:
    """Rewrite only the partitions of ``path`` that ``df`` has rows for."""
    (
        _balanced(df, partition_by, balance)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table with a schema lies at ``path``."""
    try:
        spark.read.parquet(path).schema
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True


def empty_partitions(spark: SparkSession, schema: T.StructType, path: str, partitions: list[dict]) -> None:
    """Leave the given partitions of ``path``, each a value per partition column in order, without rows."""
    for values in partitions:
        folder = "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in values.items())
        columns = T.StructType([f for f in schema.fields if f.name not in values])
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/{folder}")


def replace_table(spark: SparkSession, source_path: str, name: str, location: str | None = None) -> DataFrame:
    """Replace catalog table ``name`` with the Parquet files at ``source_path``.

    The table is overwritten, never appended to.  With ``location`` it is an
    external table stored there; otherwise it lives in the warehouse.
    """
    writer = spark.read.parquet(source_path).write.mode("overwrite").format("parquet")
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return spark.table(name)


def load_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Replace catalog table ``name`` with the Parquet files at ``path``, in the warehouse."""
    return replace_table(spark, path, name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table or view by name."""
    return spark.table(name)
