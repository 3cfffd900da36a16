"""Results of stateful streams, kept as snapshots and the changes since.

Each micro-batch adds the current rows of the groups that it changed.  After a
number of batches, a period, the newest row of every group goes into a
snapshot.  A reader opens the newest snapshot and the changes after it, however
long the stream has run.  Nothing that readers use is replaced, so they always
find a complete table, and a batch that is repeated after a failure writes its
own folder again.  Folders of earlier periods are never read; the storage's own
clean-up may delete them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from machine_health.sources.tables import table_exists

#: Micro-batches of a period.
PERIOD_BATCHES = 100


def start_board(
    groups: DataFrame,
    path: str,
    keys: Sequence[str],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    period_batches: int = PERIOD_BATCHES,
) -> StreamingQuery:
    """Keep the rows of ``groups``, a streaming aggregate by ``keys``, up to date at ``path``."""
    schema = groups.schema

    def add_changes(batch: DataFrame, batch_id: int) -> None:
        spark, period = batch.sparkSession, batch_id // period_batches
        last = _last_period(spark, path)
        if last is None or last < period:
            known = spark.createDataFrame([], schema) if last is None else read_board(spark, path, schema, keys)
            known.write.mode("overwrite").parquet(f"{path}/snapshots/period={period}")
            # From here on readers use the new snapshot.
            spark.createDataFrame([(period,)], "period long").coalesce(1).write.mode("append").parquet(f"{path}/periods")
        batch.write.mode("overwrite").parquet(f"{path}/changes/period={period}/batch={batch_id}")

    writer = groups.writeStream.outputMode("update").foreachBatch(add_changes).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return (writer if name is None else writer.queryName(name)).start()


def _last_period(spark: SparkSession, path: str) -> int | None:
    """The period with the newest complete snapshot, or None before the first batch."""
    place = f"{path}/periods"
    return spark.read.schema("period long").parquet(place).agg(F.max("period")).first()[0] if table_exists(spark, place) else None


def read_board(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The newest row of each group of a board; ``keys`` are the columns that name a group."""
    period = _last_period(spark, path)
    if period is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(f"{path}/snapshots/period={period}").withColumn("batch", F.lit(-1).cast("long"))
    changes = f"{path}/changes/period={period}"
    if table_exists(spark, changes):
        with_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        rows = rows.unionByName(spark.read.schema(with_batch).parquet(changes))
    values = [c for c in schema.names if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest"))
    return newest.select(*[F.col(c) if c in keys else F.col("_newest")[c].alias(c) for c in schema.names])
