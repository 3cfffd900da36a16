"""Daily status statistics kept up to date from the message stream.

A stateful aggregation per (date, exact status).  Its state lives in the
query's checkpoint, so a restart resumes the counts without double-counting or
losing messages.  There is no watermark: a late message counts in its
reading's date however late it arrives.  The state has one row per (date,
status) -- days times labels, not messages.

Each micro-batch writes only the statistics it changed, to a board that readers
can query at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from machine_health.functions.status import is_exactly, not_exactly
from machine_health.operators.messages import message_status_stats
from machine_health.schema import BROKEN, NORMAL, STATUS
from machine_health.streaming.boards import read_board, start_board


def stream_status_stats(log_stream: DataFrame) -> DataFrame:
    """The streaming aggregate: count, anomaly count and rate, and broken count per (date, status)."""
    pairs = message_status_stats(log_stream)
    stats = pairs.groupBy("date", STATUS).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(not_exactly(NORMAL)).alias("anomaly_count"),
        F.count_if(is_exactly(BROKEN)).alias("broken_count"),
    )
    return stats.select(
        "date",
        STATUS,
        "count",
        "anomaly_count",
        (F.col("anomaly_count") / F.col("count") * F.lit(100.0)).alias("anomaly_rate"),
        "broken_count",
    )


def start_daily_counts(
    log_stream: DataFrame, board_path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Start the stateful query; each batch adds the statistics that it changed to the board."""
    return start_board(stream_status_stats(log_stream), board_path, ("date", STATUS), checkpoint, trigger, name)


def read_daily_counts(spark: SparkSession, board_path: str) -> DataFrame:
    """The current statistics, one row per (date, status)."""
    schema = "date date, machine_status string, count long, anomaly_count long, anomaly_rate double, broken_count long"
    return read_board(spark, board_path, StructType.fromDDL(schema), ("date", STATUS))
