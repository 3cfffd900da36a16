"""Per-pump reading series: positions, neighbours and forward lookups.

A pump's *series* is its readings with a parsed time, ordered by
``(ts, row_id)``.  Operators that look at neighbours in that order -- the
previous status, the next ``NORMAL`` reading, the readings a few places around
a failure -- need each reading's place in its series.

A window partitioned by pump would put a pump's whole series into one task,
and one pump may hold a large share of all readings.  Instead the series of
all pumps are range-partitioned together on ``(pump, ts, row_id)``: Spark
samples the keys and cuts the global order into balanced contiguous *blocks*,
so a hot pump is spread over many of the session's shuffle tasks.  Rows are
numbered inside each block and the numbering is checkpointed, so every later
step sees the same numbers.

Two small tables tie the blocks together, and both are bounded by the number
of blocks -- a setting of the job, not a property of the data -- so they are
broadcast on that bound:

* one row per block (its first number and how many rows precede it) turns
  block-local numbers into a dense *global index* over all series;
* one row per (pump, block) for the pumps at the edges of a block -- the only
  pumps whose series can cross a block boundary, at most two per block --
  carries what a neighbour lookup needs from the other side of the edge.

Everything else is windows over (pump, block), bounded by the block size, and
equi-joins on (pump, global index).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from machine_health.schema import PUMP_ID, ROW_ID
from machine_health.workspace import reliable_checkpoint

SERIES_ORDER = ("ts", ROW_ID)


def _blocks(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Series rows in range-partitioned blocks, numbered inside each block, checkpointed."""
    base = rows.where(F.col(order[0]).isNotNull()).select(*columns)
    ordered = base.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    return reliable_checkpoint(
        ordered.select("*", F.spark_partition_id().alias("_block"), F.monotonically_increasing_id().alias("_seq"))
    )


def _with_global_index(marked: DataFrame, key: str) -> DataFrame:
    """Add ``_gidx``, a dense index over all series rows in (pump, ts, row_id) order.

    The per-block table has one row per block, so the window over it and its
    broadcast are bounded by the block count.
    """
    per_block = marked.groupBy("_block").agg(
        F.min("_seq").alias("_block_first_seq"),
        F.count(F.lit(1)).alias("_block_rows"),
        F.min_by(key, "_seq").alias("_first_pump"),
        F.max_by(key, "_seq").alias("_last_pump"),
    )
    all_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn(
        "_block_start", F.coalesce(F.sum("_block_rows").over(all_blocks), F.lit(0))
    )
    joined = marked.join(F.broadcast(per_block), "_block")
    return joined.withColumn("_gidx", F.col("_seq") - F.col("_block_first_seq") + F.col("_block_start"))


def index_series(
    rows: DataFrame,
    carry: Sequence[str] = (),
    order: Sequence[str] = SERIES_ORDER,
    key: str = PUMP_ID,
) -> DataFrame:
    """Series rows with ``gidx``, a dense global index in (pump, ts, row_id) order.

    Within one pump consecutive readings have consecutive indexes, so
    "``k`` places later in the same series" is ``gidx + k`` with the same
    pump -- no per-pump numbering is needed for frame lookups.
    """
    columns = [key, *order] + [c for c in dict.fromkeys(carry) if c not in (key, *order)]
    indexed = _with_global_index(_blocks(rows, key, order, columns), key)
    return indexed.select(*columns, F.col("_gidx").alias("gidx"))


def number_series(
    rows: DataFrame,
    carry: Sequence[str] = (),
    previous: Sequence[str] = (),
    following: Mapping[str, tuple[Column, Sequence[str]]] | None = None,
    order: Sequence[str] = SERIES_ORDER,
    key: str = PUMP_ID,
) -> DataFrame:
    """Number each series and add neighbour lookups.

    ``rows`` must have ``key`` and the ``order`` columns; rows whose first
    order column is NULL belong to no series and are left out.

    Output columns: ``key``, the order columns, ``carry`` columns, then

    * ``pos`` -- 0-based position in the pump's series, dense;
    * ``series_length`` -- readings in the series;
    * ``prev_<c>`` for each ``previous`` column -- its value at ``pos - 1``
      (NULL at position 0; test ``pos > 0`` to tell that from a NULL value);
    * ``<name>`` for each ``following`` entry ``name -> (condition, fields)``
      -- a struct ``(pos, *fields)`` of the first *later* row of the same
      series where ``condition`` holds, or NULL when there is none.
    """
    following = dict(following or {})
    order = list(order)
    wanted = [key, *order] + [c for c in dict.fromkeys([*carry, *previous]) if c not in (key, *order)]
    payloads = {name: list(fields) for name, (_, fields) in following.items()}
    for fields in payloads.values():
        wanted += [f for f in fields if f not in wanted]

    hits = {name: cond.alias(f"_hit_{name}") for name, (cond, _) in following.items()}
    marked = _blocks(rows.select("*", *hits.values()), key, order, [*wanted, *[f"_hit_{n}" for n in following]])
    indexed = _with_global_index(marked, key)

    def hit_struct(name: str) -> Column:
        return F.struct(F.col("_gidx").alias("gidx"), *[F.col(f) for f in payloads[name]])

    # Block-local facts: windows over (pump, block), bounded by the block size.
    # The forward lookup runs over a descending order with an "all rows
    # before" frame, which Spark evaluates incrementally.
    in_block = Window.partitionBy(key, "_block")
    ascending = in_block.orderBy("_seq")
    after = in_block.orderBy(F.desc("_seq")).rowsBetween(Window.unboundedPreceding, -1)
    local = indexed.select(
        *wanted,
        "_block",
        "_gidx",
        F.min("_gidx").over(in_block).alias("_local_first"),
        F.count(F.lit(1)).over(in_block).alias("_local_rows"),
        *[F.lag(c).over(ascending).alias(f"_lprev_{c}") for c in previous],
        *[
            F.min(F.when(F.col(f"_hit_{name}"), hit_struct(name))).over(after).alias(f"_lnext_{name}")
            for name in following
        ],
    )

    # Edge table: only pumps first or last in a block can cross a boundary,
    # so it has at most two rows per block.
    edge_aggs = [
        F.min("_gidx").alias("_e_first"),
        F.count(F.lit(1)).alias("_e_rows"),
    ]
    if previous:
        edge_aggs.append(F.max_by(F.struct(*[F.col(c) for c in previous]), "_gidx").alias("_e_last"))
    for name in following:
        edge_aggs.append(F.min(F.when(F.col(f"_hit_{name}"), hit_struct(name))).alias(f"_e_hit_{name}"))
    edges = indexed.where(
        (F.col(key) == F.col("_first_pump")) | (F.col(key) == F.col("_last_pump"))
    ).groupBy(key, "_block").agg(*edge_aggs)
    by_block = Window.partitionBy(key).orderBy("_block")
    later_blocks = Window.partitionBy(key).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(
        key,
        "_block",
        F.min("_e_first").over(Window.partitionBy(key)).alias("_series_first"),
        F.sum("_e_rows").over(Window.partitionBy(key)).alias("_series_rows"),
        *([F.lag("_e_last").over(by_block).alias("_prev_last")] if previous else []),
        *[F.min(f"_e_hit_{name}").over(later_blocks).alias(f"_later_{name}") for name in following],
    )

    joined = local.join(F.broadcast(edges), [key, "_block"], "left")
    edge = F.col("_series_first").isNotNull()
    first = F.when(edge, F.col("_series_first")).otherwise(F.col("_local_first"))
    length = F.when(edge, F.col("_series_rows")).otherwise(F.col("_local_rows"))
    first_in_block = F.col("_gidx") == F.col("_local_first")

    def as_pos(hit: Column, name: str) -> Column:
        return F.when(
            hit.isNotNull(),
            F.struct((hit["gidx"] - first).alias("pos"), *[hit[f].alias(f) for f in payloads[name]]),
        )

    out = [*[F.col(c) for c in wanted], (F.col("_gidx") - first).alias("pos"), length.alias("series_length")]
    out += [
        F.when(first_in_block, F.col("_prev_last")[c]).otherwise(F.col(f"_lprev_{c}")).alias(f"prev_{c}")
        for c in previous
    ]
    out += [
        as_pos(F.coalesce(F.col(f"_lnext_{name}"), F.col(f"_later_{name}")), name).alias(name) for name in following
    ]
    return joined.select(*out)


def frames_around(
    series: DataFrame,
    anchors: Column,
    before: int,
    after: int,
    key: str = PUMP_ID,
    anchor_id: str = ROW_ID,
) -> DataFrame:
    """Pair each anchor row with the rows ``before`` places ahead of it to ``after`` places behind.

    ``series`` comes from :func:`index_series`.  Returns
    ``(anchor_<id>, row_offset, <series columns>)``, one row per anchor and
    member; frames are clipped at the ends of the series (a target index that
    falls in another pump's series finds no row of this pump), and a row near
    several anchors appears once for each.  Anchors are exploded into their
    target indexes and equi-joined on (pump, index), so each reading meets at
    most ``before + after + 1`` anchors and no pair is enumerated beyond that.
    """
    anchored = series.where(anchors).select(
        key, F.col("gidx").alias("_anchor"), F.col(anchor_id).alias(f"anchor_{anchor_id}")
    )
    targets = anchored.select(
        key,
        f"anchor_{anchor_id}",
        F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("row_offset"),
        "_anchor",
    ).select(key, f"anchor_{anchor_id}", "row_offset", (F.col("_anchor") + F.col("row_offset")).alias("gidx"))
    return targets.join(series, [key, "gidx"])


def running_totals(rows: DataFrame, value: str, order: str, key: str) -> DataFrame:
    """Add ``before``, the sum of ``value`` over a key's rows ordered before this one, and ``total``, over all of them.

    NULL is a key like any other; rows without an ``order`` value are left out.
    Each task sums a block of rows, and the sums of the blocks are carried over.
    """
    blocks = _blocks(rows, key, (order,), rows.columns)
    earlier = (Window.unboundedPreceding, -1)
    of_key = Window.partitionBy("_key")
    sums = blocks.groupBy(F.col(key).alias("_key"), F.col("_block").alias("_place")).agg(F.sum(value).alias("_sum"))
    sums = sums.select(
        "_key",
        "_place",
        F.coalesce(F.sum("_sum").over(of_key.orderBy("_place").rowsBetween(*earlier)), F.lit(0)).alias("_carried"),
        F.sum("_sum").over(of_key).alias("total"),
    )
    in_block = Window.partitionBy(key, "_block").orderBy("_seq").rowsBetween(*earlier)
    local = blocks.withColumn("_local", F.coalesce(F.sum(value).over(in_block), F.lit(0)))
    same_block = (F.col("_block") == F.col("_place")) & F.col(key).eqNullSafe(F.col("_key"))
    return local.join(sums, same_block).select(*rows.columns, (F.col("_carried") + F.col("_local")).alias("before"), "total")
