"""Mining hard negatives: rows of other labels that score nearly as high as a positive.

Anchors are compared with all rows in blocks of bounded size.  Each block meets
the anchors twice: first for their positives, then, once their scores are known,
for the negatives below them.  A block returns only what can be among the first
few of an anchor, so what is shuffled afterwards follows the number of blocks,
not of pairs.

The results are packed into keys that sort by anchor, falling score and id.  One
secondary sort brings them in that order, and an iterator passes over them: a
positive opens a window, and a negative enters every open window that reaches
down to its score.  Only the open windows of one anchor are held.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from machine_health.workspace import reliable_checkpoint

#: Rows and anchors of a block, and scores held at once.
BLOCK_ROWS, BLOCK_ANCHORS, HELD_SCORES = 1 << 14, 1 << 15, 1 << 22

NEGATIVES_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

_KEY = struct.Struct(">QQ?Q")
_SHIFT = 1 << 63


def pack_key(anchor: int, score: int, negative: bool, row: int) -> bytes:
    """A key that sorts by anchor, falling score, positives first, and id."""
    return _KEY.pack(anchor + _SHIFT, _SHIFT - 1 - score, negative, row + _SHIFT)


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, negative, row = _KEY.unpack(key)
    return anchor - _SHIFT, _SHIFT - 1 - score, negative, row - _SHIFT


def windows(keys: Iterable[bytes], size: int, least_percent: int) -> Iterator[tuple]:
    """For sorted keys, the first ``size`` negatives of each positive that have ``least_percent`` of its score."""
    anchor, opened = None, []
    for key in keys:
        of, score, negative, row = unpack_key(key)
        if of != anchor:
            anchor, opened = of, []
        if not negative:
            opened.append((row, score, 1))
            continue
        reached = [w for w in opened if least_percent * w[1] <= 100 * score]
        yield from ((anchor, positive, rank, row, top, score) for positive, top, rank in reached)
        opened = [(positive, top, rank + 1) for positive, top, rank in reached if rank < size]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For some anchors at a time: their place, the scores of all rows, and which rows have the same label."""
    width = max(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (anchors, rows))
    a, b = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    # A product is at most that of the lengths, and floating point is exact up to there.
    largest = np.prod([np.sqrt((m.astype(float) ** 2).sum(1).max(initial=0)) for m in (a, b)])
    kind = np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    names = np.r_[anchors["label"].to_numpy(), rows["label"].to_numpy()]
    label = np.unique(names, return_inverse=True)[1]
    step = max(1, HELD_SCORES // len(b))
    for first in range(0, len(a), step):
        some = slice(first, min(first + step, len(a)))
        yield some, a[some] @ b.T, label[some, None] == label[len(a) :]


def _sorted_hits(hits: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the marked scores: by row, falling score, and id."""
    row, column = np.nonzero(hits)
    order = np.lexsort((ids[column], -scores[row, column], row))
    return row[order], column[order]


def _positives(size: int):
    """The first rows of the anchor's own label in a block."""

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        for some, scores, same in _scores(anchors, rows) if len(anchors) and len(rows) else ():
            of, ids = anchors["id"].to_numpy()[some], rows["id"].to_numpy()
            same &= of[:, None] != ids
            if len(ids) > size:
                least = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
                cut = np.partition(np.where(same, scores, least), len(ids) - size, axis=1)[:, len(ids) - size]
                same &= scores >= cut[:, None]
            row, column = _sorted_hits(same, scores, ids)
            start = np.searchsorted(row, row, "left")
            first = np.arange(len(row)) - start < size
            row, column = row[first], column[first]
            out.append(pa.table({"anchor": of[row], "score": scores[row, column].astype(np.int64), "row": ids[column]}))
        return pa.concat_tables(out) if out else _nothing("anchor", "score", "row")

    return find


def _negatives(size: int, least_percent: int):
    """The keys of the rows of other labels in a block that come first below each positive of an anchor."""

    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        keys: list[bytes] = []
        for some, scores, same in _scores(anchors, rows) if len(anchors) and len(rows) else ():
            of, ids = anchors["id"].to_pylist()[some], rows["id"].to_numpy()
            tops = anchors["tops"].to_pylist()[some]
            highest = np.array([max(t) for t in tops], float)[:, None]
            # One less than the least score, so that rounding loses none; ``windows`` applies the exact limit.
            lowest = np.array([min(t) for t in tops], float)[:, None] * (least_percent / 100) - 1
            row, column = _sorted_hits(~same & (scores <= highest) & (scores >= lowest), scores, ids)
            value = scores[row, column].astype(np.int64)
            ends = np.searchsorted(row, np.arange(len(of) + 1))
            for k, anchor in enumerate(of):
                falling = -value[ends[k] : ends[k + 1]]
                taken = {x for top in tops[k] for at in [int(np.searchsorted(falling, -top))] for x in range(at, min(at + size, len(falling)))}
                keys += [pack_key(anchor, -int(falling[x]), True, int(ids[column[ends[k] + x]])) for x in taken]
        return pa.table({"key": pa.array(keys, pa.binary())})

    return find


def _nothing(*names: str) -> pa.Table:
    return pa.table({name: pa.array([], pa.int64()) for name in names})


def _in_blocks(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], find, schema: str) -> DataFrame:
    """``find(anchors, rows)`` for each pair of a block of anchors and a block of rows."""
    n_anchors, n_rows = (max(1, -(-n // size)) for n, size in zip(counts, (BLOCK_ANCHORS, BLOCK_ROWS), strict=True))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        even = df.withColumn(own, F.monotonically_increasing_id() % blocks)
        return even.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    left = dealt(anchors, "anchor_block", n_anchors, "row_block", n_rows).groupBy("anchor_block", "row_block")
    right = dealt(rows, "row_block", n_rows, "anchor_block", n_anchors).groupBy("anchor_block", "row_block")
    return left.cogroup(right).applyInArrow(find, schema)


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    row_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` is true, with the columns of ``NEGATIVES_SCHEMA``.

    Vectors are scaled and rounded down to whole numbers, and a score is their
    exact inner product, so ties are real ones; they go by id.  The positives of
    an anchor are its best rows of the same label.  For each of them, the best
    rows of other labels are returned that score no higher, but at least
    ``least_percent`` of it; a positive with a negative score has none.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part.  Shorter vectors count as ending in zeros, and scores
    beyond 64 bits wrap.  A row is no partner of an anchor with its own id; of
    anchors with one id, the one with the greatest label and vector is used.
    Other repeated rows count each time.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(row_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    columns = [
        F.col(row_id).cast("long").alias("id"), F.col(label).alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    ]
    others = usable.select(*columns)
    anchors = usable.where(anchor).select(*columns).groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    counts = usable.agg(F.count_if(anchor), F.count(F.lit(1))).first()

    found = _in_blocks(anchors, others, counts, _positives(positives), "anchor long, score long, row long")
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "row")
    first = reliable_checkpoint(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives))
    tops = first.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("tops"))
    below = _in_blocks(anchors.join(tops, "id"), others, counts, _negatives(negatives, least_percent), "key binary")

    keys = below.rdd.map(lambda x: bytes(x.key)).union(first.rdd.map(lambda x: pack_key(x.anchor, x.score, False, x.row)))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = keys.map(lambda key: (key, None)).repartitionAndSortWithinPartitions(tasks, lambda key: zlib.crc32(key[:8]))
    mined = in_order.mapPartitions(lambda pairs: windows((key for key, _ in pairs), negatives, least_percent))
    return rows.sparkSession.createDataFrame(mined, NEGATIVES_SCHEMA)
