"""Links between similar records, counted within groups and joined into components.

Groups of records come from an index that brings similar ones together.  All
pairs of a group are compared inside tasks, in blocks of bounded size, and only
a row for each record and block leaves them, so a large group is spread over
many tasks and never turned into rows of pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machine_health.workspace import reliable_checkpoint

#: Most records on one side of a comparison.
BLOCK = 1024
#: Groups of at most so many records are compared many at a time.
FEW = 64

#: Tells which records of two frames are similar, as a matrix of truth values.
Similar = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]
#: Prepares a frame; the result tells, for two arrays of row numbers, which pairs are similar.
SimilarRows = Callable[[pd.DataFrame], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` records, the first it is connected with by the links a-b, given in both directions."""
    root = np.arange(n)
    while True:
        after = root.copy()
        np.minimum.at(after, a, root[b])
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _compare(rows: pd.DataFrame, similar: Similar) -> pd.DataFrame:
    """Links among the rows of one block, or between those of two."""
    rows = rows.sort_values("id")
    left, right = rows[rows.side != 1], rows[rows.side != 0]
    if rows.side.iloc[0] == 2:
        linked = similar(rows, rows)
        np.fill_diagonal(linked, False)
        matrix, ids, copies = linked, rows.id.to_numpy(), rows.copies.to_numpy()
    else:
        n, linked = len(left), similar(left, right)
        matrix = np.zeros((len(rows), len(rows)), bool)
        matrix[:n, n:], matrix[n:, :n] = linked, linked.T
        ids, copies = np.r_[left.id, right.id], np.r_[left.copies, right.copies]
    some = matrix.any(1)
    return pd.DataFrame({"id": ids[some], "root": ids[_roots(*np.nonzero(matrix), len(ids))[some]], "links": (matrix @ copies.astype(float))[some].astype("int64")})


def _compare_few(rows: pd.DataFrame, similar_rows: SimilarRows) -> pd.DataFrame:
    """Links within many small groups: each row against the next of its group, then the one after, and so on."""
    rows = rows.sort_values(["group", "id"])
    group, ids, copies = (rows[c].to_numpy() for c in ("group", "id", "copies"))
    alike, found = similar_rows(rows), [np.zeros((2, 0), np.int64)]
    for step in range(1, FEW):
        a = np.flatnonzero(group[step:] == group[:-step])
        if not len(a):
            break
        a = a[alike(a, a + step)]
        found.append(np.stack([a, a + step]))
    a, b = np.concatenate(found, axis=1)
    a, b = np.r_[a, b], np.r_[b, a]
    some = np.bincount(a, minlength=len(ids)) > 0
    links = np.bincount(a, copies[b], len(ids))
    return pd.DataFrame({"id": ids[some], "root": ids[_roots(a, b, len(ids))[some]], "links": links[some].astype("int64")})


def links_in_groups(members: DataFrame, similar: Similar, similar_rows: SimilarRows | None = None) -> DataFrame:
    """Compare all records that share a group.

    ``members`` has ``group`` and ``id`` (long), ``copies`` (how many rows the
    record stands for) and what ``similar`` reads; a record may be in several
    groups.  Returns rows ``(id, root, links)``: a record the id is connected
    with, such that all roots together connect what is linked, and the copies of
    the records it is linked with directly, in parts to be summed.

    With ``similar_rows``, which must agree with ``similar``, small groups are
    compared many at a time; this pays where there are very many of them.
    """
    sizes = members.groupBy("group").count().where(F.col("count") > 1)
    few = sizes.where(F.col("count") <= BLOCK).agg(F.sum("count")).first()[0] or 0
    return links_in_counted_groups(members.join(sizes, "group"), few, similar, similar_rows)


def links_in_counted_groups(members: DataFrame, few: int, similar: Similar, similar_rows: SimilarRows | None = None) -> DataFrame:
    """``links_in_groups`` for members that already know the size of their group, in ``count``.

    ``few`` is the number of members in groups of at most ``BLOCK``.
    """
    rows = members.withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    # Small groups share a call, which costs more than comparing them; a bundle holds about a block of records.
    single = F.col("blocks") == 1
    bundle = F.when(single, F.pmod(F.xxhash64("group"), F.lit(1 << 40)) % F.lit(1 + few // BLOCK)).otherwise(F.col("group"))
    rows = rows.select(
        "*", side.alias("side"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        bundle.alias("bundle"), single.alias("single"),
    ).drop("own", "other", "blocks")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if similar_rows and frame.single.iloc[0]:
            few = frame.groupby("group")["id"].transform("size") <= FEW
            parts, frame = [_compare_few(frame[few], similar_rows)], frame[~few]
        parts += [_compare(rows, similar) for _, rows in frame.groupby("group", sort=False)]
        return pd.concat(parts, ignore_index=True)

    return rows.groupBy("single", "bundle", "low", "high").applyInPandas(compare, "id long, root long, links long")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in ``edges`` (``id``, ``root``); a component is its smallest id.

    Alternates two steps until each component is a star around its smallest id:
    every record links its larger neighbours to its smallest one, then its
    smaller neighbours.  Both keep what is connected.  In stars, a record with a
    smaller neighbour has no other, so links that are stars already, as those
    found within one group are, take a single grouping.
    """
    high, low = F.greatest("id", "root").alias("high"), F.least("id", "root").alias("low")
    links = reliable_checkpoint(edges.select(high, low).where("high != low").distinct())
    while True:
        both = links.select(F.col("high").alias("id"), F.col("low").alias("near")).union(links.select("low", "high"))
        ends = both.groupBy("id").agg(F.min("near").alias("first"), F.max("near").alias("last"))
        inner = (F.col("first") < F.col("id")) & (F.col("first") < F.col("last"))
        least = reliable_checkpoint(ends.select("id", F.least("id", "first").alias("component"), inner.alias("inner")))
        if least.where("inner").isEmpty():
            return least.select("id", "component")
        large = both.where("near > id").join(least, "id").select(F.col("near").alias("high"), F.col("component").alias("low"))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = reliable_checkpoint(small.union(least.select("high", "least")).where("high != low").distinct())
