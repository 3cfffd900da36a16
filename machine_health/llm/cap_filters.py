"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; it holds the vectors whose projection on it exceeds a
threshold, a cap of the sphere.  Vectors at a small angle lie in many common
caps.  The directions form a random product code: each joins a code word for
the first half of the (rotated) dimensions with one for the second half, so
there are as many directions as pairs of code words, and those that a vector
exceeds are listed from the sorted scores of the two halves without trying all.
The threshold is measured on random pairs at the smallest cosine that links, so
that ``RECALL`` of them share a filter whatever the number of filters.

Vectors that meet in a filter are compared by cosine in double precision.  The
links of each connected group are then counted over all its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from machine_health.llm.links import connected_components, links_in_groups
from machine_health.workspace import reliable_checkpoint

#: Share of the pairs at the smallest cosine that meet in a filter; nearer ones do so more often.
RECALL = 0.999
#: Random pairs that the threshold is measured on, and their best code words of a half that are tried.
PAIRS, TRIED = 8000, 64
#: Comparisons that take as long as one more row for a vector in a filter.
COMPARISONS_PER_ROW = 500


def _code(dimensions: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and the code words of the two halves."""
    rng = np.random.default_rng(11 + dimensions)
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
    half = dimensions // 2
    halves = [rng.normal(size=(words, n)) for n in (half, dimensions - half)]
    first, second = [h * np.sqrt(h.shape[1] / dimensions) / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12) for h in halves]
    return rotation, first, second


def _top(scores: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of both vectors of each pair for the code words that suit them best together."""
    tried = min(TRIED, scores.shape[1])
    at = np.argpartition(-(scores + other), tried - 1, axis=1)[:, :tried]
    return np.take_along_axis(scores, at, 1), np.take_along_axis(other, at, 1)


def recall_threshold(dimensions: int, words: int, min_cosine: float) -> float:
    """The projection that ``RECALL`` of the pairs at ``min_cosine`` both exceed on some filter."""
    rng = np.random.default_rng(5)
    rotation, first, second = _code(dimensions, words)
    half, shared = first.shape[1], []
    for _ in range(0, PAIRS, 500):
        x, y = rng.normal(size=(2, 500, dimensions))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(1, keepdims=True) * x
        y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-12)
        x, y = x @ rotation, (min_cosine * x + np.sqrt(1 - min_cosine**2) * y) @ rotation
        a, a_other = _top(x[:, :half] @ first.T, y[:, :half] @ first.T)
        b, b_other = _top(x[:, half:] @ second.T, y[:, half:] @ second.T)
        both = [np.minimum(np.add.outer(p, q), np.add.outer(r, s)).max() for p, q, r, s in zip(a, b, a_other, b_other, strict=True)]
        shared.append(both)
    return float(np.quantile(np.concatenate(shared), 1 - RECALL))


def choose_filters(dimensions: int, vectors: int, min_cosine: float) -> tuple[int, float]:
    """Code words of a half, and the threshold, that cost least for so many vectors.

    More filters hold fewer vectors each, but beyond some number, which is small
    in few dimensions, a vector has to be in many more of them.
    """
    sample = np.random.default_rng(6).normal(size=(200, dimensions))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    words, best = max(8, round(vectors**0.5)), None
    while True:
        least = recall_threshold(dimensions, words, min_cosine)
        filters = len(exceeded_filters(sample, words, least)[0]) / len(sample)
        cost = filters + filters**2 * vectors / words**2 / COMPARISONS_PER_ROW
        if best and cost >= best[0]:
            return best[1:]
        best = cost, words, least
        if words == 8:
            return best[1:]
        words = max(8, words // 2)


def exceeded_filters(x: np.ndarray, words: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit vectors and the filters on which each reaches ``least``, as two parallel arrays.

    Each vector is in its best filter at least.
    """
    rotation, first, second = _code(x.shape[1], words)
    x = x @ rotation
    half = first.shape[1]
    a, b = x[:, :half] @ first.T, x[:, half:] @ second.T
    by_a, by_b = np.argsort(-a, axis=1), np.argsort(-b, axis=1)
    a, b = np.take_along_axis(a, by_a, 1), np.take_along_axis(b, by_b, 1)
    least = np.minimum(least, a[:, 0] + b[:, 0])
    rows, filters = [], []
    for i in range(words):
        live = np.flatnonzero(a[:, i] + b[:, 0] >= least)
        if not len(live):
            break
        for j in range(words):
            live = live[a[live, i] + b[live, j] >= least[live]]
            if not len(live):
                break
            rows.append(live)
            filters.append(by_a[live, i] * words + by_b[live, j])
    return np.concatenate(rows), np.concatenate(filters)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _filters(vector: str, chosen: dict[int, tuple[int, float]]) -> Column:
    @F.arrow_udf("array<long>")
    def filters(column: pa.Array) -> pa.Array:
        sizes = np.array([len(v) for v in column])
        out: list = [None] * len(sizes)
        for size in set(sizes.tolist()):
            at = np.flatnonzero(sizes == size)
            row, code = exceeded_filters(_unit(column.take(pa.array(at)).to_pandas()), *chosen[size])
            order = np.argsort(row, kind="stable")
            parts = np.split(code[order] + (size << 44), np.cumsum(np.bincount(row, minlength=len(at)))[:-1])
            for k, part in zip(at, parts, strict=True):
                out[k] = part
        return pa.array(out, pa.list_(pa.int64()))

    return filters(F.col(vector))


def link_embeddings(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Links between all rows of ``vectors`` (``vec_id``, ``embedding``).

    Returns one row per vector: ``n_links``, the other vectors at ``min_cosine``
    or nearer; ``component_id``, the smallest ``vec_id`` reachable by links; and
    ``kept``, whether that is its own.  Of the pairs just at ``min_cosine``,
    ``RECALL`` are found directly, and others through vectors they both link with.
    Vectors that are null, empty or zero, or
    hold null or infinite values, link with nothing, nor do vectors of different
    length.  Rows repeated whole count once; rows without an id are left out.
    """
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull()).distinct()
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce((F.size("embedding") > 0) & ~odd & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable_rows = rows.where(usable)
    distinct = reliable_checkpoint(usable_rows.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    lengths = distinct.groupBy(F.size("embedding")).count().collect()
    chosen = {length: choose_filters(length, vectors, min_cosine) for length, vectors in lengths}

    def near(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
        return _unit(a.embedding) @ _unit(b.embedding).T >= min_cosine

    members = distinct.select("*", F.explode(_filters("embedding", chosen)).alias("group"))
    groups = connected_components(links_in_groups(members, near))
    members = distinct.join(groups.withColumnRenamed("component", "group"), "id")
    links = links_in_groups(members, near).groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.join(links, "id", "left").join(groups, "id", "left")
    found = found.select("embedding", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))
    linked = usable_rows.join(found, "embedding").select("vec_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
