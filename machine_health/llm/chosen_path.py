"""Near-duplicate documents by a chosen-path similarity join on word shingles.

A document is the set of its runs of five words.  Equal texts are joined into
one record first.  A record is sketched by the least hashes of its set, one for
each of ``TOKENS`` hash functions; two records share such a token as often as
their sets are similar.

The join splits all records recursively: at each node of a tree some token
positions are chosen, and records that agree there go to a common child.  Nodes
with few records are compared by brute force and split no further.  Similar
records agree so often that they are likely to meet in a small node; whole
trees are repeated until the target recall is reached.

What meets is compared by sketch, which leaves small groups of similar records.
In these the links are counted exactly, on whole sets.
"""

from __future__ import annotations

from math import ceil, exp, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from machine_health.llm.links import BLOCK, connected_components, links_in_counted_groups
from machine_health.llm.words import mix, shingles, split_words, text_chunks
from machine_health.workspace import reliable_checkpoint

SHINGLE_WORDS, TOKENS = 5, 64
#: Nodes of at most so many records are compared by brute force.
SMALL_NODE = 256
#: Levels of a tree; what is large even there is a group of copies, compared in blocks.
LEVELS = 4
#: Share of equal tokens from which a pair is examined: three deviations below the threshold.
SKETCH_MARGIN = 0.15

_STEPS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def trees_for(similarity: float, recall: float) -> int:
    """Trees after which a pair of the given similarity has met with probability ``recall``.

    A pair that agrees at a node goes on to a Poisson number of common children,
    one on average, so its chance to reach a level follows from the one before.
    """
    meets = 1.0
    for _ in range(LEVELS - 1):
        meets = 1 - exp(-meets)
    return ceil(log(1 - recall) / log(1 - similarity * meets))


def copy_key() -> Column:
    """Equal for texts that differ in letter case only; texts without words have keys of their own."""
    return F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(F.lower("text"))).otherwise(F.xxhash64(F.lit("no words"), "doc_id"))


def sketch(column: pa.Array) -> np.ndarray:
    """The ``TOKENS`` least hashes of each text's shingles, as 32-bit numbers."""
    out = np.zeros((len(column), TOKENS), np.uint32)
    for first, data, offsets in text_chunks(column):
        h, row = shingles(split_words(data, offsets), SHINGLE_WORDS)
        if len(h):
            start = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            for k, step in enumerate(_STEPS):
                least = np.minimum.reduceat(h * step, start)
                out[first + row[start], k] = mix(least) >> np.uint64(32)
    return out


def _sketches(column: pa.Array) -> np.ndarray:
    """Binary sketches back as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


@F.arrow_udf(T.BinaryType())
def _sketch(text: pa.Array) -> pa.Array:
    return pa.array([x.tobytes() for x in sketch(text)], pa.binary())


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(values))


def _first_nodes(trees: int) -> Column:
    """The node of each tree that a sketch starts in: one token position for each."""

    @F.arrow_udf("array<long>")
    def nodes(sketches: pa.Array) -> pa.Array:
        position = (mix(np.arange(1, trees + 1, dtype=np.uint64)) % np.uint64(TOKENS)).astype(np.int64)
        values = _sketches(sketches)[:, position].astype(np.uint64)
        out = mix(values + (np.arange(1, trees + 1, dtype=np.uint64) << np.uint64(32)))
        return _lists(out.view(np.int64).ravel(), np.full(len(out), trees))

    return nodes("sketch")


def _child_nodes(similarity: float) -> Column:
    """Children of a node that a sketch goes on to: each position is chosen with probability 1 / (similarity * TOKENS)."""

    @F.arrow_udf("array<long>")
    def children(node: pa.Array, sketches: pa.Array) -> pa.Array:
        draws = mix(node.to_numpy().view(np.uint64)[:, None] + _STEPS)
        row, position = np.nonzero(draws < np.uint64(2**64 / (similarity * TOKENS)))
        out = mix(draws[row, position] ^ _sketches(sketches)[row, position])
        return _lists(out.view(np.int64), np.bincount(row, minlength=len(node)))

    return children("group", "sketch")


def _sketches_agree(least: float):
    def agree(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
        x, y = (np.frombuffer(b"".join(s), np.uint32).reshape(-1, TOKENS) for s in (a.sketch, b.sketch))
        same = np.zeros((len(x), len(y)), np.uint8)
        for k in range(TOKENS):
            same += x[:, k, None] == y[:, k]
        return same >= least * TOKENS

    return agree


def _sketch_rows_agree(least: float):
    def prepare(rows: pd.DataFrame):
        x = np.frombuffer(b"".join(rows.sketch), np.uint32).reshape(-1, TOKENS)
        return lambda a, b: np.count_nonzero(x[a] == x[b], axis=1) >= least * TOKENS

    return prepare


def candidate_links(records: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links ``(id, root)`` between records whose sketches agree and that met in a tree."""
    nodes = records.select("id", F.explode(_first_nodes(trees_for(similarity, recall))).alias("group"))
    found = None
    for level in range(LEVELS):
        sizes = nodes.groupBy("group").count().where(F.col("count") > 1)
        met = reliable_checkpoint(nodes.join(sizes, "group").join(records, "id"))
        last = level == LEVELS - 1
        small = F.lit(True) if last else F.col("count") <= SMALL_NODE
        few, large = met.agg(F.count_if(small & (F.col("count") <= BLOCK)), F.count_if(~small)).first()
        least = similarity - SKETCH_MARGIN
        links = links_in_counted_groups(met.where(small), few, _sketches_agree(least), _sketch_rows_agree(least)).select("id", "root")
        found = links if found is None else found.union(links)
        if not large:
            return found
        nodes = reliable_checkpoint(met.where(~small).select("id", F.explode(_child_nodes(similarity)).alias("group")))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _shingle_set(text: pa.Array) -> pa.Array:
    values, counts = [np.zeros(0, np.int64)], np.zeros(len(text), np.int64)
    for first, data, offsets in text_chunks(text):
        h, row = shingles(split_words(data, offsets), SHINGLE_WORDS)
        order = np.lexsort((h, row))
        h, row = h[order], row[order]
        new = np.r_[True, (h[1:] != h[:-1]) | (row[1:] != row[:-1])] if len(h) else np.zeros(0, bool)
        values.append(h[new].view(np.int64))
        counts[first : first + len(offsets) - 1] = np.bincount(row[new], minlength=len(offsets) - 1)
    return _lists(np.concatenate(values), counts)


def _jaccard_at_least(similarity: float):
    def alike(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
        sizes = [x.shingles.map(len).to_numpy() for x in (a, b)]
        tokens = np.concatenate([*a.shingles, *b.shingles])
        row = np.repeat(np.arange(len(a) + len(b)), np.concatenate(sizes))
        _, token = np.unique(tokens, return_inverse=True)
        left = row < len(a)
        n = int(token.max()) + 1 if len(token) else 0
        shared = (np.bincount(token[left], minlength=n) > 0) & (np.bincount(token[~left], minlength=n) > 0)
        number = np.cumsum(shared) - 1
        row, token = row[shared[token]], number[token[shared[token]]]
        order = np.argsort(token, kind="stable")
        row, token = row[order], token[order]
        both = np.zeros((len(a), len(b)), np.float32)
        for first in range(0, int(shared.sum()), 4096):
            part = slice(*np.searchsorted(token, [first, first + 4096]))
            has = np.zeros((len(a) + len(b), 4096), np.float32)
            has[row[part], token[part] - first] = 1
            both += has[: len(a)] @ has[len(a) :].T
        either = sizes[0][:, None] + sizes[1] - both
        return both >= similarity * either - 1e-3

    return alike


def _picked(docs: DataFrame, picks: DataFrame) -> DataFrame:
    """One row of ``docs`` for each of ``picks``, whose ``pick`` holds a ``copy_key`` and a ``doc_id``.

    As these are one column, in which nulls are equal, the shuffle that joins the
    rows also brings repeated ones together, and texts move only once.
    """
    keyed = docs.withColumn("pick", F.struct(copy_key().alias("copy_key"), "doc_id"))
    return keyed.join(picks, "pick").dropDuplicates(["pick"]).drop("pick")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """One row for each document: ``doc_id``, ``copy_key``, ``class_id``, ``n_links`` and ``kept``.

    Documents are linked if the Jaccard similarity of their sets of five words
    is at least ``similarity``.  ``class_id`` is the smallest ``doc_id`` reachable
    by links, ``n_links`` counts the other documents linked directly, and
    ``kept`` marks one document of each class.  Texts of one to four words are
    sets of one run; null, empty and blank texts link with nothing.  A repeated
    row counts as a copy; a null id is never chosen before another.
    """
    keyed = docs.select("doc_id", "text", copy_key().alias("copy_key"))
    sketched = keyed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("sketch", _sketch("text"))
    records = reliable_checkpoint(
        sketched.groupBy(F.col("copy_key").alias("id")).agg(
            F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.min("sketch").alias("sketch")
        )
    )
    groups = connected_components(candidate_links(records, similarity, recall)).withColumnRenamed("component", "group")
    groups = reliable_checkpoint(groups.join(groups.groupBy("group").count(), "group"))
    pick = F.struct(F.col("id").alias("copy_key"), F.col("first_doc").alias("doc_id"))
    members = groups.join(records.drop("sketch"), "id").withColumn("pick", pick)
    sets = _picked(docs.select("doc_id", "text"), members).select("id", "copies", "group", "count", _shingle_set("text").alias("shingles"))
    few = groups.where(F.col("count") <= BLOCK).count()
    links = reliable_checkpoint(links_in_counted_groups(sets, few, _jaccard_at_least(similarity)))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(links)
    records = records.drop("sketch").join(counted, "id", "left").join(classes, "id", "left")
    records = records.withColumn("component", F.coalesce("component", "id")).withColumn("links", F.coalesce("links", F.lit(0)))
    first = records.groupBy("component").agg(F.min("first_doc").alias("class_id"), F.min_by("id", F.struct(F.col("first_doc").isNull(), "first_doc", "id")).alias("kept_key"))
    records = records.join(first, "component").select(F.col("id").alias("copy_key"), "copies", "links", "class_id", "kept_key")
    return (
        docs.select("doc_id", copy_key().alias("copy_key")).join(records, "copy_key", "left")
        .select(
            "doc_id", "copy_key",
            F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
            F.when(F.col("copies").isNull(), True)
            .otherwise((F.col("copy_key") == F.col("kept_key")) & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """The documents with one of each class of near-duplicates, with all their columns.

    The one with the smallest id stays; of rows that repeat it, only one does.
    """
    kept = near_duplicates(docs, similarity, recall).where("kept").select(F.struct("copy_key", "doc_id").alias("pick")).distinct()
    return _picked(docs, kept)
