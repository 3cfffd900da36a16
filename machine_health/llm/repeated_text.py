"""Removing byte strings that repeat anywhere in a corpus, with suffix arrays.

A string of ``LENGTH`` bytes that also starts somewhere else is a repeat, and
every byte that one covers is removed.  Each place where such a string can start
is given to an *anchor*: the ``GRAM`` bytes within the string that have the least
hash.  Equal strings have equal anchors, so the stretches of text around equal
anchors are all that has to be compared, and most text, whose anchors occur
once, is left behind early.

Stretches are dealt to shards.  A shard sorts all suffixes of its stretches by
induced sorting: suffixes are classified, the leftmost smaller ones are sorted,
and the order of all others follows from theirs in two linear passes.  Each
suffix is then compared with the one before it, in text order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from machine_health.llm.words import mix, powers, prefix_hashes, span_hashes, text_chunks
from machine_health.workspace import reliable_checkpoint

LENGTH, GRAM = 200, 32
#: Bytes of stretches sorted together; anchors with more are compared string by string.
SHARD_BYTES = 2 << 20
#: Bits of a place within one text.
_PLACE_BITS = np.uint64(30)


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes given the order of some leftmost smaller ones.

    ``small`` marks suffixes smaller than the next.  The first pass places larger
    suffixes from the lowest letter up, the second places smaller ones from the
    highest down.  All suffixes of a letter that are known are handled at once.
    """
    n = int(text.max()) + 1 if len(text) else 0

    def hand_on(found: np.ndarray, kind: bool, waiting: list[list[np.ndarray]], letter: int) -> np.ndarray:
        """Give the suffixes one to the left to their letters; return those of this letter."""
        left = found[found > 0] - 1
        left = left[small[left] == kind]
        letters = text[left]
        same = left[letters == letter]
        rest, letters = left[letters != letter], letters[letters != letter]
        order = np.argsort(letters, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(letters[order])) + 1):
            if len(part):
                waiting[letters[part[0]]].append(rest[part])
        return same

    def run(waiting: list[list[np.ndarray]], letter: int, kind: bool) -> np.ndarray:
        waves = [np.concatenate(waiting[letter])] if waiting[letter] else []
        while waves and len(waves[-1]):
            waves.append(hand_on(waves[-1], kind, waiting, letter))
        return np.concatenate(waves) if waves else np.zeros(0, np.int64)

    seeds_of = np.split(seeds, np.searchsorted(text[seeds], np.arange(1, n)))
    waiting: list[list[np.ndarray]] = [[] for _ in range(n)]
    # The end of the text comes before everything.
    if len(text) and not small[-1]:
        waiting[text[-1]].append(np.array([len(text) - 1]))
    larger = []
    for letter in range(n):
        larger.append(run(waiting, letter, False))
        hand_on(seeds_of[letter], False, waiting, letter)
    waiting = [[] for _ in range(n)]
    out = []
    for letter in range(n - 1, -1, -1):
        smaller = run(waiting, letter, True)
        hand_on(larger[letter][::-1], True, waiting, letter)
        out.append(np.concatenate([larger[letter], smaller[::-1]]))
    return np.concatenate(out[::-1]) if out else seeds


def suffix_array(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Starts of all suffixes, in the order of their first ``depth`` letters at least."""
    text = np.asarray(text)
    if len(text) < 2:
        return np.arange(len(text))
    change = np.flatnonzero(text[1:] != text[:-1])
    after = np.searchsorted(change, np.arange(len(text)))
    rises = np.r_[text[change] < text[change + 1], False]
    small = rises[after]
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if not len(lms):
        return _induce(text, small, lms)
    order = _induce(text, small, lms[np.argsort(text[lms], kind="stable")])
    is_lms = np.zeros(len(text), bool)
    is_lms[lms] = True
    order = order[is_lms[order]]
    # Name the substrings between neighbouring leftmost smaller suffixes by their order.
    number = np.zeros(len(text), np.int64)
    number[lms] = np.arange(len(lms))
    ends = np.minimum(np.r_[lms[1:] + 1, len(text)], len(text))
    codes = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(len(text)), out=codes[1:])
    spans, length = span_hashes(codes, lms, ends), ends - lms
    ranked = number[order]
    new = (spans[ranked[1:]] != spans[ranked[:-1]]) | (length[ranked[1:]] != length[ranked[:-1]])
    name = np.zeros(len(lms), np.int64)
    name[ranked] = np.r_[0, np.cumsum(new)]
    # Sort the string of names by doubling the substrings that a rank covers.
    step = 1
    while name.max() + 1 < len(name) and step < depth:
        following = np.r_[name[step:] + 1, np.zeros(min(step, len(name)), np.int64)][: len(name)]
        key = name * (len(name) + 1) + following
        _, name = np.unique(key, return_inverse=True)
        step *= 2
    return _induce(text, small, lms[np.argsort(name, kind="stable")])


def repeated_starts(text: np.ndarray) -> np.ndarray:
    """Marks the places where a string of ``LENGTH`` letters starts that starts elsewhere too.

    ``text`` holds stretches, each followed by a zero; no string spans one.
    """
    order = suffix_array(text)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    ends = np.flatnonzero(text == 0)
    room = ends[np.minimum(np.searchsorted(ends, np.arange(len(text))), len(ends) - 1)] - np.arange(len(text)) >= LENGTH
    at = np.flatnonzero(room & (before >= 0))
    at = at[room[before[at]]]
    codes = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(text.astype(np.uint64) * powers(len(text)), out=codes[1:])
    same = at[span_hashes(codes, at, at + LENGTH) == span_hashes(codes, before[at], before[at] + LENGTH)]
    out = np.zeros(len(text), bool)
    out[same] = out[before[same]] = True
    return out


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first start, number of starts, anchor place and anchor hash of each stretch.

    A start belongs to the leftmost place with the least hash among those where
    ``GRAM`` bytes fit into its string.
    """
    width = LENGTH - GRAM + 1
    n = len(data) - GRAM + 1
    if n < width:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    prefix = prefix_hashes(data)
    gram = mix((prefix[GRAM:] - prefix[:-GRAM]) * powers(n, inverse=True))
    # A hash with its place behind it: the least of a window is the leftmost least hash.
    least, length = (gram >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64), 1
    while 2 * length <= width:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    starts = n - width + 1
    best = np.minimum(least[:starts], least[width - length : width - length + starts]) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:starts]
    start = np.flatnonzero(np.arange(LENGTH, starts + LENGTH) <= offsets[1:][row])
    row, best = row[start], best[start].astype(np.int64)
    if not len(start):
        return row, start, start, start, gram[:0]
    new = np.r_[True, (best[1:] != best[:-1]) | (row[1:] != row[:-1])]
    first = np.flatnonzero(new)
    return row[first], start[first], np.diff(first, append=len(start)), best[first], gram[best[first]]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for top, data, offsets in text_chunks(batch.column(1)):
            row, start, count, _, anchor = anchors(data, offsets)
            content = span_hashes(prefix_hashes(data), start, start + count + LENGTH - 1) + count.astype(np.uint64)
            columns = keys[top + row], start - offsets[row], count, anchor.view(np.int64), content.view(np.int64)
            for k in range(0, len(row), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c[k : k + (1 << 16)].astype(t)) for c, t in zip(columns, ("i8", "i4", "i4", "i8", "i8"), strict=True)], ["key", "start", "starts", "anchor", "content"])


_RUNS = "array<struct<first:int,last:int>>"


def _runs(marks: np.ndarray) -> list[dict[str, int]]:
    edge = np.flatnonzero(np.diff(np.r_[False, marks, False].astype(np.int8)))
    return [{"first": int(a), "last": int(b) - 1} for a, b in edge.reshape(-1, 2)]


def _compare_stretches(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of starts in each stretch whose strings occur in another of the same shard."""
    sizes = rows["bytes"].map(len).to_numpy()
    ends = np.cumsum(sizes + 1)
    begins = ends - sizes - 1
    text = np.frombuffer(b"\0".join([*rows["bytes"], b""]), np.uint8)
    if ends[-1] <= 2 * SHARD_BYTES:
        shifted = text.astype(np.int16) + 1
        shifted[ends - 1] = 0
        marks = repeated_starts(shifted)
    else:
        # One anchor with very many stretches: equal strings hold it at the same place.
        marks, codes = np.zeros(len(text), bool), prefix_hashes(text)
        anchor, count = rows.anchor_place.to_numpy(), rows.starts.to_numpy()
        for ahead in range(LENGTH - GRAM + 1):
            at = begins + anchor - ahead
            at = at[(anchor >= ahead) & (anchor - ahead < count)]
            _, which, often = np.unique(span_hashes(codes, at, at + LENGTH), return_inverse=True, return_counts=True)
            marks[at[often[which] > 1]] = True
    runs = [_runs(marks[b : b + n]) for b, n in zip(begins, rows.starts, strict=True)]
    found = pd.DataFrame({"anchor": rows.anchor, "content": rows.content, "runs": runs})
    return found[found.runs.map(len) > 0]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte spans to remove: ``key`` (``document_key``) and ``spans``, in order and apart."""
    texts = docs.select(document_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    all_stretches = texts.mapInArrow(_stretches, "key long, start int, starts int, anchor long, content long")
    often = all_stretches.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    stretches = reliable_checkpoint(all_stretches.join(often, "anchor"))
    kinds = stretches.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "starts")).alias("at"))
    kinds = reliable_checkpoint(kinds)
    groups = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where(F.col("kinds") > 1)
    compared = kinds.where(F.col("copies") == 1).select("anchor").distinct().join(groups, "anchor")
    wanted = kinds.join(compared, "anchor").groupBy("at.key").agg(F.collect_list(F.struct("at.start", "at.starts", "anchor", "content", "kinds")).alias("parts"))

    part = T.StructType([T.StructField("bytes", T.BinaryType()), T.StructField("anchor_place", T.IntegerType())])

    @F.arrow_udf(T.ArrayType(part))
    def cut(text: pa.Array, start: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for body, a, n in zip(text, start.to_pylist(), starts.to_pylist(), strict=True):
            data = np.frombuffer(body.as_buffer(), np.uint8)
            rows = []
            for first, count in zip(a, n, strict=True):
                piece = data[first : first + count + LENGTH - 1]
                place = anchors(piece, np.array([0, len(piece)]))[3]
                rows.append({"bytes": piece.tobytes(), "anchor_place": int(place[0])})
            out.append(rows)
        return pa.array(out, pa.list_(pa.struct([("bytes", pa.binary()), ("anchor_place", pa.int32())])))

    pieces = texts.join(wanted, "key").dropDuplicates(["key"]).withColumn("cut", cut("text", "parts.start", "parts.starts"))
    pieces = pieces.select(F.explode(F.arrays_zip("parts", "cut")).alias("p")).select("p.parts.*", "p.cut.*")
    size = F.lit(2 * LENGTH)
    shards = 1 + (compared.agg(F.sum("kinds")).first()[0] or 0) * 2 * LENGTH // SHARD_BYTES
    alone = F.col("kinds") * size > SHARD_BYTES
    shard = F.when(alone, F.col("anchor")).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    found = pieces.withColumn("alone", alone).withColumn("shard", shard).groupBy("alone", "shard").applyInPandas(_compare_stretches, f"anchor long, content long, runs {_RUNS}")
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("at.starts") - 1).alias("last"))).cast(_RUNS)
    copied = kinds.where(F.col("copies") > 1).select("anchor", "content", whole.alias("runs"))
    once = kinds.where(F.col("copies") == 1).select("anchor", "content")
    runs = copied.unionByName(found.join(once, ["anchor", "content"]))
    spans = stretches.join(runs, ["anchor", "content"]).select("key", F.explode("runs").alias("r"), "start")
    spans = spans.select("key", (F.col("start") + F.col("r.first")).alias("start"), (F.col("start") + F.col("r.last") + LENGTH).alias("end"))
    return spans.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def document_key():
    """The same for rows with equal id and text."""
    return F.xxhash64("doc_id", "text")


_KEPT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()), T.StructField("n_spans", T.LongType())])


@F.arrow_udf(_KEPT)
def _without(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    kept, sizes, counts = [], [], []
    for body, a, b in zip(text, starts, ends, strict=True):
        data = np.frombuffer(body.as_buffer(), np.uint8) if len(body.as_py()) else np.zeros(0, np.uint8)
        sizes.append(len(data))
        if a.is_valid:
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, a.values.to_numpy(), 1)
            np.add.at(depth, b.values.to_numpy(), -1)
            gone = np.cumsum(depth[:-1]) > 0
            counts.append(len(_runs(gone)))
            kept.append(data[~gone].tobytes())
        else:
            counts.append(0)
            kept.append(data.tobytes())
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["kept", "n_bytes", "n_spans"])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """The documents without the bytes that repeated strings of 200 bytes cover.

    Texts are UTF-8 bytes.  A string counts as repeated if it also starts at any
    other place of the corpus, in the same document or in a repeated row.
    Returns ``doc_id``, ``kept`` (the remaining bytes, which may begin or end
    inside a character), ``n_bytes`` before, and ``n_spans`` removed.  Null texts
    count as empty; texts under 200 bytes are kept whole.
    """
    found = repeated_spans(docs)
    texts = docs.select("doc_id", document_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(found, "key", "left").withColumn("r", _without("text", "spans.start", "spans.end")).select("doc_id", "r.*")
