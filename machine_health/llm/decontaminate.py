"""Finding benchmark passages in training documents with spaced seeds.

A spaced seed is a fixed mask over consecutive words; the hash of a place reads
only the words the mask selects, so a changed word at an ignored position does
not hide a copied passage.  Seeds of documents and of benchmark items are
joined on their hashes, and each hit is verified by comparing the words around
it place by place.

Words are compared without case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from machine_health.llm.words import Words, mix, split_words, text_chunks

#: Masks over ten words; a one marks a word that is read.  Whichever two of twelve
#: neighbouring words are changed, some mask has a place among them where it reads neither.
MASKS = ("1101101011", "1001111101", "1110011011", "1111110001", "1101010111")
SPAN = len(MASKS[0])
#: Words of the shortest items that are looked for.
ITEM_WORDS = 12
#: Of ``WINDOW`` neighbouring words, ``MATCHES`` must agree.
WINDOW, MATCHES = 13, 11
#: Words compared on either side of a seed.
MARGIN = 8
AROUND = SPAN + 2 * MARGIN
#: Bits for each benchmark seed, and bits set by it, in the filter that spares documents' seeds the join.
SEED_BITS, PROBES = 16, 6
#: Least and most bits of the filter; beyond the most, more seeds go to the join in vain.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30


def _seed_hashes(words: Words, mask: int) -> tuple[np.ndarray, np.ndarray]:
    """Places at which a mask fits into a row, and the hashes there."""
    h = words.hash
    if len(h) < SPAN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.full(len(h) - SPAN + 1, mask + 1, np.uint64)
    for k, bit in enumerate(MASKS[mask]):
        if bit == "1":
            total *= np.uint64(0x9FB21C651E98DF25)
            total += h[k : k + len(total)]
    place = np.flatnonzero(words.row[: len(total)] == words.row[SPAN - 1 :])
    return place, mix(total[place])


def _neighbours(words: Words, place: np.ndarray, outside: int) -> np.ndarray:
    """Hashes of the words around each place, ``outside`` beyond its row."""
    at = place[:, None] + np.arange(-MARGIN, SPAN + MARGIN)
    inside = (at >= 0) & (at < len(words.hash))
    at = np.clip(at, 0, max(0, len(words.hash) - 1))
    inside &= words.row[at] == words.row[place][:, None]
    return np.where(inside, words.hash[at].view(np.int64), outside)


def _rows(keys: pa.Array, first: int, words: Words, place: np.ndarray, seed: np.ndarray, outside: int, names: list[str]) -> pa.RecordBatch:
    row = words.row[place]
    position = place - np.searchsorted(words.row, row)
    around = pa.FixedSizeListArray.from_arrays(pa.array(_neighbours(words, place, outside).ravel()), AROUND)
    columns = [keys.take(pa.array(first + row)), pa.array(seed.view(np.int64)), pa.array(position), around.cast(pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, names)


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Every seed of every item, with the words around it and the item's length."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), 1 << 18):
                words = split_words(data, offsets, punctuation=False)
                length = np.bincount(words.row, minlength=len(offsets))
                for mask in range(len(MASKS)):
                    place, seed = _seed_hashes(words, mask)
                    long_enough = length[words.row[place]] >= ITEM_WORDS
                    place, seed = place[long_enough], seed[long_enough]
                    out = _rows(batch.column(0), first, words, place, seed, 2, ["item_id", "seed", "item_place", "item_words"])
                    yield out.append_column("item_length", pa.array(length[words.row[place]]))

    schema = "item_id long, seed long, item_place long, item_words array<long>, item_length long"
    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(seeds, schema)


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the seeds, as bytes; their number is a power of two that follows the number of seeds."""
    size = min(MOST_BITS, max(LEAST_BITS, 1 << (SEED_BITS * seeds.count()).bit_length()))
    low, high = F.col("seed").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("seed", 32)
    slots = seeds.select(F.explode(F.array(*[(low + high * k).bitwiseAND(F.lit(size - 1)) + 1 for k in range(PROBES)])).alias("slot"))
    rows = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    for part, some in rows.collect():
        bits[(part - 1) * 4096 : part * 4096] = np.frombuffer(some, np.uint8)
    return bits


def _in_filter(bits: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Places of the seeds that the filter may hold."""
    at = np.arange(len(seed))
    for k in range(PROBES):
        some = seed[at]
        slot = ((some & np.uint64(0xFFFFFFFF)) + (some >> np.uint64(32)) * np.uint64(k)) & np.uint64(8 * len(bits) - 1)
        at = at[(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return at


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold words of a benchmark item, one row for each such pair.

    A pair counts if, somewhere, 11 of 13 neighbouring words agree in place
    (for shorter items, four fifths of the item).  Returns ``doc_id``, a
    ``text_hash`` that tells apart rows sharing an id, ``item_id``,
    ``matched_words`` (the most words that agree around one hit) and the first
    and last word places of the hits.  Null and empty texts, and items of fewer
    than twelve words, match nothing; repeated rows count once.
    """
    seeds = benchmark_seeds(benchmark)
    known = _seed_filter(seeds)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "seed", "place", "words"]
        for batch in batches:
            keys = pa.StructArray.from_arrays(batch.columns[:2], ["doc_id", "text_hash"])
            for first, data, offsets in text_chunks(batch.column(2)):
                words = split_words(data, offsets, punctuation=False)
                for mask in range(len(MASKS)):
                    place, seed = _seed_hashes(words, mask)
                    hit = _in_filter(known, seed)
                    for part in range(0, len(hit), 20_000):
                        at = hit[part : part + 20_000]
                        yield _rows(keys, first, words, place[at], seed[at], 1, names)

    schema = "doc struct<doc_id:long,text_hash:long>, seed long, place long, words array<long>"
    hits = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(scan, schema)

    # Spark compares the words itself: another Python function here would give each task a second Python process.
    same = F.zip_with("words", "item_words", lambda a, b: (a == b).cast("long"))
    windows = F.transform(F.sequence(F.lit(1), F.lit(AROUND - WINDOW + 1)), lambda first: F.slice(same, first, WINDOW))
    agreeing = F.array_max(F.transform(windows, lambda x: F.aggregate(x, F.lit(0).cast("long"), lambda n, one: n + one)))

    enough = F.least(F.lit(MATCHES), F.ceil(F.col("item_length") * 0.8))
    return (
        hits.join(seeds, "seed")
        .withColumn("matched", agreeing)
        .where(F.col("matched") >= enough)
        .groupBy("doc.doc_id", "doc.text_hash", "item_id")
        .agg(F.max("matched").alias("matched_words"), F.min("place").alias("first_word"), (F.max("place") + SPAN - 1).alias("last_word"))
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = find_benchmark_passages(docs, benchmark).select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")
