"""A hierarchical Pitman-Yor language model, trained and applied on Spark.

Words are customers of Chinese restaurants.  There is a restaurant for each
context, which is the word before: a frequent one has a restaurant of its own,
the others share one for each word ending.  All of them have one parent, the
restaurant of single words, whose own parent is uniform over the vocabulary and
one unknown word.  The first customer of each table also sits in the parent.
A word's probability is what its restaurant predicts from customers and tables,
topped up by the parent.

Who sits where is not known, so seatings are sampled by Gibbs.  A sweep seats
the customers of every pair of context and word anew, given how all others sit,
then those of the parent.  Prediction needs only the number of tables of each
pair, so that is what is drawn.  All customers of a word are in one task; the
totals of the restaurants are summed over all tasks between rounds of sweeps.
A word's probability is the mean of what several seatings predict.

Frequent words are at most ``HEADS``, so their counts go to every task and are
scored where the text is read.  Tokens of other words are packed into compact
arrays and dealt out by word; none of them is frequent enough to outgrow a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from machine_health.llm.words import mix, split_words, text_chunks
from machine_health.workspace import reliable_checkpoint

#: A word that makes up more than one in ``HEADS`` tokens is frequent.
HEADS, ENDINGS = 1024, 255
#: Discount and strength of the context restaurants and of their parent.
DISCOUNT, STRENGTH = 0.7, 2.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.5, 1.0
#: Rounds of sweeps, each with the totals of the round before.
ROUNDS = 3
#: Sweeps before a seating is used, and seatings whose predictions are averaged.
BURN_IN, SAMPLES = 4, 6
#: Tokens dealt to a bucket, and gathered by a task before they are packed.
BUCKET_TOKENS, PACKED_TOKENS = 4_000_000, 3_000_000

END = np.uint64(0xE0F5A1D3C2B49687)
_PACKED = "bucket long, words binary, counts binary, contexts binary, docs binary, keys binary"
_NAMES = [c.split()[0] for c in _PACKED.split(", ")]


class Seating:
    """Draws how many tables the customers of a word take, given how all others sit.

    Customers sit at ``t`` tables with a chance in proportion to the weights of
    opening them times the ways to fill them, a generalised Stirling number.
    For up to ``EXACT`` customers these numbers are tabled.  Of the tables of
    ``n`` more customers, each was open among the first ``EXACT`` with chance
    ``(EXACT / n) ** discount``, and the later ones are Poisson distributed.
    That holds closely while tables are far fewer than customers.
    """

    EXACT = 128
    #: Chances worked out at once, which bounds memory.
    CELLS = 1 << 19
    #: With a greater weight nearly all sit alone; the bound keeps products finite.
    MOST_OPENING = 1e4

    def __init__(self, discount: float):
        self.discount = discount
        ways = np.zeros((self.EXACT + 1, self.EXACT + 2))
        ways[1, 1] = 1
        tables = np.arange(1, self.EXACT + 2)
        for n in range(1, self.EXACT):
            # Only ratios within a row count, so rows are scaled to stay finite.
            ways[n + 1, 1:] = (ways[n, :-1] + np.maximum(n - discount * tables, 0) * ways[n, 1:]) / n
        #: How much more ways there are to fill one table more.
        self.ratio = ways[:, 1:] / np.where(ways[:, :-1] > 0, ways[:, :-1], 1)

    def __call__(self, rng: np.random.Generator, customers: np.ndarray, before: np.ndarray, opening: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Tables for each number of customers.

        ``opening`` gives the weight of one more table for places in
        ``customers`` that have some tables; ``before`` are those of the last draw.
        """
        tables = np.minimum(customers, 1).astype(float)
        known = np.minimum(customers, self.EXACT).astype(np.int16)
        several = np.flatnonzero(known > 1)
        several = several[np.argsort(known[several], kind="stable")]
        for alike in np.split(several, np.flatnonzero(np.diff(known[several])) + 1):
            n = int(known[alike[0]]) if len(alike) else 0
            for at in np.array_split(alike, 1 + len(alike) * n // self.CELLS) if n else ():
                early = (self.EXACT / np.maximum(customers[at], self.EXACT)) ** self.discount
                chance = np.ones((len(at), n))
                chance[:, 1:] = np.minimum(opening(at[:, None], np.arange(1, n)) * early[:, None], self.MOST_OPENING) * self.ratio[n, 1:n]
                chance = np.cumsum(np.cumprod(chance, 1), 1)
                tables[at] += (chance < rng.random((len(at), 1)) * chance[:, -1:]).sum(1)
                if n == self.EXACT:
                    tables[at] += rng.poisson(opening(at, before[at]) * (1 - early) / self.discount)
        return np.minimum(tables, customers)


@dataclass(frozen=True)
class Vocabulary:
    """Training tokens, different words, and the frequent words in hash order."""

    tokens: int
    words: int
    heads: np.ndarray


@dataclass
class Totals:
    """Customers and tables of each context restaurant and of their parent."""

    customers: np.ndarray
    tables: np.ndarray
    root_customers: float
    root_tables: float

    def root(self, customers: np.ndarray, tables: np.ndarray, words: int) -> np.ndarray:
        """Probability of words in the parent restaurant."""
        rest = (ROOT_STRENGTH + ROOT_DISCOUNT * self.root_tables) / (words + 1)
        return (np.maximum(customers - ROOT_DISCOUNT * tables, 0) + rest) / (ROOT_STRENGTH + self.root_customers)


class Tokens:
    """The tokens of a chunk: words and an end for each text, with their contexts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, heads: np.ndarray):
        words, texts = split_words(data, offsets), len(offsets) - 1
        count = np.bincount(words.row, minlength=texts)
        self.row = np.repeat(np.arange(texts), count + 1)
        self.hash = np.full(len(self.row), END)
        place = np.arange(len(words.row)) + words.row
        self.hash[place] = words.hash
        at = np.minimum(np.searchsorted(heads, self.hash), max(0, len(heads) - 1))
        self.head = np.where(heads[at] == self.hash, at, -1) if len(heads) else np.full(len(self.row), -1)
        ending = np.zeros(len(self.row), np.int64)
        last, before = words.end - 1, np.maximum(words.end - 2, words.start)
        ending[place] = 1 + (data[last].astype(np.int64) * 31 + data[before]) % ENDINGS
        own = np.where(self.head >= 0, 1 + ENDINGS + self.head, ending)
        own[np.cumsum(count + 1) - 1] = 0  # what follows an end begins a text
        self.context = np.r_[0, own[:-1]] if len(own) else own


CONTEXTS = 1 + ENDINGS + HEADS


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        words, where = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return words, np.bincount(where, np.concatenate([n for _, n in held])).astype(np.int64)

    for batch in batches:
        for _, data, offsets in text_chunks(batch.column(0)):
            held.append(np.unique(Tokens(data, offsets, np.zeros(0, np.uint64)).hash, return_counts=True))
            if len(held) == 16:
                held = [merged()]
    if held:
        words, n = merged()
        for k in range(0, len(words), 1 << 17):
            yield pa.RecordBatch.from_arrays([pa.array(words[k : k + (1 << 17)].view(np.int64)), pa.array(n[k : k + (1 << 17)])], ["word", "n"])


def read_vocabulary(training: DataFrame) -> Vocabulary:
    counts = reliable_checkpoint(training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    heads = counts.where(F.col("n") * HEADS > tokens).select("word").toPandas().word.to_numpy(np.int64)
    return Vocabulary(tokens, words, np.sort(heads.view(np.uint64)))


def _pack(vocabulary: Vocabulary, buckets: int):
    """Tokens of rare words by bucket, and counts of the pairs of contexts and frequent words in bucket -1."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CONTEXTS * HEADS, np.int64)
        held: list[tuple[np.ndarray, ...]] = []

        def packed() -> Iterator[pa.RecordBatch]:
            word, context, doc, key = (np.concatenate(x) for x in zip(*held, strict=True))
            bucket = (word >> np.uint64(20)) % np.uint64(buckets)
            order = np.lexsort((word, bucket))
            word, context, doc, key, bucket = word[order], context[order], doc[order], key[order], bucket[order]
            for part in np.split(np.arange(len(word)), np.flatnonzero(np.diff(bucket)) + 1):
                if len(part):
                    first = np.flatnonzero(np.r_[True, word[part][1:] != word[part][:-1]])
                    keys, where = np.unique(key[part], return_inverse=True)
                    arrays = word[part][first], np.diff(first, append=len(part)).astype(np.uint32), context[part], (where * 2 + doc[part]).astype(np.uint32), keys
                    columns = [pa.array([int(bucket[part[0]])]), *(pa.array([a.tobytes()]) for a in arrays)]
                    yield pa.RecordBatch.from_arrays(columns, _NAMES)
            held.clear()

        waiting = 0
        for batch in batches:
            keys, training = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            for start, data, offsets in text_chunks(batch.column(2)):
                t = Tokens(data, offsets, vocabulary.heads)
                learned, rare = training[start + t.row], t.head < 0
                np.add.at(pairs, (t.context * HEADS + t.head)[learned & ~rare], 1)
                held.append((t.hash[rare], t.context[rare].astype(np.uint16), learned[rare].astype(np.uint8), keys[start + t.row[rare]]))
                waiting += int(rare.sum())
                if waiting >= PACKED_TOKENS:
                    yield from packed()
                    waiting = 0
        if held:
            yield from packed()
        some = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([some.tobytes()]), pa.array([pairs[some].tobytes()]), *[pa.array([b""])] * 3], _NAMES)

    return pack


class Bucket:
    """All tokens of some rare words, with the training counts of words and of pairs with contexts."""

    def __init__(self, rows: pd.DataFrame):
        join = lambda column, kind: np.frombuffer(b"".join(rows[column]), kind)
        self.words, word = np.unique(join("words", np.uint64), return_inverse=True)
        word = np.repeat(word, join("counts", np.uint32))
        docs, sizes = join("docs", np.uint32), rows["docs"].map(len).to_numpy() // 4
        keys = rows["keys"].map(len).to_numpy() // 8
        self.keys = join("keys", np.int64)
        self.doc = (docs >> 1).astype(np.int64) + np.repeat(np.cumsum(keys) - keys, sizes)
        learned = (docs & 1).astype(float)
        pairs, self.pair = np.unique(word * CONTEXTS + join("contexts", np.uint16), return_inverse=True)
        self.word, self.context = pairs // CONTEXTS, pairs % CONTEXTS
        self.count = np.bincount(self.pair, learned, minlength=len(pairs))
        self.word_count = np.bincount(self.word, self.count, minlength=len(self.words))
        self.number = int(rows["bucket"].iloc[0])

    def restaurants(self, vocabulary: Vocabulary) -> Restaurants:
        return Restaurants(self.word, self.context, self.count, len(self.words), vocabulary, seed=self.number)


def _each_bucket(work: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Apply ``work`` to each bucket of a partition; a bucket lies in one partition whole."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [f for f in frames if len(f)]
        for _, rows in pd.concat(held).groupby("bucket") if held else ():
            yield work(rows)

    return run


@dataclass
class Seats:
    """Tables of each pair of context and word, and customers and tables of each word in the parent restaurant."""

    tables: np.ndarray
    customers: np.ndarray
    root_tables: np.ndarray


class Restaurants:
    """The training customers of some words, all contexts included."""

    def __init__(self, word: np.ndarray, context: np.ndarray, count: np.ndarray, words: int, vocabulary: Vocabulary, seed: int):
        self.word, self.context, self.count = word, context, count
        self.words, self.vocabulary = words, vocabulary
        self.rng = np.random.default_rng(seed)
        self.seating, self.root_seating = Seating(DISCOUNT), Seating(ROOT_DISCOUNT)
        tables = np.minimum(count, 1)
        customers = np.bincount(word, tables, minlength=words)
        #: At first every word that a context has seen takes one table.
        self.seats = Seats(tables, customers, np.minimum(customers, 1))

    def sweep(self, totals: Totals) -> None:
        """Seat all customers anew, given the totals of the restaurants."""
        old = self.seats
        others = old.customers[self.word] - old.tables
        weight = STRENGTH + DISCOUNT * totals.tables[self.context]

        def opening(at: np.ndarray, own: np.ndarray) -> np.ndarray:
            customers = others[at] + own
            return weight[at] * totals.root(customers, np.minimum(old.root_tables[self.word[at]], customers), self.vocabulary.words)

        tables = self.seating(self.rng, self.count, old.tables, opening)
        customers = np.bincount(self.word, tables, minlength=self.words)
        uniform = (ROOT_STRENGTH + ROOT_DISCOUNT * totals.root_tables) / (self.vocabulary.words + 1)
        root_tables = self.root_seating(self.rng, customers, old.root_tables, lambda at, own: np.full(np.broadcast_shapes(at.shape, own.shape), uniform))
        self.seats = Seats(tables, customers, root_tables)

    def settle(self, totals: Totals | None) -> Seats:
        """The seats after a round of sweeps; the first ones without totals."""
        for _ in range(BURN_IN if totals else 0):
            self.sweep(totals)
        return self.seats

    def samples(self, totals: Totals) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probabilities of words in the parent and of pairs in their contexts, for each of several seatings."""
        self.settle(totals)
        for _ in range(SAMPLES):
            self.sweep(totals)
            root = totals.root(self.seats.customers, self.seats.root_tables, self.vocabulary.words)
            yield root, _probability(self.context, self.count, self.seats.tables, root[self.word], totals)


def _probability(context: np.ndarray, count: np.ndarray, tables: np.ndarray, root: np.ndarray, totals: Totals) -> np.ndarray:
    own = np.maximum(count - DISCOUNT * tables, 0)
    return (own + (STRENGTH + DISCOUNT * totals.tables[context]) * root) / (STRENGTH + totals.customers[context])


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Train on the rows where ``training`` holds and score all of them.

    Returns a row for each different ``(doc_id, text)``: ``training``,
    ``n_tokens`` (words and an end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (single words with half a count added) and
    ``score``, both as log10 probabilities of the whole text.  Null texts count
    as empty; a null id is kept.  Without training text every word is equally
    likely.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.coalesce(training, F.lit(False)).alias("training")).withColumn("key", F.xxhash64("doc_id", "text"))
    vocabulary = read_vocabulary(rows.where("training").select("text"))
    buckets = 1 + vocabulary.tokens // BUCKET_TOKENS
    packed = rows.select("key", "training", "text").mapInArrow(_pack(vocabulary, buckets), _PACKED)
    packed = reliable_checkpoint(packed.repartition(buckets + 1, "bucket"))

    def head_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair, n in zip(frame.words, frame.counts, strict=True):
                yield pd.DataFrame({"pair": np.frombuffer(pair, np.int64), "n": np.frombuffer(n, np.int64)})

    heads = packed.where("bucket = -1").select("words", "counts").mapInPandas(head_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas().sort_values("pair")
    head_word, head_context, head_count = (heads.pair % HEADS).to_numpy(), (heads.pair // HEADS).to_numpy(), heads.n.to_numpy(float)
    frequent_words = Restaurants(head_word, head_context, head_count, HEADS, vocabulary, seed=HEADS)
    rare = packed.where("bucket >= 0")

    totals = None
    for _ in range(ROUNDS):

        def seated(frame: pd.DataFrame) -> pd.DataFrame:
            b = Bucket(frame)
            seats = b.restaurants(vocabulary).settle(totals)
            c, t = (np.bincount(b.context, x, minlength=CONTEXTS) for x in (b.count, seats.tables))
            return pd.DataFrame({"context": np.arange(-1, CONTEXTS), "customers": np.r_[seats.customers.sum(), c], "tables": np.r_[seats.root_tables.sum(), t]})

        found = rare.mapInPandas(_each_bucket(seated), "context long, customers double, tables double").groupBy("context").agg(F.sum("customers"), F.sum("tables")).toPandas().to_numpy(float)
        both = np.zeros((CONTEXTS + 1, 2))
        both[found[:, 0].astype(int) + 1] = found[:, 1:]
        seats = frequent_words.settle(totals)
        totals = Totals(
            both[1:, 0] + np.bincount(head_context, head_count, minlength=CONTEXTS), both[1:, 1] + np.bincount(head_context, seats.tables, minlength=CONTEXTS),
            both[0, 0] + seats.customers.sum(), both[0, 1] + seats.root_tables.sum(),
        )

    root, seen = (sum(x) / SAMPLES for x in zip(*frequent_words.samples(totals), strict=True))
    head_scores = _probability(np.arange(CONTEXTS)[:, None], 0, 0, root[None, :], totals)
    head_scores[head_context, head_word] = seen
    head_scores = np.log10(head_scores).astype(np.float32)
    head_base = np.log10(np.bincount(head_word, head_count, minlength=HEADS) + 0.5)

    def score_rare(frame: pd.DataFrame) -> pd.DataFrame:
        b = Bucket(frame)
        score = np.log10(sum(pairs for _, pairs in b.restaurants(vocabulary).samples(totals)) / SAMPLES)
        count = b.word_count[b.word]
        of = lambda x: np.bincount(b.doc, x[b.pair], minlength=len(b.keys))
        sums = b.keys, of((count > 0).astype(float)), of(np.log10(count + 0.5)), of(score)
        part = (b.keys.view(np.uint64) >> np.uint64(7)) % np.uint64(buckets)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(1, buckets))
        packed_sums = [[x.tobytes() for x in np.split(values[order], cuts)] for values in sums]
        return pd.DataFrame({"part": np.arange(buckets)} | dict(zip(("keys", "known", "base", "score"), packed_sums, strict=True)))

    def add_up(frame: pd.DataFrame) -> pd.DataFrame:
        """Sums over all buckets for the documents of one part."""
        keys, doc = np.unique(np.frombuffer(b"".join(frame["keys"]), np.int64), return_inverse=True)
        known, base, score = (np.bincount(doc, np.frombuffer(b"".join(frame[c])), len(keys)) for c in ("known", "base", "score"))
        return pd.DataFrame({"key": keys, "known": known.round().astype(np.int64), "base": base, "score": score})

    def score_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((4, batch.num_rows))
            for start, data, offsets in text_chunks(batch.column(3)):
                t = Tokens(data, offsets, vocabulary.heads)
                n = len(offsets) - 1
                at = t.head >= 0
                row, head = t.row[at], t.head[at]
                values = np.bincount(t.row, minlength=n), np.bincount(row, minlength=n), np.bincount(row, head_base[head], n), np.bincount(row, head_scores[t.context[at], head].astype(float), n)
                out[:, start : start + n] = values
            counts = [pa.array(x.astype(np.int64)) for x in out[:2]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *counts, pa.array(out[2]), pa.array(out[3])], ["key", "doc_id", "training", "tokens", "known", "base", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    part = f"key long, doc_id {kind}, training boolean, tokens long, known long, base double, score double"
    frequent = rows.select("key", "doc_id", "training", "text").mapInArrow(score_heads, part)
    sums = rare.mapInPandas(_each_bucket(score_rare), "part long, keys binary, known binary, base binary, score binary")
    others = sums.groupBy("part").applyInPandas(add_up, "key long, known long, base double, score double")
    norm = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.words + 1)))
    copies = F.count("tokens")
    return (
        frequent.unionByName(others, allowMissingColumns=True).groupBy("key")
        .agg(
            F.first("doc_id", ignorenulls=True).alias("doc_id"), F.first("training", ignorenulls=True).alias("training"),
            F.max("tokens").alias("n_tokens"), (F.sum("known") / copies).cast("long").alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (F.sum("base") / copies - F.max("tokens") * norm).alias("base_score"), (F.sum("score") / copies).alias("score"),
        ).drop("key")
    )
