"""Packing tokenised documents into training sequences.

Documents keep their order and are laid end to end, each followed by an end
token.  A dynamic programme chooses where one sequence ends and the next
begins.  It minimises the padding plus a penalty for every cut that is not at
the end of a document: a small one at the end of a sentence, a larger one
inside a sentence.  A sequence holds at most ``SEQUENCE`` tokens, so the best
start for each end is the least of a sliding window, kept by a monotone queue:
the programme takes time in proportion to the possible cuts.

Each task packs the documents of its own partition, so nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE = 4096
#: The id that ends every document, 2, as its four bytes.
END_TOKEN = (2).to_bytes(4, "little")
#: What a cut costs, in tokens of padding: after a sentence, and inside one.
SENTENCE_PENALTY, INSIDE_PENALTY = 4, 16
#: A sentence can also be cut after every so many tokens.
INSIDE_STEP = 64
#: Tokens planned at once.
PLANNED_TOKENS = 1 << 20
#: Text whose words are looked up at once.
LOOKED_UP_BYTES = 1 << 22
#: Words that a Python process remembers, as written, and parts of words without case.
REMEMBERED_WORDS, REMEMBERED_CORES = 100_000, 200_000
#: Those that stay when there are more: the first it met, which are the common ones.
KEPT_WORDS, KEPT_CORES = 50_000, 100_000

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
)

_LETTERS, _DIGITS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
#: Where the tokenizer cuts words of Latin-1 characters, before it merges the letters of each part.
_PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_DIGITS}]|[^{_SPACES}{_LETTERS}{_DIGITS}]+| ")
#: Stands for the space between two words among their ids; no id is as high.
_SPACE = b"\xff\xff\xff\xff"


class WordTokenizer:
    """Token ids of texts, looked up word by word.

    The tokenizer splits at white space before anything else, so the ids of a
    text are those of its words one after another.  It ignores case and cuts
    words into contractions, runs of letters, single digits and runs of symbols,
    whose last token says that it is the last.  A Python process remembers the
    words and parts it has met, which are far fewer than those it reads.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        self.encode = tokenizer.encode_batch_fast
        self.sentence_ends = tokenizer.encode(". ! ?", add_special_tokens=False).ids
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        #: Finds what only the whole tokenizer can cut: special tokens and characters beyond Latin-1.
        self.is_odd = re.compile("|".join([r"[^\x00-\xff]", *special])).search
        #: The same merges for parts that are already cut and in lower case.
        merges = Tokenizer(tokenizer.model)
        merges.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(False, use_regex=False)])
        self.merge = merges.encode_batch_fast
        self.ends_part = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_part[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {"": b""}
        self.cores: dict[str, bytes] = {" ": _SPACE}
        #: Parts kept between tasks, end to end, with their ids and the length of each one's.
        self.kept: tuple[str, bytes, np.ndarray] | None = None

    def _learn(self, words: list[str]) -> None:
        """Find the ids of new words from those of their parts."""
        if self.is_odd(" ".join(words)):
            odd = [w for w in words if self.is_odd(w)]
            for first in range(0, len(odd), 1000):
                some = odd[first : first + 1000]
                self.words.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(some, self.encode(some, add_special_tokens=False), strict=True))
            words = [w for w in words if not self.is_odd(w)]
        if self.kept:
            names, ids, lengths = self.kept
            ends = np.cumsum(lengths).tolist()
            self.cores.update((w, ids[a:b]) for w, a, b in zip(names.split(" "), [0, *ends], ends, strict=False))
            self.kept = None
        if len(self.cores) > REMEMBERED_CORES:
            self.cores = dict(islice(self.cores.items(), KEPT_CORES))
        parts = _PARTS.findall(" ".join(words).lower())
        new = list(set(parts).difference(self.cores))
        for first in range(0, len(new), 1000):
            some = new[first : first + 1000]
            ids = np.array(self.merge([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends, ids = (4 * np.flatnonzero(self.ends_part[ids]) + 4).tolist(), ids.tobytes()
            self.cores.update((p, ids[a:b]) for p, a, b in zip(some, [0, *ends[:-1]], ends, strict=True))
        if words:
            self.words.update(zip(words, b"".join(map(self.cores.__getitem__, parts)).split(_SPACE), strict=True))

    def forget_words(self) -> None:
        """Free the memory of what is quickly learnt again; other stages may run in this process next.

        Small objects scattered over the freed memory would keep it from being
        returned, so the parts that stay are written end to end.
        """
        if not self.kept:
            ids = list(islice(self.cores.values(), 1, KEPT_CORES))
            self.kept = " ".join(islice(self.cores, 1, KEPT_CORES)), b"".join(ids), np.fromiter(map(len, ids), np.int64, len(ids))
        self.words, self.cores = {"": b""}, {" ": _SPACE}

    def token_ids(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers; a null has none.

        The different words of some megabytes of text are looked up together, each once.
        """
        places = np.cumsum(pc.fill_null(pc.binary_length(texts), 0)) // LOOKED_UP_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(texts)]
        for first, end in zip(bounds, bounds[1:], strict=False):
            split = pc.ascii_split_whitespace(pc.fill_null(texts[first:end], ""))
            coded = split.flatten().dictionary_encode()
            ids = pa.array(self._ids_of_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(coded.indices)
            _, offsets, data = ids.buffers()
            ends = np.frombuffer(offsets, np.int64)[split.offsets].tolist() if len(ids) else [0] * (end - first + 1)
            yield from (data[a:b].to_pybytes() if a < b else b"" for a, b in zip(ends, ends[1:], strict=False))

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        if len(self.words) > REMEMBERED_WORDS:
            self.words = dict(islice(self.words.items(), KEPT_WORDS))
        new = [w for w in words if w not in self.words]
        if new:
            self._learn(new)
        return list(map(self.words.__getitem__, words))

    def tokens(self, text: str) -> bytes:
        """The ids of one text."""
        return next(self.token_ids(pa.array([text])))


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, shared by the tasks that a Python process runs."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def choose_cuts(places: np.ndarray, penalties: np.ndarray) -> list[int]:
    """Indexes of the best cuts from the first place to the last.

    Neighbouring places are at most ``SEQUENCE`` tokens apart.  Of equally good
    choices the longest last sequence wins.
    """
    at, cost = places.tolist(), penalties.tolist()
    total, before = [0] * len(at), [0] * len(at)
    queue: deque[int] = deque([0])
    for j in range(1, len(at)):
        end = at[j]
        while end - at[queue[0]] > SEQUENCE:
            queue.popleft()
        i = queue[0]
        before[j] = i
        total[j] = total[i] + SEQUENCE - end + at[i] + cost[j]
        value = total[j] + end
        while queue and total[queue[-1]] + at[queue[-1]] > value:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j > 0:
        cuts.append(j)
        j = before[j]
    return [0, *cuts[::-1]]


def _powers_of_two(start: int, end: int) -> list[int]:
    """Ends of sequences whose lengths are falling powers of two, which need no padding."""
    ends = []
    while start < end:
        start += 1 << min(SEQUENCE.bit_length() - 1, (end - start).bit_length() - 1)
        ends.append(start)
    return ends


class Packer:
    """Packs a stream of documents; holds only tokens that are not in a finished sequence."""

    def __init__(self, first_sequence: int, sentence_ends: list[int]):
        self.sequence, self.sentence_ends = first_sequence, sentence_ends
        self.docs: list[tuple[int | None, int, int, bytes]] = []  # id, place of its first token, tokens, ids
        self.begin = self.end = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, self.end, len(ids) // 4, ids))
        self.end += len(ids) // 4

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the tokens held may be cut, from first to last, and what each cut costs."""
        base = self.docs[0][1]
        ids = np.frombuffer(b"".join([d[3] for d in self.docs]), "<u4")[self.begin - base :]
        cost = np.full(len(ids) + 1, -1)
        for end in self.sentence_ends:
            cost[1:][ids == end] = SENTENCE_PENALTY
        cost[[d[1] + d[2] - self.begin for d in self.docs]] = 0
        cost[0] = 0
        known = np.flatnonzero(cost >= 0)
        # In a long sentence, every INSIDE_STEP tokens.
        steps = np.diff(known, append=known[-1] + 1)
        more = np.repeat(known, (steps - 1) // INSIDE_STEP)
        first = np.r_[True, more[1:] != more[:-1]] if len(more) else np.zeros(0, bool)
        rank = np.arange(len(more)) - np.maximum.accumulate(np.where(first, np.arange(len(more)), 0))
        cost[more + (rank + 1) * INSIDE_STEP] = INSIDE_PENALTY
        at = np.flatnonzero(cost >= 0)
        return self.begin + at, cost[at]

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Pieces of the sequences that are settled; at the ``last`` call, of all."""
        if not self.docs:
            return
        places, penalties = self._places()
        ends = places[choose_cuts(places, penalties)].tolist()
        if last:
            ends = [*ends[:-1], *_powers_of_two(ends[-2], ends[-1])]
        else:
            ends = ends[: max(1, len(ends) - 2)]
        k = 0
        for start, end in zip(ends, ends[1:], strict=False):
            at = start
            while at < end:
                doc_id, first, n, ids = self.docs[k]
                if first + n <= at:
                    k += 1
                    continue
                stop = min(end, first + n)
                yield doc_id, at - first, stop - at, n, self.sequence, at - start, ids[4 * (at - first) : 4 * (stop - first)]
                at = stop
            self.sequence += 1
        self.begin = ends[-1]
        self.docs = [d for d in self.docs[k:] if d[1] + d[2] > self.begin]


def pack_documents(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Cut the token streams of all documents into sequences of at most 4096 tokens.

    Returns one row per piece of a document: its ``start`` and ``length`` in
    tokens, the tokens of the document with its end token, its sequence and its
    ``offset`` there, and the ids themselves.  A null or empty text is a document
    of the end token alone; a repeated row is packed again.  Sequences are full
    or nearly so; the last ones of a partition have lengths that are powers of
    two.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        packer = Packer(TaskContext.get().partitionId() << 33, tokenizer.sentence_ends)
        names = [x.split()[0] for x in PIECES_SCHEMA.split(", ")]
        types = [pa.int64()] * 6 + [pa.binary()]

        def batch_of(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.token_ids(batch.column(1)), strict=True):
                packer.add(doc_id, ids + END_TOKEN)
                if packer.end - packer.begin >= PLANNED_TOKENS:
                    yield from batch_of(packer.pack())
        yield from batch_of(packer.pack(last=True))
        tokenizer.forget_words()
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), F.col(text)).mapInArrow(pack, PIECES_SCHEMA)
