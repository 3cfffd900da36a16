"""Toxicity from a learned lexicon, matched with spelling errors and read in context.

The lexicon holds the words and word beginnings that labelled toxic texts use
far more often than clean ones.  It is kept as a trie and intersected with the
Levenshtein automaton of each word of a text: the product automaton is built
lazily and shared by all words of a task, so most words are dismissed after a
few characters and misspelled terms are still found.

Every hit is read with the words around it.  Quotation marks, reporting words
and the neighbours themselves are features of a logistic model, which separates
quoting an insult from using it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from machine_health.llm.sampling import labelled_sample
from machine_health.llm.words import shingles, split_words, text_chunks

#: Lengths of the word beginnings tried as terms, and the least length matched with an error.
STEMS, FUZZY_LENGTH = range(4, 11), 5
#: Least log-likelihood ratio statistic of a term; about one chance term in a million passes.
TERM_STATISTIC = 24.0
#: Words read on either side of a hit, and the slots their hashes share.
CONTEXT_WORDS, CONTEXT_SLOTS = 5, 32
#: Words remembered by a task with their match.
REMEMBERED_WORDS = 500_000

#: Words that report someone else's speech.
REPORTING = frozenset("said says say wrote writes called calls quote quoted quotes word words term dijo dit sagte".split())

_WORD = re.compile(r"\w+")
_QUOTES = frozenset("\"'“”„«»‘’‹›")


class FuzzyLexicon:
    """A trie of terms matched with at most one edit.

    A term ending in ``$`` matches a whole word, any other the beginning of a
    word.  Terms shorter than ``FUZZY_LENGTH`` match only without an edit.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, list[tuple[int, bool, int]]] = {}
        for k, term in enumerate(terms):
            node, text = 0, term.rstrip("$")
            for c in text:
                node = self.children[node].setdefault(c, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            self.ends.setdefault(node, []).append((k, term.endswith("$"), int(len(text) >= FUZZY_LENGTH)))
        self._forget()

    def _forget(self) -> None:
        self.states: list[tuple[frozenset, tuple[int, int] | None]] = []
        self.numbers: dict = {}
        self.moves: list[dict[str, int]] = []
        self.start = self._number(self._closed({(0, 0)}), None)

    def _closed(self, places: set[tuple[int, int]]) -> frozenset:
        """With the places reached by leaving out a character of a term."""
        return frozenset(places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()})

    def _best(self, places: frozenset, whole: bool) -> tuple[int, int] | None:
        found = [(e, k) for node, e in places for k, full, allowed in self.ends.get(node, ()) if full == whole and e <= allowed]
        return min(found, default=None)

    def _number(self, places: frozenset, stem: tuple[int, int] | None) -> int:
        stem = min((x for x in (stem, self._best(places, whole=False)) if x), default=None)
        if (places, stem) not in self.numbers:
            self.numbers[places, stem] = len(self.states)
            self.states.append((places, stem))
            self.moves.append({})
        return self.numbers[places, stem]

    def _move(self, state: int, c: str) -> int:
        places, stem = self.states[state]
        after = set()
        for node, edits in places:
            if c in self.children[node]:
                after.add((self.children[node][c], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        self.moves[state][c] = self._number(self._closed(after), stem)
        return self.moves[state][c]

    def match(self, word: str) -> tuple[int, int] | None:
        """``(edits, term number)`` of the best term in a word, or None."""
        if len(self.states) > REMEMBERED_WORDS:
            self._forget()
        state = self.start
        for c in word:
            state = self.moves[state][c] if c in self.moves[state] else self._move(state, c)
            places, stem = self.states[state]
            if not places:
                return stem
        return min((x for x in (stem, self._best(places, whole=True)) if x), default=None) if word else None


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with their log-odds, and the logistic weights of the features."""

    terms: tuple[str, ...]
    odds: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word and word beginning of a task: the toxic and the clean texts that hold it."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = set(_WORD.findall(text.lower()))
            terms = {w[:n] for w in words for n in STEMS if len(w) >= n}
            counts[label].update(terms | {w + "$" for w in words if len(w) > 2})
    names = list(counts[0].keys() | counts[1].keys())
    for first in range(0, len(names), 50_000):
        part = names[first : first + 50_000]
        yield pa.RecordBatch.from_pydict(
            {"term": part, "clean": [counts[0][x] for x in part], "toxic": [counts[1][x] for x in part]}
        )


def learn_terms(sample: DataFrame, max_terms: int) -> tuple[list[str], np.ndarray]:
    """Terms typical of toxic texts, and their log-odds.

    A term that only begins or completes an equally telling one is left out.
    """
    totals = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    n0, n1 = totals.get(0, 0), totals.get(1, 0)
    if not n1:
        return [], np.zeros(0)
    a, b = F.col("toxic"), F.col("clean")
    share, log = n1 / (n0 + n1), lambda x: F.log(F.greatest(x, F.lit(1e-9)))
    statistic = 2 * (a * log(a / ((a + b) * share)) + b * log(b / F.greatest((a + b) * (1 - share), F.lit(1e-9))))
    rows = (
        sample.select("text", "label").mapInArrow(term_counts, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((a > 2 * (a + b) * share) & (a >= 4))
        .withColumn("statistic", statistic).where(F.col("statistic") >= min(TERM_STATISTIC, 3.0 * n1))
        .orderBy(F.desc("statistic"), F.desc(F.length("term")), "term").limit(8 * max_terms).collect()
    )
    chosen: list[str] = []
    odds = []
    for r in rows:
        if len(chosen) < max_terms and not any(r.term.startswith(x.rstrip("$")) or x.startswith(r.term) for x in chosen):
            chosen.append(r.term)
            odds.append(np.log((r.toxic + 0.5) / (n1 + 1)) - np.log((r.clean + 0.5) / (n0 + 1)))
    return chosen, np.array(odds)


FEATURES = 10 + CONTEXT_SLOTS


class Reader:
    """Turns texts into features; remembers the words it has matched."""

    def __init__(self, terms: tuple[str, ...] | list[str], odds: np.ndarray):
        self.lexicon, self.odds, self.known = FuzzyLexicon(list(terms)), odds, {}

    def _look_up(self, token: str) -> tuple[int, int] | None:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        hits = [hit for word in _WORD.findall(token) if (hit := self.lexicon.match(word))]
        self.known[token] = min(hits, default=None)
        return self.known[token]

    def features(self, text: str) -> np.ndarray:
        """Counts and weights of exact, misspelled, quoted and reported hits, and what stands around them."""
        out = np.zeros(FEATURES)
        tokens = text.lower().split()
        known, missing = self.known, ()
        found = [known.get(t, missing) for t in tokens]
        hits = [(k, hit) for k, hit in enumerate(found) if hit is not None and (hit != missing or self._look_up(tokens[k]))]
        terms = set()
        for k, _ in hits:
            edits, term = self._look_up(tokens[k])
            around = tokens[max(0, k - CONTEXT_WORDS) : k] + tokens[k + 1 : k + 1 + CONTEXT_WORDS]
            near = "".join(t[0] + t[-1] for t in (*tokens[max(0, k - 3) : k + 4],))
            quoted = sum(c in _QUOTES for c in near) >= 2
            reported = any(t.strip(".,:;!?") in REPORTING for t in around)
            meant = not (quoted or reported)
            out[:8] += (edits == 0, edits > 0, quoted, reported, self.odds[term] * (edits == 0) * meant, self.odds[term] * (edits > 0) * meant, meant, 1)
            terms.add(term)
            for t in around:
                out[10 + zlib.crc32(t.encode("utf-8", "replace")) % CONTEXT_SLOTS] += 1 / len(hits)
        out[:8] = np.log1p(out[:8])
        out[8], out[9] = len(terms), bool(out[0])
        return out


def _probability(x: np.ndarray, model: ToxicityModel) -> np.ndarray:
    z = np.c_[np.ones(len(x)), (x - model.mean) / model.scale] @ model.weights
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 3.0, steps: int = 30) -> np.ndarray:
    """Weights (the first for the constant) by Newton's method with a ridge penalty."""
    x = np.c_[np.ones(len(x)), x]
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 0.01
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w += np.linalg.solve(curve, x.T @ (y - p) - penalty * w)
    return w


def _one_of_each(sample: DataFrame) -> DataFrame:
    """The sample without near copies, which would make their rare words look typical.

    Texts whose smallest hash of five words agrees count as copies.
    """

    @F.arrow_udf("long")
    def smallest(text: pa.Array) -> pa.Array:
        out = np.full(len(text), np.iinfo(np.uint64).max, np.uint64)
        for first, data, offsets in text_chunks(text):
            h, row = shingles(split_words(data, offsets), 5)
            np.minimum.at(out, first + row, h)
        return pa.array(out.view(np.int64))

    return sample.withColumn("copy", smallest("text")).dropDuplicates(["copy"]).drop("copy")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_terms: int = 400) -> ToxicityModel:
    """Learn terms and weights from at most ``max_rows`` labelled documents (``labels.toxic``).

    Without toxic examples the lexicon is empty and every text gets the same
    low score.
    """
    sample = _one_of_each(labelled_sample(docs, labels, "toxic", max_rows))
    terms, odds = learn_terms(sample, max_terms)
    rows = sample.select("doc_id", "label", toxicity_features(terms, odds)("text").alias("x")).toPandas().sort_values("doc_id")
    x = np.stack(rows.x.to_numpy()) if len(rows) else np.zeros((0, FEATURES))
    mean, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(FEATURES), np.ones(FEATURES))
    return ToxicityModel(tuple(terms), odds, mean, scale, fit_logistic((x - mean) / scale, rows.label.to_numpy(float)))


def toxicity_features(terms: tuple[str, ...] | list[str], odds: np.ndarray):
    """A column function that gives the features of a text."""
    readers: list[Reader] = []

    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        if not readers:
            readers.append(Reader(terms, odds))
        return pa.array([readers[0].features(x or "") for x in text.to_pylist()], pa.list_(pa.float64()))

    return features


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Probability that a text is toxic; null and empty texts are scored as texts without hits."""
    readers: list[Reader] = []

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if not readers:
            readers.append(Reader(model.terms, model.odds))
        x = np.array([readers[0].features(t or "") for t in column.to_pylist()]).reshape(-1, FEATURES)
        return pa.array(_probability(x, model))

    return score(F.col(text))
