"""Finding and redacting secrets in texts, with DataFrame functions only.

Two kinds of evidence find a secret.  Patterns catch assigned credentials,
access keys and long hexadecimal strings.  For other keys, two Markov models of
neighbouring characters, one of random strings and one of ordinary
identifiers, are compared on every long unbroken string: where the random model
is likelier by a wide margin, the string is taken for a key.

Spans are ``kind:start:end`` in code points, the end exclusive.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Strings that the Markov models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Least advantage of the random model, in nats: in all and for each pair of characters.
LEAST_TOTAL, LEAST_PER_PAIR = 12.0, 0.45

ALPHABET = string.digits + string.ascii_lowercase + string.ascii_uppercase + "+/_=-"
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str, kind: int, value_length: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern``.

    Splitting at the matches gives the stretches between them, whose lengths
    place every match.  With ``value_length``, matches whose first group is
    shorter are dropped.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if value_length else hits
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.length(x["hit"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        keep = x["hit"].isNotNull() & (F.length(x["value"]) >= value_length)
        spans = F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(F.coalesce(end, begin).alias("at"), spans.cast(_SPAN).alias("spans"))

    parts = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value"))
    found = F.aggregate(parts, start, step, lambda x: x["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def _character_codes(text: Column) -> Column:
    """Places in ``ALPHABET`` (from 1) of the characters of a string."""
    return F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def example_strings(docs: DataFrame, digests: int = 4000, documents: int = 100) -> DataFrame:
    """Labelled samples ``(text, is_random)`` to train the models on.

    Random strings are digests of running numbers, written in hexadecimal,
    base 64 and letters with digits.  Ordinary identifiers are pairs of
    neighbouring words of about ``documents`` texts, joined as in program code
    and addresses: plain, capitalised, in capitals, with underscores, dashes
    and numbers.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    encoded = F.base64(F.unhex(digest))
    mixed = F.translate(encoded, "+/=", "")
    forms = F.array(F.substring(digest, 1, 40), encoded, F.upper(mixed), mixed)
    keys = docs.sparkSession.range(digests).select(F.explode(forms).alias("text"), F.lit(True).alias("is_random"))
    share = min(1.0, documents / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    words = some.select(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z]{2,15}\b"), F.lit(0)).alias("w")).where(F.size("w") > 1)
    after = F.slice("w", F.lit(2), F.size("w") - 1)
    pairs = words.select(F.explode(F.arrays_zip(F.col("w").alias("a"), after.alias("b"))).alias("p")).select("p.*").dropna().distinct()
    a, b, c = F.lower("a"), F.lower("b"), F.initcap("b")
    joined = F.array(
        F.concat(a, b), F.concat(a, c), F.upper(F.concat(a, b)), F.concat_ws("_", a, b), F.concat_ws("-", a, b),
        F.concat(a, F.lit("/"), b, F.lit("2024")),
    )
    return keys.unionByName(pairs.select(F.explode(joined).alias("text"), F.lit(False).alias("is_random")))


def fit_character_models(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each pair of neighbouring characters.

    Returns a square table over the characters of ``ALPHABET`` and, first, any
    other character.
    """
    codes = _character_codes(F.col("text"))
    pairs = F.zip_with("codes", F.slice("codes", 2, 1 << 30), lambda a, b: a * 128 + b)
    counts = (
        samples.where(F.length("text") > 1).withColumn("codes", codes)
        .select("is_random", F.explode(pairs).alias("pair")).where(F.col("pair").isNotNull())
        .groupBy("is_random", "pair").count().collect()
    )
    n = len(ALPHABET) + 1
    table = np.full((2, n, n), 0.5)
    for is_random, pair, count in counts:
        table[int(is_random), pair // 128, pair % 128] += count
    table /= table.sum(2, keepdims=True)
    return np.log(table[1]) - np.log(table[0])


def _random_strings(text: Column, ratios: np.ndarray, known: Column) -> Column:
    """Spans that the random model explains better and that meet no known span."""
    n = len(ratios)
    table = F.array(*[F.lit(round(float(x), 4)) for x in ratios.ravel()])
    hits = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))

    def ratio(word: Column) -> Column:
        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
        def step(state: Column, code: Column) -> Column:
            more = F.when(state["last"] >= 0, F.element_at(table, state["last"] * n + code + 1)).otherwise(0.0)
            return F.struct(code.alias("last"), (state["sum"] + more).alias("sum"))
        return F.aggregate(_character_codes(word), start, step, lambda x: x["sum"])

    likely = F.transform(hits, lambda w: ratio(w) >= F.greatest(F.lit(LEAST_TOTAL), (F.length(w) - 1) * LEAST_PER_PAIR))
    spans = F.arrays_zip(_matches(text, CANDIDATE, KINDS.index("random")).alias("span"), likely.alias("likely"))
    free = F.filter(
        F.transform(F.filter(spans, lambda x: x["likely"]), lambda x: x["span"]),
        lambda x: ~F.exists(known, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])),
    )
    return F.when(text.rlike(CANDIDATE), free).otherwise(F.array().cast(_SPAN))


def find_secrets(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """The documents with ``secrets``: an array of ``(start, kind, end)``, in order.

    ``kind`` is a place in ``KINDS``.  Pattern spans of different kinds may
    overlap; spans of the Markov models never overlap one of them.  A null or
    empty text has none.  An input column named ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    patterns = F.concat(_matches(body, ASSIGN, 0, value_length=8), _matches(body, ACCESS, 1), _matches(body, HEX, 2))
    found = docs.withColumn("secrets", patterns)
    return found.withColumn("secrets", F.array_sort(F.concat("secrets", _random_strings(body, ratios, F.col("secrets")))))


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    one = F.transform(spans, lambda x: F.concat_ws(":", F.element_at(kinds, x["kind"] + 1), x["start"], x["end"]))
    return F.array_join(one, ",")


def redact_secrets(docs: DataFrame, ratios: np.ndarray, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``.

    Overlapping secrets are replaced together; all columns and rows stay, and
    texts without secrets are unchanged.
    """
    text = F.col("text")

    def step(state: Column, x: Column) -> Column:
        kept = F.when(x["start"] >= state["at"], F.concat(state["out"], F.substring(text, state["at"] + 1, x["start"] - state["at"]), F.lit(mark)))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), kept.otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest)).otherwise(text)
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text"), ratios).withColumnRenamed("secrets", "spans")
    found = found.withColumn("clean", clean)
    return found.select(*[F.col("clean").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
