"""Language identification by fusing independent pieces of evidence.

The evidence for a record is

* its text: a naive Bayes likelihood over hashed byte trigrams,
* the language its markup declares (``<html lang="fr">``),
* the suffix of its address (``.fr``, or a ``/fr/`` path part),
* its host: how often the other records of the host are in each language.

Host priors are hierarchical: the share of each language over all records is
the prior of a domain, and a domain is the prior of its hosts, each weighted by
the records it has.  They come from one grouped aggregation, never from a pass
by host.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from machine_health.llm.words import CHUNK_BYTES, row_sums, text_chunks
from machine_health.workspace import reliable_checkpoint

TRIGRAMS = 1 << 15
#: Trigrams of a text that count as independent; longer texts add no certainty.
EVIDENCE_TRIGRAMS = 60.0
#: Log-odds that a declaration or address suffix adds to its language.
DECLARED_WEIGHT, SUFFIX_WEIGHT = 2.0, 1.0
#: Records a parent prior counts as, in its domain or host.
PRIOR_RECORDS = 20.0
#: Hosts whose priors are sent to every task; with more, the records are shuffled by host.
BROADCAST_HOSTS = 100_000
#: Parts that the records of a host are dealt into when they are shuffled.
HOST_PARTS = 64


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the log-probability of each trigram slot in each of them."""

    languages: tuple[str, ...]
    trigrams: np.ndarray


def _trigram_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the trigrams with a letter in the middle, and their rows."""
    code = np.arange(256, dtype=np.uint32)
    code[65:91] += 32
    letter = np.zeros(256, bool)
    letter[97:123] = letter[65:91] = letter[128:] = True
    code[~letter] = 32
    x = code[data]
    at = np.flatnonzero(letter[data[1:-1]]) if len(data) > 2 else np.zeros(0, np.int64)
    row = np.searchsorted(offsets, at, "right") - 1
    inside = at + 2 < offsets[row + 1]
    at, row = at[inside], row[inside]
    h = (x[at] * np.uint32(65599) + x[at + 1]) * np.uint32(65599) + x[at + 2]
    return ((h ^ (h >> np.uint32(15))) % np.uint32(TRIGRAMS)).astype(np.int64), row


def fit_languages(docs: DataFrame, max_rows: int = 5_000) -> LanguageModel:
    """Learn trigram frequencies from documents with a ``lang`` label.

    About ``max_rows`` labelled documents are used of each language, all of a
    rare one: those whose id hash lies in the share that leaves as many.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.trim("lang") != "") & F.col("text").isNotNull())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = F.lit(False)
    # A model has a column for each language, so there are few.
    for name, n in known.groupBy(F.trim("lang")).count().collect():
        chosen |= (F.trim("lang") == name) & (place < min(1 << 30, (max_rows << 30) // n))
    sample = known.where(chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            lang = np.array(batch.column(0).to_pylist(), object)
            for first, data, offsets in text_chunks(batch.column(1)):
                slots, row = _trigram_slots(data, offsets)
                names = lang[first : first + len(offsets) - 1]
                for name in set(names):
                    of = np.bincount(slots[(names == name)[row]], minlength=TRIGRAMS)
                    total[name] = total.get(name, 0) + of
        for name, counts in total.items():
            slot = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(slot), "slot": slot, "n": counts[slot]})

    counts = (
        sample.select(F.trim("lang").alias("lang"), "text")
        .mapInArrow(count, "lang string, slot long, n long")
        .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = tuple(sorted(counts.lang.unique()))
    table = np.zeros((TRIGRAMS, max(1, len(languages))), np.float32)
    for k, name in enumerate(languages):
        of = counts[counts.lang == name]
        table[of.slot, k] = of.n
    table = np.log((table + 0.1) / (table.sum(0) + 0.1 * TRIGRAMS))
    return LanguageModel(languages, table.astype(np.float32))


def text_evidence(model: LanguageModel, text: str = "text") -> Column:
    """Log-likelihood of a text in each language of the model; zeros without letters."""

    @F.arrow_udf("array<double>")
    def evidence(column: pa.Array) -> pa.Array:
        out = np.zeros((len(column), model.trigrams.shape[1]))
        for first, data, offsets in text_chunks(column, CHUNK_BYTES // 2):
            slots, row = _trigram_slots(data, offsets)
            n = len(offsets) - 1
            count = np.bincount(row, minlength=n)
            weight = np.minimum(count, EVIDENCE_TRIGRAMS) / np.maximum(count, 1)
            sums = row_sums(model.trigrams[slots], row, n) * weight[:, None]
            out[first : first + n] = sums - sums.max(1, keepdims=True)
        return pa.array(list(out), pa.list_(pa.float64()))

    return evidence(F.col(text))


def _with_posterior(rows: DataFrame, logs: Column) -> DataFrame:
    """The rows with ``posterior``: ``logs`` exponentiated and scaled to sum to one."""
    return (
        rows.withColumn("logs", logs)
        .withColumn("top", F.array_max("logs"))
        .withColumn("powers", F.transform("logs", lambda x: F.exp(x - F.col("top"))))
        .withColumn("total", F.aggregate("powers", F.lit(0.0), lambda a, b: a + b))
        .withColumn("posterior", F.transform("powers", lambda x: x / F.col("total")))
    )


def _named(value: Column, languages: tuple[str, ...], weight: float) -> Column:
    """``weight`` for the language that ``value`` names, zero for the others."""
    code = F.lower(F.regexp_extract(value, r"^\s*([A-Za-z]{2,3})", 1))
    return F.array(*[F.when(code == x.lower(), F.lit(weight)).otherwise(F.lit(0.0)) for x in languages])


def declared_language(markup: str) -> Column:
    """The ``lang`` attribute of the first ``html`` element, or null."""
    found = F.regexp_extract(F.col(markup), r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([A-Za-z-]+)", 1)
    return F.nullif(found, F.lit(""))


def address_host(url: str) -> Column:
    return F.nullif(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]+)", 1)), F.lit(""))


def address_suffix(url: str) -> Column:
    """A two-letter path part such as ``/fr/``, else a two-letter end of the host."""
    path = F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]+/([a-zA-Z]{2})(?:/|$)", 1)
    end = F.regexp_extract(address_host(url), r"\.([a-z]{2})$", 1)
    return F.coalesce(F.nullif(path, F.lit("")), F.nullif(end, F.lit("")))


def identify_language(
    records: DataFrame,
    model: LanguageModel,
    text: Column,
    host: Column,
    declared: Column | None = None,
    suffix: Column | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """The records with ``language``, ``language_probability`` and ``language_accepted``.

    All columns of the records are kept, except ones of these three names.  A
    record is accepted if its text has letters and one language reaches
    ``min_probability``; others keep their most likely language.  Ties go to the
    language first in the alphabet.  Records without a host share one.  Without
    any training text the language is null and nothing is accepted.
    """
    nothing = F.lit(None).cast("string")
    results = ["language", "language_probability", "language_accepted"]
    records = records.drop(*results)
    names = model.languages
    if not names:
        return records.select(
            "*", nothing.alias(results[0]), F.lit(0.0).alias(results[1]), F.lit(False).alias(results[2])
        )
    host = F.coalesce(host.cast("string"), F.lit(""))
    work = records.select(
        F.struct("*").alias("record"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$|^([^.]*)$", 0).alias("domain"),
        text.alias("text"),
        _named(F.coalesce(declared if declared is not None else nothing, F.lit("")), names, DECLARED_WEIGHT).alias("d"),
        _named(F.coalesce(suffix if suffix is not None else nothing, F.lit("")), names, SUFFIX_WEIGHT).alias("s"),
    ).withColumn("e", text_evidence(model))
    fused = F.transform(F.arrays_zip("e", "d", "s"), lambda x: x["e"] + x["d"] + x["s"])

    def part(column: str) -> Column:
        return F.array(*[F.sum(F.col(column)[k]) for k in range(len(names))])

    first = _with_posterior(work.select("host", "domain", "e", "d", "s"), fused)
    by_host = reliable_checkpoint(first.groupBy("host", "domain").agg(part("posterior").alias("h")))
    by_domain = by_host.groupBy("domain").agg(part("h").alias("g"))
    overall = by_domain.agg(part("g").alias("a"))

    def smoothed(own: Column, parent: Column) -> Column:
        n = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
        return F.transform(F.arrays_zip(own.alias("o"), parent.alias("q")), lambda x: (x["o"] + PRIOR_RECORDS * x["q"]) / (n + PRIOR_RECORDS))

    flat = F.array(*[F.lit(1.0 / len(names))] * len(names))
    priors = (
        by_host.join(by_domain, "domain").withColumn("a", F.lit(overall.scalar()))
        .withColumn("a", smoothed(F.col("a"), flat))
        .withColumn("g", smoothed(F.col("g"), F.col("a")))
        .select("host", smoothed(F.col("h"), F.col("g")).alias("prior"))
    )
    # From here on a text is carried only inside its record.
    judged = work.select("record", "host", fused.alias("fused"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if by_host.count() <= BROADCAST_HOSTS:
        judged = judged.join(F.broadcast(priors), "host", "left")
    else:
        # A busy host is spread over tasks, and its prior repeated for each of them.
        part = F.monotonically_increasing_id() % HOST_PARTS
        parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long")))
        judged = judged.withColumn("part", part).join(priors.withColumn("part", parts), ["host", "part"], "left")
    log_prior = F.transform(F.coalesce("prior", flat), lambda p: F.log(p))
    both = F.transform(F.arrays_zip("fused", log_prior.alias("q")), lambda x: x["fused"] + x["q"])
    likely = F.array_max("posterior")
    return _with_posterior(judged, both).select(
        "record.*",
        F.element_at(F.array(*map(F.lit, names)), F.array_position("posterior", likely).cast("int")).alias(results[0]),
        likely.alias(results[1]),
        (F.col("letters") & (likely >= min_probability)).alias(results[2]),
    )


def identify_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``identify_language`` for documents: the source is the host, and markup counts if the text has any."""
    return identify_language(docs, model, F.col("text"), F.col("source"), declared_language("text"), address_suffix("source"))


def identify_pages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """``identify_language`` for web pages with ``url`` and ``html``."""
    scripts = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>", " ")
    text = F.regexp_replace(F.regexp_replace(scripts, r"<[^>]*>", " "), r"&#?\w{1,10};", " ")
    return identify_language(pages, model, text, address_host("url"), declared_language("html"), address_suffix("url"))
