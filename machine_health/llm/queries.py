"""The corpus operators applied to a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``
and the tables around it, and returns a DataFrame with a row for each document,
vector or piece; texts and token ids are given as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from machine_health.llm import (
    byte_pairs, cap_filters, chosen_path, decontaminate, language, packing, pitman_yor, quality, repeated_text, secret_scan, toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """The part of a fixed random division of documents that a row is in."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    scores = pitman_yor.score_texts(_table(spark, tables_dir, "documents"), _fold(5) != 1)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern spans, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.fit_character_models(secret_scan.example_strings(docs)))

    def of(test) -> Column:
        return F.filter("secrets", lambda x: test(x["kind"]))

    counts = [F.size(of(lambda kind, k=k: kind == k)).cast("long").alias(f"n_{secret_scan.KINDS[k]}") for k in range(3)]
    pattern_spans = secret_scan.written_spans(of(lambda kind: kind < 3))
    return found.select(
        "doc_id", *counts, F.sha2(pattern_spans, 256).alias("base_sha256"), secret_scan.written_spans(F.col("secrets")).alias("spans")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document among near-duplicates."""
    return chosen_path.near_duplicates(_table(spark, tables_dir, "documents")).select("doc_id", "class_id", "n_links", "kept")


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once strings that repeat in the corpus are removed."""
    left = repeated_text.remove_repeated_text(_table(spark, tables_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return left.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels").where(_fold(3) != 1))
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items and places."""
    docs, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return decontaminate.find_benchmark_passages(docs, benchmark).drop("text_hash")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from three quarters of the labels."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").where(_fold(4) != 2))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_pair_ranks() -> str:
    """The byte-level vocabulary for many languages in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the bytes they decode to."""
    ids = byte_pairs.encode_text(F.col("text"), byte_pair_ranks())
    encoded = _table(spark, tables_dir, "documents").select("doc_id", ids.alias("ids"))
    written = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written, 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_ids(F.col("ids"), byte_pair_ranks()), 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding among near-duplicates."""
    return cap_filters.link_embeddings(_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from its text, any markup in it and its source."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    found = language.identify_documents(docs, language.fit_languages(docs))
    return found.select("doc_id", "language", "language_probability", "language_accepted")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, from its text, declared language, address and host."""
    model = language.fit_languages(_table(spark, tables_dir, "documents"))
    found = language.identify_pages(_table(spark, tables_dir, "pages"), model)
    return found.select("page_id", "language", "language_probability", "language_accepted")
