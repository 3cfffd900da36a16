"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before
left, and the folder of tables.  Its result is written as Parquet and read again
for the next, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from machine_health.llm import chosen_path, decontaminate, language, packing, secret_scan
from machine_health.llm.queries import default_tokenizer
from machine_health.workspace import new_run_folder


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear; ``lang`` is set to it.

    Texts without letters are rejected.
    """
    found = language.identify_documents(docs, language.fit_languages(docs)).where("language_accepted")
    return found.select(*[F.col("language").alias(c) if c == "lang" else c for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return chosen_path.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.without_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced; ``n_chars`` follows the new text."""
    clean = secret_scan.redact_secrets(docs, secret_scan.fit_character_models(secret_scan.example_strings(docs)))
    return clean.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences of 4096 tokens, with their token ids."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("redact_secrets", redact_secrets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the result of the last."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
