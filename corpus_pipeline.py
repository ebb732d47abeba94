"""Turn a documents table into clean, tokenised training data.

Each stage takes every document that the one before it kept; its result is
stored as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.llm import byte_bpe, decontaminate, quality_rules, simhash, surrogates
from sparkbooks.session import job_dir
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or meet a rule learned from the labels."""
    return quality_rules.keep_good(docs, quality_rules.fit_rules(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.keep_one(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a good part of benchmark text."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets, and count the characters anew."""
    return surrogates.replace_entities(docs, surrogates.surrogate_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text, and whether they decode to the same text."""
    both = byte_bpe.encode_and_decode(docs, byte_bpe.load(), name="_tokens")
    same = F.col("_tokens.decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return both.withColumns({"token_ids": F.col("_tokens.ids"), "round_trip": same}).drop("_tokens")


STAGES = [
    ("quality rules", drop_poor),
    ("near-copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("token ids", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    folder, docs = job_dir(spark, "pipeline"), read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_and_read(spark, stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
