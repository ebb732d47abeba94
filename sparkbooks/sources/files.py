"""Readers for files on storage: CSV ledger exports, journal folders, rule folders.

The table readers in this package take DataFrames of lines or file
bodies; these functions build those DataFrames from paths with Spark's
own text reader, so a folder of any size is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.schemas import CSV_FIELDS
from sparkbooks.sources import csv_lines, journals, rules

# Default way to find a book id in a path such as books/<book>/2011.journal.
BOOK_IN_PATH = r"books/([0-9]+)/"


class BadExport(ValueError):
    """A CSV export holds lines that break the dialect or the posting types."""


def _book_from_path(path: str = "path", pattern: str = BOOK_IN_PATH):
    return F.regexp_extract(F.col(path), pattern, 1).try_cast("bigint")


def read_postings_csv(spark: SparkSession, path: str, fail_on_bad: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed postings from headerless CSV exports under ``path``, and bad lines.

    Lines are read with the splittable text reader, so one large export
    is spread over many tasks. With ``fail_on_bad`` any bad line stops
    the load before anything is returned, as a failed import should.
    Returns (postings with their file path, bad lines with their file path).
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    lines = reader.text(path).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    parsed = csv_lines.parse_lines(lines)
    bad = parsed.where(~F.col("good")).select("path", "line")
    if fail_on_bad and bad.limit(1).count():
        raise BadExport(f"bad lines in {path}")
    return parsed.where("good").select("path", *CSV_FIELDS), bad


def read_journal_files(spark: SparkSession, path: str, book_pattern: str = BOOK_IN_PATH) -> DataFrame:
    """One row per journal file under ``path``: file_id, book_id, path and body."""
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )
    return files.select(
        F.xxhash64("path").alias("file_id"), _book_from_path("path", book_pattern).alias("book_id"), "path", "body"
    )


def read_journals(spark: SparkSession, path: str, book_pattern: str = BOOK_IN_PATH) -> tuple[DataFrame, DataFrame]:
    """(postings, rejects) of every journal file under ``path``."""
    return journals.parse_journals(read_journal_files(spark, path, book_pattern))


def read_rules(spark: SparkSession, path: str, book_pattern: str = r"rules/([0-9]+)/") -> tuple[DataFrame, DataFrame]:
    """(valid typed rules, rejects) of every JSON rule file under ``path``."""
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )
    keyed = files.select(
        F.xxhash64("path").alias("file_id"), _book_from_path("path", book_pattern).alias("book_id"), "path", "body"
    )
    parsed = rules.parse_rule_files(keyed)
    return rules.valid_rules(parsed), rules.rule_rejects(parsed)
