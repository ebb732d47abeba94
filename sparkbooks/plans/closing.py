"""Year-end closing: archive old postings and carry balances into a new ledger."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbooks.functions.columns import ColumnLike, to_column
from sparkbooks.operators.accounts import opening_balances
from sparkbooks.operators.ledger import current_ledger
from sparkbooks.schemas import POSTING_COLUMNS, POSTINGS
from sparkbooks.session import job_dir
from sparkbooks.sinks import commits
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sources.tables import read_table

CLOSING_DATE = "2010-01-01"


def carry_forward(spark: SparkSession, postings: DataFrame, store: str, date: ColumnLike = CLOSING_DATE) -> DataFrame:
    """Close all books before ``date`` into ``store``; return the legs of the opening entries.

    The current ledger is written once, postings before ``date`` apart from
    the others. Opening entries are summed from the stored archive. The new
    ledger replaces the one before it when the commit is made, after
    everything is written; a stopped run leaves the old ledger in force.
    """
    version = f"{store}/versions/{uuid.uuid4().hex}"
    old = F.coalesce(F.col("xtn_date") < to_column(date), F.lit(False))
    current_ledger(postings).withColumn("archived", old).write.partitionBy("archived").parquet(f"{version}/postings")
    openings = write_and_read(spark, opening_balances(_part(spark, version, True), date), f"{version}/openings")
    last = commits.latest(spark, f"{store}/_commits")
    if not commits.commit(spark, f"{store}/_commits", (last["sequence"] + 1) if last else 0, {"version": version}):
        raise RuntimeError(f"another closing under {store} was committed first")
    return openings


def _part(spark: SparkSession, version: str, archived: bool) -> DataFrame:
    """The stored postings before the closing date, or the others."""
    schema = T.StructType([*POSTINGS.fields, T.StructField("archived", T.BooleanType())])
    stored = spark.read.schema(schema).parquet(f"{version}/postings")
    return stored.where(F.col("archived") == archived).select(*POSTING_COLUMNS)


def _committed(spark: SparkSession, store: str) -> str:
    last = commits.latest(spark, f"{store}/_commits")
    if last is None:
        raise FileNotFoundError(f"no closing was committed under {store}")
    return last["version"]


def archived_postings(spark: SparkSession, store: str) -> DataFrame:
    """The postings that the last closing put into the archive."""
    return _part(spark, _committed(spark, store), True)


def new_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The ledger after the last closing: opening entries and the postings kept.

    A book's opening entry is one transaction, numbered below zero by its book.
    """
    version = _committed(spark, store)
    by_book = Window.partitionBy("book_id").orderBy("account", "commodity")
    number = -1 - F.col("book_id")
    entries = spark.read.parquet(f"{version}/openings").select(
        "*",
        number.alias("batch_id"),
        number.alias("txn_id"),
        (F.row_number().over(by_book) - 1).alias("leg"),
        F.lit("Opening balances").alias("note"),
        F.lit("*").alias("cleared"),
        F.col("xtn_date").cast("timestamp").alias("loaded_at"),
    )
    both = entries.unionByName(_part(spark, version, False), allowMissingColumns=True)
    return both.select(*(F.col(field.name).cast(field.dataType) for field in POSTINGS.fields))


def carry_forward_ledger(spark: SparkSession, root: str, date: str = CLOSING_DATE) -> DataFrame:
    """Close every book of the posting table at ``date``; return the opening entries."""
    return carry_forward(spark, read_table(spark, root, "postings"), job_dir(spark, "carry_forward_ledger"), date)
