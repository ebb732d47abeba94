"""The current ledger: restated deliveries merged, repeated deliveries once.

Postings arrive in load batches. A later delivery of a transaction restates
all of its legs, and some rows are delivered twice. Every report reads the
current ledger built here.

Plan: one shuffle on ``txn_id`` and one sort. A single window finds each
transaction's latest delivery and the copies in it, and later
per-transaction steps reuse its partitioning. A hot book is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbooks.config import DEFAULT_ACCOUNT_RULES, MONTHLY_AMOUNT_TYPE, REPORT_AMOUNT_TYPE, AccountRule
from sparkbooks.functions.columns import month_start, normalize_account
from sparkbooks.schemas import POSTING_COLUMNS


def _version() -> Column:
    return F.struct(F.col("loaded_at"), F.col("batch_id"))


def _as_timestamp(value: Column | str | dt.datetime) -> Column:
    """An instant; texts and naive datetimes are read as UTC, whatever the session zone."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def mark_latest_delivery(postings: DataFrame, name: str = "is_latest") -> DataFrame:
    """Flag rows that belong to their transaction's latest delivery.

    The latest delivery has the greatest ``loaded_at``, ties going to the
    greatest ``batch_id``.
    """
    w = Window.partitionBy("txn_id")
    return postings.withColumn(name, _version() == F.max(_version()).over(w))


def current_ledger(postings: DataFrame, as_of: Column | str | dt.datetime | None = None) -> DataFrame:
    """Merge restated deliveries: each transaction's latest delivery wins.

    Rows equal in batch, transaction and leg are copies and count once. With ``as_of``, only rows
    loaded at or before that instant are considered, which rebuilds the
    ledger as it was known then. Columns are returned unchanged.
    """
    rows = postings.select(*POSTING_COLUMNS)
    if as_of is not None:
        rows = rows.where(F.col("loaded_at") <= _as_timestamp(as_of))
    return latest_deliveries(rows)


def latest_deliveries(rows: DataFrame, transaction: tuple[str, ...] = ("txn_id",)) -> DataFrame:
    """The rows of each transaction's latest delivery, copies once; ``transaction`` tells transactions apart."""
    latest_first = Window.partitionBy(*transaction).orderBy(F.desc("loaded_at"), F.desc("batch_id"), "leg")
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    # Plain columns only: a struct made for the window would be shuffled with every row.
    loaded_at, batch_id = (F.first(c).over(so_far).eqNullSafe(F.col(c)) for c in ("loaded_at", "batch_id"))
    latest = loaded_at & batch_id
    copy = (F.row_number().over(latest_first) > 1) & F.lag("leg").over(latest_first).eqNullSafe(F.col("leg"))
    marked = rows.select("*", latest.alias("_latest"), copy.alias("_copy"))
    return marked.where("_latest and not _copy").select(*rows.columns)


def in_several_books(rows: DataFrame) -> DataFrame:
    """The transactions whose rows name more than one book, a missing book being one of its own."""
    missing = F.col("book_id").isNull()
    ids = rows.groupBy("txn_id").agg(
        F.min("book_id").alias("least"), F.max("book_id").alias("most"), F.min(missing).alias("all"), F.max(missing).alias("any")
    )
    return ids.where("least <> most or all <> any").select("txn_id")


def latest_by_book(rows: DataFrame, moved: DataFrame) -> DataFrame:
    """``latest_deliveries``, in ranges of book and transaction.

    The rows are exchanged once: a transaction is merged where its book's rows
    lie. ``moved`` holds the transactions ``in_several_books``, which are merged
    before.
    """
    if not moved.isEmpty():
        moved = moved.select(F.col("txn_id").alias("_moved"))
        is_moved = F.col("txn_id").eqNullSafe(F.col("_moved"))
        merged = latest_deliveries(rows.join(moved, is_moved, "left_semi"))
        rows = rows.join(moved, is_moved, "left_anti").unionByName(merged)
    return latest_deliveries(rows.repartitionByRange("book_id", "txn_id"), ("book_id", "txn_id"))


def books(ledger: DataFrame, keys: tuple[str, ...] = ("book_id",)) -> DataFrame:
    """The distinct books of a ledger."""
    return ledger.select(*keys).distinct()


def duplicate_deliveries(postings: DataFrame) -> DataFrame:
    """Per book, all rows and the copies beyond the first of identical rows.

    Only books with at least one extra copy are returned. Rows equal in batch,
    transaction and leg are copies. Grouping by them spreads a hot book over all tasks; the per-book sum is combined
    map-side.
    """
    copies = postings.groupBy("book_id", "batch_id", "txn_id", "leg").agg(F.count(F.lit(1)).alias("n"))
    return (
        copies.groupBy("book_id")
        .agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.sum(F.col("n") - 1).cast("bigint").alias("repeated_rows"),
        )
        .where(F.col("repeated_rows") > 0)
    )


def ledger_quality(postings: DataFrame) -> DataFrame:
    """Per book: repeated, superseded and incomplete posting rows.

    One shuffle on ``txn_id`` marks each row's delivery as latest or not,
    the copies are counted on that partitioning, and per-book counters are
    combined map-side before the final small shuffle.
    """
    marked = mark_latest_delivery(postings.select(*POSTING_COLUMNS), "is_latest")
    told = ("book_id", "batch_id", "txn_id", "leg", "xtn_date", "account", "commodity", "amount", "is_latest")
    distinct_rows = marked.groupBy(*told).agg(F.count(F.lit(1)).alias("n"))
    per_txn = distinct_rows.groupBy("book_id", "txn_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("repeated"),
        F.sum(F.when(~F.col("is_latest"), 1).otherwise(0)).alias("superseded"),
        (F.min("batch_id") != F.max("batch_id")).alias("restated"),
        F.sum(F.when(F.col("is_latest") & F.col("xtn_date").isNull(), 1).otherwise(0)).alias("null_date"),
        F.sum(F.when(F.col("is_latest") & F.col("account").isNull(), 1).otherwise(0)).alias("null_account"),
        F.sum(F.when(F.col("is_latest") & F.col("commodity").isNull(), 1).otherwise(0)).alias("null_commodity"),
        F.sum(F.when(F.col("is_latest") & F.col("amount").isNull(), 1).otherwise(0)).alias("null_amount"),
    )
    return per_txn.groupBy("book_id").agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.sum("repeated").cast("bigint").alias("repeated_rows"),
        F.sum("superseded").cast("bigint").alias("superseded_rows"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum(F.when(F.col("restated"), 1).otherwise(0)).cast("bigint").alias("restated_transactions"),
        F.sum("null_date").cast("bigint").alias("null_date_rows"),
        F.sum("null_account").cast("bigint").alias("null_account_rows"),
        F.sum("null_commodity").cast("bigint").alias("null_commodity_rows"),
        F.sum("null_amount").cast("bigint").alias("null_amount_rows"),
    )


def restatement_changes(
    postings: DataFrame,
    as_of: Column | str | dt.datetime,
    rules: tuple[AccountRule, ...] = DEFAULT_ACCOUNT_RULES,
) -> DataFrame:
    """Monthly totals that changed after ``as_of`` through late rows and restatements.

    Both ledgers come from one window over ``txn_id``: each row is marked
    as current now and/or current at ``as_of``. One aggregate then yields
    both sides of every group, so no join of the two totals is needed.
    """
    t = _as_timestamp(as_of)
    rows = postings.select("batch_id", "book_id", "txn_id", "leg", "xtn_date", "account", "commodity", "amount", "loaded_at")
    w = Window.partitionBy("txn_id")
    before = F.col("loaded_at") <= t
    marked = rows.select(
        "*",
        (_version() == F.max(_version()).over(w)).alias("_now"),
        (before & (_version() == F.max(F.when(before, _version())).over(w))).alias("_then"),
    ).where(F.col("_now") | F.col("_then"))
    distinct_rows = marked.dropDuplicates(["txn_id", "leg", "batch_id"])
    keyed = distinct_rows.select(
        "book_id",
        month_start(F.col("xtn_date")).alias("xtn_month"),
        normalize_account(F.col("account"), rules).alias("account"),
        "commodity",
        "amount",
        "_now",
        "_then",
    )
    sums = keyed.groupBy("book_id", "xtn_month", "account", "commodity").agg(
        F.sum(F.when(F.col("_then"), F.col("amount"))).cast(MONTHLY_AMOUNT_TYPE).alias("amount_as_of"),
        F.sum(F.when(F.col("_now"), F.col("amount"))).cast(MONTHLY_AMOUNT_TYPE).alias("amount_now"),
    )
    zero = F.lit(0).cast(MONTHLY_AMOUNT_TYPE)
    return sums.where(~F.col("amount_as_of").eqNullSafe(F.col("amount_now"))).select(
        "book_id",
        "xtn_month",
        "account",
        "commodity",
        "amount_as_of",
        "amount_now",
        (F.coalesce("amount_now", zero) - F.coalesce("amount_as_of", zero)).cast(REPORT_AMOUNT_TYPE).alias("change"),
    )
