"""Render transactions as plain-text journal entries and write them per book."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbooks.functions.columns import money_text


def leg_lines(legs: Column) -> Column:
    """Per leg: newline, four spaces, account, four spaces and the amount, if any."""
    return F.array_join(
        F.transform(
            legs,
            lambda l: F.concat(
                F.lit("\n    "), l["account"], F.lit("    "), F.coalesce(money_text(l["amount"]), F.lit(""))
            ),
        ),
        "",
    )


def entry_text(date: Column, payee: Column, legs: Column) -> Column:
    """'yyyy/MM/dd * payee' followed by one line per leg, no trailing newline."""
    return F.concat(F.date_format(date, "yyyy/MM/dd"), F.lit(" * "), F.coalesce(payee, F.lit("")), leg_lines(legs))


def group_aggregates(leg: Column) -> list[Column]:
    """Per-transaction aggregates an export needs: ordered legs and date checks.

    ``leg`` is a struct with at least leg, account, amount, note and
    commodity; legs are sorted by their position.
    """
    return [
        F.array_sort(F.collect_list(leg)).alias("legs"),
        F.min("xtn_date").alias("xtn_date"),
        F.max("xtn_date").alias("_max_date"),
        F.count("xtn_date").alias("_dated"),
        F.count(F.lit(1)).alias("_n"),
    ]


def exportable() -> Column:
    """Every leg in dollars with an account, all on one non-null date."""
    return (
        F.coalesce(F.forall("legs", lambda l: (l["commodity"] == "$") & l["account"].isNotNull()), F.lit(False))
        & (F.col("_dated") == F.col("_n"))
        & (F.col("xtn_date") == F.col("_max_date"))
    )


def first_payee() -> Column:
    """The note of leg 0, if there is one."""
    return F.try_element_at(F.filter("legs", lambda l: l["leg"] == 0), F.lit(1))["note"]


def journal_entries(ledger: DataFrame) -> DataFrame:
    """One entry per dollar transaction whose legs share one date and name accounts.

    Grouping by transaction runs on the current ledger's ``txn_id``
    partitioning, so it adds no shuffle; each group holds one
    transaction's legs.
    """
    per_txn = ledger.groupBy("book_id", "txn_id").agg(
        *group_aggregates(F.struct("leg", "account", "amount", "note", "commodity"))
    )
    return per_txn.where(exportable()).select(
        "book_id", "txn_id", "xtn_date", entry_text(F.col("xtn_date"), first_payee(), F.col("legs")).alias("entry")
    )


def write_journals(
    entries: DataFrame, out: str, max_file_bytes: int = 64 * 1024 * 1024, order: tuple[str, ...] = ("xtn_date", "txn_id")
) -> None:
    """Write entries as journal text per book, ordered, every file below ``max_file_bytes``.

    Entries are range-partitioned by book and ``order`` into enough tasks
    that each holds about ``max_file_bytes`` of text, so every file is a
    sorted run and a large book spans several files. A cap on entries per
    file, from the longest entry, makes the bound hard: no file can exceed
    it even where the sampled ranges come out uneven.
    """
    sized = entries.withColumn("_bytes", F.octet_length("entry") + 1)
    total, longest = sized.agg(F.sum("_bytes"), F.max("_bytes")).first()
    total, longest = total or 0, longest or 1
    parts = max(1, math.ceil(total / max_file_bytes))
    (
        sized.repartitionByRange(parts, "book_id", *order)
        .sortWithinPartitions("book_id", *order)
        .select("book_id", "entry")
        .write.option("maxRecordsPerFile", max(1, max_file_bytes // longest))
        .partitionBy("book_id")
        .text(out)
    )
