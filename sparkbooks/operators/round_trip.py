"""Check that journal export followed by journal parsing preserves transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbooks.operators.balance import classify_legs
from sparkbooks.sinks.journal import entry_text, exportable, first_payee, group_aggregates
from sparkbooks.sources.journals import parse_text


def round_trip_check(ledger: DataFrame) -> DataFrame:
    """book_id, txn_id and ``same`` for every exported transaction.

    One group per transaction holds both the legs as exported and the legs
    as balanced; the entry text is rendered and parsed back inside that
    row. ``same`` is true when the text yields exactly one accepted
    transaction and no stray line, with the original date, payee (a null
    note reads back as empty) and legs in order, whose accounts match and
    whose amounts equal the balanced amounts. The whole check runs on the
    ledger's ``txn_id`` partitioning: no join and no further shuffle.
    """
    legs = classify_legs(ledger, extra=("note",)).withColumn(
        "raw_amount", F.when(~F.col("filled"), F.col("amount"))
    )
    per_txn = legs.groupBy("book_id", "txn_id").agg(
        *group_aggregates(
            F.struct("leg", "account", F.col("raw_amount").alias("amount"), "note", "commodity")
        ),
        F.array_sort(F.collect_list(F.struct("leg", "account", "amount"))).alias("balanced"),
        F.min(F.col("accepted").cast("int")).alias("accepted"),
    )
    exported = per_txn.where(exportable()).withColumn(
        "entry", entry_text(F.col("xtn_date"), first_payee(), F.col("legs"))
    )
    back = exported.withColumn("back", parse_text(F.col("entry")))
    txn = F.try_element_at(F.col("back.transactions"), F.lit(1))
    as_read = F.transform(txn["legs"], lambda l: F.struct(l["account"].alias("a"), l["amount"].alias("m")))
    as_balanced = F.transform("balanced", lambda l: F.struct(l["account"].alias("a"), l["amount"].alias("m")))
    same = (
        (F.col("accepted") == 1)
        & (F.size("back.strays") == 0)
        & (F.size("back.transactions") == 1)
        & txn["accepted"]
        & (txn["line_no"] == 1)
        & (txn["xtn_date"] == F.col("xtn_date"))
        & (txn["note"] == F.coalesce(first_payee(), F.lit("")))
        & (as_read == as_balanced)
    )
    return back.select("book_id", "txn_id", F.coalesce(same, F.lit(False)).alias("same"))
