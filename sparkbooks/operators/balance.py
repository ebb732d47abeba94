"""Balancing transactions: fill one omitted amount, reject what cannot balance.

All steps are windows or aggregates keyed by ``txn_id``. On the current
ledger, which is already hash-partitioned by ``txn_id``, they add sorts but
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbooks.config import AMOUNT_TYPE, MONTHLY_AMOUNT_TYPE


def _rest(sum_of_others: Column) -> Column:
    """The amount that brings a transaction to zero, null if no posting can hold it."""
    return (-F.coalesce(sum_of_others, F.lit(0))).try_cast(AMOUNT_TYPE)


def classify_legs(ledger: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every leg with its transaction's verdict and, if filled, its amount.

    A transaction is accepted when no amount is null and its amounts sum to
    zero within each commodity (a null commodity is a value of its own), or
    when exactly one amount is null and every leg has the same non-null
    commodity; that leg then gets minus the sum of the others. A sum too large
    for an amount leaves its transaction unbalanced. Adds
    ``accepted``, ``filled``, ``reason``, ``legs`` and ``imbalance``;
    ``extra`` ledger columns are carried along unchanged.
    """
    by_txn = Window.partitionBy("txn_id")
    by_commodity = Window.partitionBy("txn_id", "commodity")
    legs = ledger.select("book_id", "txn_id", "leg", "xtn_date", "account", "commodity", "amount", *extra)
    with_sums = legs.withColumn("_csum", F.sum("amount").over(by_commodity))
    stats = with_sums.select(
        "*",
        F.count(F.lit(1)).over(by_txn).alias("legs"),
        F.sum(F.when(F.col("amount").isNull(), 1).otherwise(0)).over(by_txn).alias("_nulls"),
        F.max(F.when(F.coalesce(F.col("_csum"), F.lit(0)) != 0, 1).otherwise(0)).over(by_txn).alias("_off"),
        F.count("commodity").over(by_txn).alias("_ccount"),
        F.min("commodity").over(by_txn).alias("_cmin"),
        F.max("commodity").over(by_txn).alias("_cmax"),
        F.sum("amount").over(by_txn).cast(MONTHLY_AMOUNT_TYPE).alias("imbalance"),
    )
    one_commodity = (F.col("_ccount") == F.col("legs")) & (F.col("_cmin") == F.col("_cmax"))
    balanced = (F.col("_nulls") == 0) & (F.col("_off") == 0)
    rest = _rest(F.col("imbalance"))
    fillable = (F.col("_nulls") == 1) & one_commodity & rest.isNotNull()
    reason = (
        F.when(balanced | fillable, F.lit(None).cast("string"))
        .when(F.col("_nulls") >= 2, F.lit("ambiguous"))
        .when((F.col("_nulls") == 1) & ~one_commodity, F.lit("mixed_commodity"))
        .otherwise(F.lit("unbalanced"))
    )
    filled = fillable & F.col("amount").isNull()
    return stats.select(
        "book_id",
        "txn_id",
        "leg",
        "xtn_date",
        "account",
        "commodity",
        F.when(filled, rest).otherwise(F.col("amount")).alias("amount"),
        filled.alias("filled"),
        (balanced | fillable).alias("accepted"),
        reason.alias("reason"),
        F.col("legs").cast("int").alias("legs"),
        "imbalance",
        *extra,
    )


def balance_transactions(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted legs (with omitted amounts filled) and rejected legs."""
    legs = classify_legs(ledger)
    accepted = legs.where("accepted").select(
        "book_id", "txn_id", "leg", "xtn_date", "account", "commodity", "amount", "filled"
    )
    rejected = legs.where(~F.col("accepted")).select(
        "book_id", "txn_id", "leg", "xtn_date", "account", "commodity", "amount", "reason"
    )
    return accepted, rejected


def balance_audit(ledger: DataFrame) -> DataFrame:
    """One row per rejected transaction: reason, leg count and imbalance."""
    per_commodity = ledger.groupBy("book_id", "txn_id", "commodity").agg(
        F.sum("amount").alias("csum"),
        F.count(F.lit(1)).alias("n"),
        F.count("amount").alias("n_amounts"),
    )
    per_txn = per_commodity.groupBy("book_id", "txn_id").agg(
        F.sum("n").alias("legs"),
        F.sum(F.col("n") - F.col("n_amounts")).alias("nulls"),
        F.max(F.when(F.coalesce(F.col("csum"), F.lit(0)) != 0, 1).otherwise(0)).alias("off"),
        F.count(F.lit(1)).alias("groups"),
        F.count("commodity").alias("named_groups"),
        F.sum("csum").cast(MONTHLY_AMOUNT_TYPE).alias("imbalance"),
    )
    one_commodity = (F.col("groups") == 1) & (F.col("named_groups") == 1)
    accepted = ((F.col("nulls") == 0) & (F.col("off") == 0)) | ((F.col("nulls") == 1) & one_commodity & _rest(F.col("imbalance")).isNotNull())
    reason = (
        F.when(F.col("nulls") >= 2, F.lit("ambiguous"))
        .when((F.col("nulls") == 1) & ~one_commodity, F.lit("mixed_commodity"))
        .otherwise(F.lit("unbalanced"))
    )
    return per_txn.where(~accepted).select(
        "book_id", "txn_id", reason.alias("reason"), F.col("legs").cast("int").alias("legs"), "imbalance"
    )
