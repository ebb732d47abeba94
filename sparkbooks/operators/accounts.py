"""Account histories: running balances per posting, and opening balances at a date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbooks.config import REPORT_AMOUNT_TYPE
from sparkbooks.functions.columns import ColumnLike, to_column

OPENING_ACCOUNT = "Equity:Opening Balances"

REGISTER_COLUMNS = ("txn_id", "leg", "xtn_date", "note", "account", "commodity", "amount", "cleared")


def account_register(ledger: DataFrame, keys: Sequence[str] = ("book_id",)) -> DataFrame:
    """Every posting with its account's running balance, by date, transaction and leg.

    Undated postings have no balance and add to none. Each account's quarters are
    summed first, and every quarter starts from the balance of the quarters before it,
    so a busy account is divided by quarter instead of passing through one task.
    ``ledger`` is read three times; pass a stored table.
    """
    account = (*keys, "account", "commodity")
    columns = (*keys, *REGISTER_COLUMNS)
    quarter = F.trunc("xtn_date", "quarter").alias("quarter")
    dated = ledger.where(F.col("xtn_date").isNotNull())
    quarters = dated.groupBy(*account, quarter).agg(F.sum(F.col("amount").cast(REPORT_AMOUNT_TYPE)).alias("total"))
    earlier = Window.partitionBy(*account).orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)
    starts = quarters.select(*account, "quarter", F.sum("total").over(earlier).cast(REPORT_AMOUNT_TYPE).alias("start")).where("start <> 0")
    # A quarter's start has no date, so it sorts before the quarter's postings.
    within = Window.partitionBy(*account, "quarter").orderBy(F.asc_nulls_first("xtn_date"), "txn_id", "leg")
    change = F.coalesce("start", F.col("amount").cast(REPORT_AMOUNT_TYPE))
    so_far = F.sum(change).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    balance = F.coalesce(so_far, F.lit(0)).cast(REPORT_AMOUNT_TYPE)
    listed = dated.select(*columns, quarter).unionByName(starts, allowMissingColumns=True).select(*columns, balance.alias("balance"))
    listed = listed.where(F.col("xtn_date").isNotNull())
    undated = ledger.where(F.col("xtn_date").isNull()).select(*columns, F.lit(None).cast(REPORT_AMOUNT_TYPE).alias("balance"))
    return listed.unionByName(undated)


def opening_balances(ledger: DataFrame, date: ColumnLike, keys: Sequence[str] = ("book_id",)) -> DataFrame:
    """One entry per book that carries its asset and liability balances into ``date``.

    Each account and commodity with a balance other than zero has a leg; per
    commodity a leg on the opening-balances account makes the entry sum to zero.
    """
    day = to_column(date)
    carried = ledger.where(F.col("account").rlike("(?i)assets|liabilities") & (F.col("xtn_date") < day))
    sums = carried.groupingSets(
        [[*keys, "account", "commodity"], [*keys, "commodity"]], *keys, "account", "commodity"
    ).agg(F.sum("amount").cast(REPORT_AMOUNT_TYPE).alias("amount"), F.grouping("account").alias("_rest"))
    rest = F.col("_rest") == 1
    return sums.where(F.col("amount") != 0).select(
        *keys,
        day.alias("xtn_date"),
        F.when(rest, F.lit(OPENING_ACCOUNT)).otherwise(F.col("account")).alias("account"),
        "commodity",
        F.when(rest, -F.col("amount")).otherwise(F.col("amount")).cast(REPORT_AMOUNT_TYPE).alias("amount"),
    )
