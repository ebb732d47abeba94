"""Holdings valued in one currency, at prices that the ledger's own exchanges imply."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbooks.config import BALANCE_SHEET_FILTER, REPORT_AMOUNT_TYPE, AccountFilter
from sparkbooks.functions.columns import ColumnLike, account_matches, month_start, to_column

#: The balance sheet's accounts, in every commodity.
HOLDINGS_FILTER = replace(BALANCE_SHEET_FILTER, commodity=None)

PRICE_TYPE = "decimal(38,8)"

# An amount and a price of these types have an exact product.
EXACT_AMOUNT, EXACT_PRICE = "decimal(20,2)", "decimal(17,8)"


def implied_prices(ledger: DataFrame, currency: str = "$", keys: Sequence[str] = ("book_id",)) -> DataFrame:
    """The price of a commodity in each transaction that exchanges it for ``currency``.

    Such a transaction has complete legs in exactly these two, with sums of
    opposite signs. One row each: keys, txn_id, commodity, xtn_date (of its
    latest leg) and price, rounded half up to 8 decimals. Transactions are one
    group each, so a busy book is spread over all tasks.
    """
    paid = F.col("commodity") == F.lit(currency)
    complete = F.col("xtn_date").isNotNull() & F.col("commodity").isNotNull() & F.col("amount").isNotNull()
    sums = ledger.groupBy(*keys, "txn_id").agg(
        F.min(complete).alias("complete"),
        F.max("xtn_date").alias("xtn_date"),
        F.min(F.when(~paid, F.col("commodity"))).alias("commodity"),
        F.max(F.when(~paid, F.col("commodity"))).alias("other"),
        F.sum(F.when(paid, F.col("amount"))).alias("money"),
        F.sum(F.when(~paid, F.col("amount"))).alias("units"),
    )
    exchanges = sums.where(
        "complete and commodity = other and ((money < 0 and units > 0) or (money > 0 and units < 0))"
    )
    ratio = -F.col("money").try_cast(EXACT_AMOUNT) / F.col("units").try_cast(EXACT_AMOUNT)
    return exchanges.select(*keys, "txn_id", "commodity", "xtn_date", F.round(ratio, 8).cast(PRICE_TYPE).alias("price"))


def carry_to_months(rows: DataFrame, keys: Sequence[str], first: ColumnLike, last: ColumnLike, month: str = "xtn_month") -> DataFrame:
    """Repeat each row for every month of ``first`` to ``last`` until its key's next row; adds ``report_month``.

    ``rows`` has one row per key and month. A join on the month then finds
    the latest row up to it, without comparing rows with one another.
    """
    following = F.lead(month).over(Window.partitionBy(*keys).orderBy(month))
    start = F.greatest(F.col(month), to_column(first))
    end = F.least(F.coalesce(F.add_months(F.col("_next"), -1), to_column(last)), to_column(last))
    months = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))
    return rows.withColumn("_next", following).select(*rows.columns, F.explode(months).alias("report_month"))


def value_holdings(
    monthly: DataFrame,
    prices: DataFrame,
    first: ColumnLike,
    last: ColumnLike,
    currency: str = "$",
    keys: Sequence[str] = ("book_id",),
    flt: AccountFilter = HOLDINGS_FILTER,
) -> DataFrame:
    """Each account's balance per commodity and month, and its value at the latest price up to the month's end.

    ``currency`` is worth 1; a commodity without an earlier price has no price
    and no value. Of prices on one day that of the greatest transaction counts.
    Amounts of a million thousand millions and more have no value either.
    """
    account = (*keys, "account", "commodity")
    kept = monthly.where(account_matches(F.col("account"), F.col("commodity"), flt) & F.col("xtn_month").isNotNull())
    so_far = Window.partitionBy(*account).orderBy("xtn_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast(REPORT_AMOUNT_TYPE)
    balances = carry_to_months(kept.select(*account, "xtn_month", balance.alias("balance")), account, first, last)

    latest = F.max_by("price", F.struct("xtn_date", "txn_id")).alias("price")
    in_month = prices.groupBy(*keys, "commodity", month_start(F.col("xtn_date")).alias("xtn_month")).agg(latest)
    quotes = carry_to_months(in_month, (*keys, "commodity"), first, last).drop("xtn_month")

    priced = balances.join(quotes, [*keys, "commodity", "report_month"], "left")
    price = F.when(F.col("commodity") == F.lit(currency), F.lit(1)).otherwise(F.col("price")).cast(PRICE_TYPE)
    value = F.round(F.col("balance").try_cast(EXACT_AMOUNT) * price.try_cast(EXACT_PRICE), 2)
    return priced.select(*account, "report_month", "balance", price.alias("price"), value.cast(REPORT_AMOUNT_TYPE).alias("value"))
