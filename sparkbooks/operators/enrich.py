"""Enriched postings and monthly totals.

Enrichment is a narrow projection; the monthly totals are one hash
aggregate whose partial sums are combined map-side, so a hot book costs a
few rows per task in the shuffle, not its posting count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbooks.config import (
    DEFAULT_ACCOUNT_RULES,
    DEFAULT_PAY_CALENDAR,
    MONTHLY_AMOUNT_TYPE,
    AccountFilter,
    AccountRule,
    PayCalendar,
)
from sparkbooks.functions.columns import account_matches, month_start, normalize_account, pay_period

ENRICHED_COLUMNS = (
    "book_id",
    "txn_id",
    "leg",
    "xtn_date",
    "xtn_month",
    "pay_period",
    "account",
    "amount",
    "commodity",
)


def enrich(
    ledger: DataFrame,
    rules: Sequence[AccountRule] = DEFAULT_ACCOUNT_RULES,
    calendar: PayCalendar = DEFAULT_PAY_CALENDAR,
) -> DataFrame:
    """Add month, pay period and normalised account; drop the text columns."""
    return ledger.select(
        "book_id",
        "txn_id",
        "leg",
        "xtn_date",
        month_start(F.col("xtn_date")).alias("xtn_month"),
        pay_period(F.col("xtn_date"), calendar).alias("pay_period"),
        normalize_account(F.col("account"), rules).alias("account"),
        "amount",
        "commodity",
    )


def account_map(ledger: DataFrame, rules: Sequence[AccountRule] = DEFAULT_ACCOUNT_RULES) -> DataFrame:
    """Each distinct non-null account text and its reporting account."""
    accounts = ledger.select("account").where(F.col("account").isNotNull()).distinct()
    return accounts.select("account", normalize_account(F.col("account"), rules).alias("normalized"))


def monthly_totals(enriched: DataFrame, keys: Sequence[str] = ("book_id",)) -> DataFrame:
    """Sum by keys, month, account and commodity; null groups stay apart."""
    return enriched.groupBy(*keys, "xtn_month", "account", "commodity").agg(
        F.sum("amount").cast(MONTHLY_AMOUNT_TYPE).alias("amount")
    )


def pay_period_totals(enriched: DataFrame, keys: Sequence[str] = ("book_id",)) -> DataFrame:
    """Sum by keys, month, pay period, account and commodity."""
    return enriched.groupBy(*keys, "xtn_month", "pay_period", "account", "commodity").agg(
        F.sum("amount").cast(MONTHLY_AMOUNT_TYPE).alias("amount")
    )


def select_accounts(enriched: DataFrame, flt: AccountFilter) -> DataFrame:
    """Keep rows whose normalised account and commodity pass a report filter."""
    return enriched.where(account_matches(F.col("account"), F.col("commodity"), flt))
