"""Defaults for account classification, pay periods and report filters.

The values below reproduce the classic household report pack. They are
plain data so a team can pass its own rules to every operator.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(18, 2)
MONTHLY_AMOUNT_TYPE = T.DecimalType(28, 2)
REPORT_AMOUNT_TYPE = T.DecimalType(38, 2)


@dataclass(frozen=True)
class AccountRule:
    """Rename an account that contains ``contains`` (and not ``not_contains``)."""

    contains: str
    becomes: str
    not_contains: str | None = None


# Reporting account rules, in order; the first match wins. Tests are
# case-sensitive substring tests on the raw account text.
DEFAULT_ACCOUNT_RULES: tuple[AccountRule, ...] = (
    AccountRule("Expenses:Insurance", "Expenses:Insurance"),
    AccountRule("Expenses:Taxes", "Expenses:Taxes"),
    AccountRule("Expenses:Hous", "Expenses:Housing"),
    AccountRule("Income", "Income:Other", not_contains="Salary"),
    AccountRule("Expenses:Food", "Expenses:Food:Out", not_contains="Groceries"),
)


@dataclass(frozen=True)
class PayCalendar:
    """Two pay periods per month, with a change of payday on ``cutover``.

    From ``cutover`` on, days ``after_first`` are period 1. Before it, days
    in either range of ``before_first`` are period 1. All other days, and a
    missing date, are period 2.
    """

    cutover: dt.date = dt.date(2010, 12, 5)
    after_first: tuple[int, int] = (1, 14)
    before_first: tuple[tuple[int, int], ...] = ((1, 6), (22, 31))


DEFAULT_PAY_CALENDAR = PayCalendar()


@dataclass(frozen=True)
class AccountFilter:
    """Which normalised accounts a report reads.

    An account is kept when it contains any ``include`` text (ignoring case
    when ``ignore_case``), contains no ``exclude`` text (always
    case-sensitive), is not virtual (``[...]``) when ``drop_virtual``, and
    its commodity equals ``commodity`` unless that is None.
    """

    include: tuple[str, ...]
    exclude: tuple[str, ...] = ()
    ignore_case: bool = False
    drop_virtual: bool = True
    commodity: str | None = "$"


# Income statement: income, expense and liability flows in dollars.
INCOME_STATEMENT_FILTER = AccountFilter(
    include=("Income", "Expenses", "Liabilities"),
    exclude=("401K", "Depreciation", "Amex"),
    ignore_case=True,
)
# Balance sheet: asset and liability balances in dollars, without brokerage accounts.
BALANCE_SHEET_FILTER = AccountFilter(
    include=("Assets", "Liabilities"),
    exclude=("401K", "WePay", "Schwab", "Vanguard"),
    ignore_case=True,
)
# Net worth: like the balance sheet, but the include test is case-sensitive.
NET_WORTH_FILTER = AccountFilter(
    include=("Assets", "Liabilities"),
    exclude=("401K", "Schwab", "WePay", "Vanguard"),
    ignore_case=False,
)
# Burn: spending of every commodity, virtual accounts included.
BURN_FILTER = AccountFilter(
    include=("Expenses",),
    exclude=("Depreciation", "Taxes", "Interest", "Travel"),
    ignore_case=False,
    drop_virtual=False,
    commodity=None,
)
# Savings: every commodity, all dates, virtual accounts included.
SAVINGS_FILTER = AccountFilter(
    include=("Assets:Savings",),
    ignore_case=False,
    drop_virtual=False,
    commodity=None,
)


@dataclass(frozen=True)
class Periods:
    """The comparison months of a statement: names and months before M."""

    names: tuple[str, ...] = (
        "three_years_ago",
        "two_years_ago",
        "one_year_ago",
        "one_month_ago",
        "this_month",
    )
    months_back: tuple[int, ...] = (36, 24, 12, 1, 0)


DEFAULT_PERIODS = Periods()


@dataclass(frozen=True)
class BurnSettings:
    """How far back burn looks, and the days counted per fractional month.

    By default months after the report month count too. With
    ``point_in_time`` they don't, so later postings leave past reports as
    they are.
    """

    lookback_months: int = 12
    days_per_month: int = 30
    point_in_time: bool = False
    burn_filter: AccountFilter = field(default=BURN_FILTER)
    savings_filter: AccountFilter = field(default=SAVINGS_FILTER)


DEFAULT_BURN = BurnSettings()
