"""Column builders: pure Spark expressions, no Python UDFs.

Every function returns a ``Column`` so Catalyst can fold constants, push
plain substring tests into the Parquet scan and keep the work inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkbooks.config import (
    DEFAULT_ACCOUNT_RULES,
    DEFAULT_PAY_CALENDAR,
    AccountFilter,
    AccountRule,
    PayCalendar,
)

#: Months from any recorded date that surely stay within Spark's dates.
LAST_MONTHS = 70_000_000

ColumnLike = Column | str | dt.date


def to_column(value: ColumnLike) -> Column:
    """A date literal, an ISO date text literal or an existing column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value.date())
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(dt.date.fromisoformat(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` bound once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def month_start(date: Column) -> Column:
    """First day of the date's month, as a date (null stays null)."""
    return F.trunc(date, "month")


def this_month(text: Column | str | None = None) -> Column:
    """Start of the month of a ``yyyy-MM-dd`` text, or of today when None."""
    if text is None:
        return F.trunc(F.current_date(), "month")
    if isinstance(text, str):
        text = F.lit(text)
    return F.trunc(F.to_date(text, "yyyy-MM-dd"), "month")


def pay_period(date: Column, calendar: PayCalendar = DEFAULT_PAY_CALENDAR) -> Column:
    """Pay period 1 or 2 of a date under a calendar with one change of payday."""
    day = F.dayofmonth(date)
    after = date >= F.lit(calendar.cutover)
    first_after = day.between(*calendar.after_first)
    first_before = reduce(lambda a, b: a | b, [day.between(lo, hi) for lo, hi in calendar.before_first])
    return (
        F.when(after & first_after, F.lit(1))
        .when(~after & first_before, F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def normalize_account(
    account: Column, rules: Sequence[AccountRule] = DEFAULT_ACCOUNT_RULES
) -> Column:
    """Apply ordered substring rules; the first match wins, else unchanged."""
    expr = None
    for rule in rules:
        cond = account.contains(rule.contains)
        if rule.not_contains is not None:
            cond = cond & ~account.contains(rule.not_contains)
        expr = F.when(cond, F.lit(rule.becomes)) if expr is None else expr.when(cond, F.lit(rule.becomes))
    return account if expr is None else expr.otherwise(account)


def is_virtual(account: Column) -> Column:
    """True when the account holds a '[' followed later by a ']'."""
    return account.contains("[") & account.rlike(r"(?s)\[.*\]")  # the pattern is slow, and few accounts need it


def account_matches(account: Column, commodity: Column, flt: AccountFilter) -> Column:
    """The predicate of a report filter; null accounts are never kept."""
    probe = F.lower(account) if flt.ignore_case else account
    include = reduce(
        lambda a, b: a | b,
        [probe.contains(t.lower() if flt.ignore_case else t) for t in flt.include],
    )
    cond = account.isNotNull() & include
    for text in flt.exclude:
        cond = cond & ~account.contains(text)
    if flt.drop_virtual:
        cond = cond & ~is_virtual(account)
    if flt.commodity is not None:
        cond = cond & (commodity == F.lit(flt.commodity))
    return cond


def money_text(amount: Column) -> Column:
    """'$' then the signed amount with two decimals: '$-12.50', '$7.50'."""
    return F.concat(F.lit("$"), amount.cast("decimal(38,2)").cast("string"))


def run_out_date(month: Column, months: Column, days_per_month: int = 30) -> Column:
    """The date savings run out: the month after ``month`` plus a runway.

    ``months`` is a signed, one-decimal runway. Whole months go through
    ``add_months``; the fraction counts ``days_per_month`` days per month,
    truncated toward zero. A null runway gives null, and so does one beyond
    the last date that Spark can hold, over five million years away.
    """
    whole = F.when(F.abs(months) < F.lit(LAST_MONTHS), months.cast("int"))
    frac_days = ((months - whole) * F.lit(days_per_month)).cast("int")
    return F.date_add(F.add_months(month, whole + F.lit(1)), frac_days)
