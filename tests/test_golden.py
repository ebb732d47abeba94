"""The four reports of the golden book, written out in full."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sparkbooks.operators import enrich as E
from sparkbooks.operators import ledger as L
from sparkbooks.operators import reports as R
from tests import golden


def _monthly(spark):
    return E.monthly_totals(E.enrich(L.current_ledger(golden.postings(spark))))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


PERIODS = ["account", "three_years_ago", "two_years_ago", "one_year_ago", "one_month_ago", "this_month"]


def _expect(rows):
    return sorted((r[0], *[Decimal(x) for x in r[1:]]) for r in rows)


def test_income_statement(spark):
    got = _rows(R.income_statement(_monthly(spark), golden.MONTH), PERIODS)
    assert got == _expect(golden.INCOME_STATEMENT)


def test_balance_sheet(spark):
    got = _rows(R.balance_sheet(_monthly(spark), golden.MONTH), PERIODS)
    assert got == _expect(golden.BALANCE_SHEET)


def test_statement_order_is_binary(spark):
    got = [r.account for r in R.balance_sheet(_monthly(spark), golden.MONTH).orderBy("account").collect()]
    assert got[-1] == "assets:cash" and got[-2] == "Total"


def test_net_worth(spark):
    got = _rows(R.net_worth(_monthly(spark), golden.MONTH), ["xtn_month", "total"])
    assert got == [(dt.date.fromisoformat(m), Decimal(t)) for m, t in golden.NET_WORTH]


def test_burn_report(spark):
    (row,) = R.burn_report(_monthly(spark), golden.MONTH).collect()
    burn, months, drop_dead = golden.BURN_REPORT
    assert (row.burn, row.months, row.drop_dead) == (Decimal(burn), Decimal(months), dt.date.fromisoformat(drop_dead))


def test_current_burn_and_savings(spark):
    monthly = _monthly(spark)
    (burn,) = R.current_burn(monthly, golden.MONTH).collect()
    (savings,) = R.savings_balance(monthly).collect()
    assert burn.burn == Decimal("440.000000")
    assert savings.savings == Decimal("1100.00")


def test_net_worth_misses_lower_case_asset(spark):
    monthly = _monthly(spark)
    bs_total = [r for r in R.balance_sheet(monthly, golden.MONTH).collect() if r.account == "Total"][0].this_month
    nw_last = max(R.net_worth(monthly, golden.MONTH).collect(), key=lambda r: r.xtn_month).total
    assert bs_total - nw_last == Decimal("60.00")
