"""Patterns found in a ledger, against plain-Python versions and reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from sparkbooks.functions.columns import account_matches
from sparkbooks.operators import enrich, holdings, levels
from sparkbooks.plans.reports import load_current_ledger
from sparkbooks.sinks.store import write_and_read
from tests.helpers import data_dir, diff

DAY = dt.date(2010, 1, 1)


def ledger_rows(spark, rows):
    return spark.createDataFrame(rows, "book_id long, txn_id long, leg int, xtn_date date, account string, commodity string, amount decimal(18,2)")


def test_holdings_use_the_latest_earlier_price(spark):
    d = dt.date
    #: A made-up book that buys euros three times, once without a date.
    rows = [
        (1, 1, 0, d(2010, 1, 5), "Assets:Cash", "$", -300), (1, 1, 1, d(2010, 1, 6), "Assets:Euro", "EUR", 200),
        (1, 2, 0, d(2010, 3, 31), "Assets:Cash", "$", -10), (1, 2, 1, d(2010, 3, 31), "Assets:Euro", "EUR", 3),
        (1, 3, 0, d(2010, 3, 31), "Assets:Cash", "$", -12), (1, 3, 1, d(2010, 3, 31), "Assets:Euro", "EUR", 6),
        (1, 4, 0, None, "Assets:Cash", "$", -900), (1, 4, 1, d(2010, 4, 1), "Assets:Euro", "EUR", 1),
        (1, 5, 0, d(2010, 2, 1), "Assets:Pound", "GBP", None), (2, 6, 0, d(2010, 2, 1), "Assets:Euro", "EUR", 7),
    ]
    ledger = ledger_rows(spark, [(*r[:6], None if r[6] is None else Decimal(r[6])) for r in rows])
    prices = holdings.implied_prices(ledger)
    assert {(r.txn_id, r.xtn_date, r.price) for r in prices.collect()} == {
        (1, d(2010, 1, 6), Decimal("1.5")), (2, d(2010, 3, 31), Decimal("3.33333333")), (3, d(2010, 3, 31), Decimal(2)),
    }
    got = holdings.value_holdings(enrich.monthly_totals(enrich.enrich(ledger)), prices, "2010-02-01", "2010-04-01").collect()
    found = {(r.book_id, r.account[7:], r.commodity, r.report_month.month): (r.balance, r.price, r.value) for r in got}
    assert found == {
        **{(1, "Cash", "$", m): (b, 1, b) for m, b in ((2, -300), (3, -322), (4, -322))},
        (1, "Euro", "EUR", 2): (200, Decimal("1.5"), 300), (1, "Euro", "EUR", 3): (209, 2, 418), (1, "Euro", "EUR", 4): (210, 2, 420),
        **{(1, "Pound", "GBP", m): (0, None, None) for m in (2, 3, 4)}, **{(2, "Euro", "EUR", m): (7, None, None) for m in (2, 3, 4)},
    }


def plain_runs(days: dict[dt.date, list], fewest: int) -> set[tuple]:
    """Runs of one series' days, found by walking the calendar."""
    if not days:
        return set()
    first, last, runs = min(days), max(days), []
    for name, value in [("dow", v) for v in range(7)] + [("day", v) for v in range(1, 32)]:
        run = []
        for i in range((last - first).days + 2):
            day = first + dt.timedelta(i)
            if (day.weekday() if name == "dow" else day.day) != value and day <= last:
                continue
            if day in days:
                run.append(day)
            else:
                if len(run) >= fewest:
                    runs.append((name, value, run))
                run = []
        if len(run) >= fewest:
            runs.append((name, value, run))
    weekly = {day for name, _, run in runs if name == "dow" for day in run}
    out = set()
    for name, value, run in runs:
        if name == "dow" or not weekly.issuperset(run):
            amounts = [a for day in run for a in days[day] if a is not None]
            out.add((name, value, run[0], run[-1], len(run), min(amounts, default=None), max(amounts, default=None)))
    return out


def plain_matches(lines: list[tuple], postings: list[tuple], most: int) -> set[tuple]:
    """All possible pairs, best first, each ruling out the others of its ends."""
    pairs = sorted(
        (abs((a[1] - b[1]).days), a[2], b[2])
        for a in lines for b in postings
        if a[0] is not None and a[0] == b[0] and a[1] and b[1] and abs((a[1] - b[1]).days) <= most
    )
    used_lines, used_postings, out = set(), set(), set()
    for apart, line, posting in pairs:
        if line not in used_lines and posting not in used_postings:
            used_lines.add(line)
            used_postings.add(posting)
            out.add((line, posting, apart))
    return out


def plain_split(series: list[float]) -> tuple[float, list[list[int]]]:
    """The least cost of all splits, and the splits that reach it, by trying every one."""
    n = len(series)
    noise = sum((b - a) ** 2 for a, b in zip(series, series[1:], strict=False)) / (n - 1) / 2
    costs = {}
    for cuts in itertools.product([False, True], repeat=n - 1):
        starts = [0] + [i + 1 for i, cut in enumerate(cuts) if cut]
        parts = [series[a:b] for a, b in zip(starts, [*starts[1:], n], strict=True)]
        spread = sum((x - sum(p) / len(p)) ** 2 for p in parts for x in p)
        costs[tuple(starts)] = spread + 2 * math.log(n) * noise * len(parts)
    least = min(costs.values())
    return least, [list(s) for s, c in costs.items() if c <= least + 1e-9]


def test_levels_equal_the_best_of_all_splits():
    pick = random.Random(6)
    series = [[pick.choice([100, 100, 900]) * (i > at) + pick.randrange(60) for i in range(10)] for at in range(-1, 10) for _ in range(3)]
    series += [[5] * 10, [0] * 10, [1, 1, 1, 1, 1, 9, 9, 9, 9, 9]]
    for row, found in zip(series, levels.split_levels(np.array(series, float)), strict=True):
        _, best = plain_split(row)
        assert found in best and len(found) == min(map(len, best)), row
    assert levels.split_levels(np.array([[5.1] * 69])) == [[0]]


def levels_input(spark):
    monthly = enrich.monthly_totals(enrich.enrich(load_current_ledger(spark, data_dir("odd"))))
    flt = levels.SPENDING_FILTER
    return monthly.where(account_matches(monthly.account, monthly.commodity, flt)).collect()
