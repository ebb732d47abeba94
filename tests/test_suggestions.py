"""Suggested accounts: equal to a plain recount without the posting itself, and right often enough."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

from sparkbooks.operators.suggestions import suggest_accounts

COLUMNS = "book_id long, txn_id long, leg int, account string, note string, amount decimal(18,2)"


def plain(rows, i):
    """Count all postings but row ``i`` anew."""
    alike = lambda r: ((r[4] or "").strip(" ").lower(), r[2], 0 if r[5] is None else (r[5] > 0) - (r[5] < 0))
    me, others = rows[i], [r for j, r in enumerate(rows) if j != i and r[3] is not None]
    own = {r[3] for r in others if r[0] == me[0]}
    for found in (
        [r for r in others if alike(r) == alike(me) and r[3] in own],
        [r for r in others if r[0] == me[0] and alike(r)[1:] == alike(me)[1:]],
        [r for r in others if r[0] == me[0]],
    ):
        if found:
            return min(Counter(r[3] for r in found).items(), key=lambda kv: (-kv[1], kv[0]))[0]
    return None


def test_equals_a_recount_without_the_posting(spark):
    rng = random.Random(5)
    pick = lambda *values: rng.choice(values)
    #: Made-up postings of books of very different sizes, with gaps in every column but the keys.
    rows = [
        (int(rng.random() ** 2 * 12), n // 2, n % 2, pick(None, "Assets:Cash", "Food", "food", "Rent", "Été"), pick(None, "", "Shop", " shop ", "Landlord"),
         pick(None, Decimal(0), Decimal(5), Decimal(-5)))
        for n in range(300)
    ] + [(50, 900, 0, "Only", "Shop", Decimal(5)), (51, 901, 0, None, None, None), (52, 902, 0, "Food", "Shop", Decimal(5)), (52, 902, 1, None, "Shop", Decimal(-5))]
    got = {(r.txn_id, r.leg): r.suggested_account for r in suggest_accounts(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == {(r[1], r[2]): plain(rows, i) for i, r in enumerate(rows)}


def test_a_payee_with_many_accounts(spark):
    """The books that use only rare accounts of a payee known to many are answered too, from few rows."""
    #: Made-up books: each files the same shop under accounts that few others use for it.
    rows = [(n % 40, n, 0, f"Account {(n * n + n % 40) % 90}", "Shop", Decimal(5)) for n in range(400)]
    rows += [(100 + n, 1000 + 2 * n + m, 0, f"Account {88 + m}", "Shop", Decimal(5)) for n in range(5) for m in range(2)]
    kept = {}
    result = suggest_accounts(spark.createDataFrame(rows, COLUMNS), lambda df, name: kept.setdefault(name, df.cache()))
    assert {(r.txn_id, r.leg): r.suggested_account for r in result.collect()} == {(r[1], r[2]): plain(rows, i) for i, r in enumerate(rows)}
    assert kept["found"].where("is_open").count() > 0
    assert kept["found"].count() == len({r[0] for r in rows})


def test_empty_ledger(spark):
    assert suggest_accounts(spark.createDataFrame([], COLUMNS)).count() == 0
