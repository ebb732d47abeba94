"""Round trips: ledger to journal text and back, and exports against plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from sparkbooks.plans.loads import journal_export, journal_round_trip
from sparkbooks.plans.reports import load_current_ledger
from tests import brute
from tests.helpers import data_dir


def _money(a):
    return "" if a is None else f"${a:.2f}"


def _python_round_trip(ledger_rows):
    txns = defaultdict(list)
    for r in ledger_rows:
        txns[(r.book_id, r.txn_id)].append(r)
    entries, same = {}, {}
    for (book, txn), legs in txns.items():
        legs.sort(key=lambda r: r.leg)
        dates = {r.xtn_date for r in legs}
        if not all(r.commodity == "$" and r.account is not None for r in legs) or len(dates) != 1 or None in dates:
            continue
        note0 = next((r.note for r in legs if r.leg == 0), None) or ""
        date = legs[0].xtn_date
        text = f"{date:%Y/%m/%d} * {note0}" + "".join(f"\n    {r.account}    {_money(r.amount)}" for r in legs)
        entries[txn] = text
        nulls = [r for r in legs if r.amount is None]
        total = sum((r.amount for r in legs if r.amount is not None), Decimal("0.00"))
        if not nulls and total == 0:
            balanced = [(r.account, r.amount) for r in legs]
        elif len(nulls) == 1:
            balanced = [(r.account, -total if r.amount is None else r.amount) for r in legs]
        else:
            balanced = None
        postings, rejects = brute.journal_parse(txn, book, text)
        back = [(p[6], p[8]) for p in postings]
        ok = balanced is not None and not rejects and postings and {p[2] for p in postings} == {1}
        ok = ok and postings[0][4] == date and postings[0][5] == note0 and back == balanced
        same[txn] = bool(ok)
    return entries, same


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_journal_round_trip_matches_python(spark, scale):
    root = data_dir(scale)
    ledger = load_current_ledger(spark, root).collect()
    entries, same = _python_round_trip(ledger)
    got_entries = {r.txn_id: r.entry for r in journal_export(spark, root).collect()}
    assert got_entries == entries
    got_same = {r.txn_id: r.same for r in journal_round_trip(spark, root).collect()}
    assert got_same == same
    assert sum(same.values()) > 0.9 * len(same)


def test_round_trip_law_on_clean_transactions(spark):
    root = data_dir("odd")
    ledger = load_current_ledger(spark, root).collect()
    by_txn = defaultdict(list)
    for r in ledger:
        by_txn[r.txn_id].append(r)

    def fits(text):
        return text == text.strip() and "  " not in text and "\t" not in text and "\n" not in text

    got = {r.txn_id: r.same for r in journal_round_trip(spark, root).collect()}
    for txn, same in got.items():
        legs = by_txn[txn]
        payee = next((r.note for r in legs if r.leg == 0), None) or ""
        nulls = sum(r.amount is None for r in legs)
        total = sum((r.amount for r in legs if r.amount is not None), Decimal(0))
        balances = nulls == 1 or (nulls == 0 and total == 0)
        clean = (payee == "" or fits(payee)) and all(fits(r.account) and not r.account.startswith(";") for r in legs)
        if balances and clean:
            assert same, txn
