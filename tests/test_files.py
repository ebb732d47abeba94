"""Readers and writers on files: CSV exports, journal and rule folders, published reports."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest
from sparkbooks.plans.reports import load_monthly
from sparkbooks.sources import files
from sparkbooks.sql import register_report_functions
from tests.helpers import data_dir, diff


def _write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_read_postings_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "a.csv", '"2011/07/02","","Corner Cafe","Expenses:Food:Lunch","$","12.50","*",""\n'
           '"2011/07/02",,"Corner Cafe","Assets:Checking","$","-12.50","*",\n')
    postings, bad = files.read_postings_csv(spark, folder)
    rows = sorted(postings.collect(), key=lambda r: r.amount)
    assert [r.amount for r in rows] == [Decimal("-12.50"), Decimal("12.50")]
    assert rows[0].xtn_date == dt.date(2011, 7, 2) and rows[0].checknum is None and bad.count() == 0
    # A made-up damaged line: three decimals.
    _write(folder, "b.csv", '"2011/07/03",,"x","A","$","1.005","*",\n')
    with pytest.raises(files.BadExport):
        files.read_postings_csv(spark, folder)
    _, bad = files.read_postings_csv(spark, folder, fail_on_bad=False)
    assert bad.count() == 1


def test_read_journals_and_rules(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    _write(folder, "books/7/2011.journal", "; preamble\n2011/01/02 * Cafe\n    Expenses:Food    $3.00\n    Assets:Cash\n")
    postings, rejects = files.read_journals(spark, folder)
    got = sorted((r.book_id, r.account, r.amount, r.filled) for r in postings.collect())
    assert got == [(7, "Assets:Cash", Decimal("-3.00"), True), (7, "Expenses:Food", Decimal("3.00"), False)]
    assert [r.line for r in rejects.collect()] == ["; preamble"]
    rules_dir = tempfile.mkdtemp(prefix="rules-")
    _write(rules_dir, "rules/9/budget.json", json.dumps([{"payee": "Kiln Club", "day": 1, "postings": [["Expenses:Pottery", 37], ["Assets:Purse"]]}, {"payee": 3}]))
    valid, bad = files.read_rules(spark, rules_dir)
    assert [(r.book_id, r.payees) for r in valid.collect()] == [(9, ["Kiln Club"])]
    assert [r.rule_pos for r in bad.collect()] == [1]


def test_this_month_defaults_to_today(spark):
    register_report_functions(spark, load_monthly(spark, data_dir("sf0.001")))
    row = spark.sql("SELECT this_month() AS a, this_month('2011-07-15') AS b").first()
    assert row.a == dt.date.today().replace(day=1) and row.b == dt.date(2011, 7, 1)


def test_written_csv_exports_read_back(spark):
    from sparkbooks.plans.loads import ledger_csv_export
    from sparkbooks.plans.reports import load_current_ledger

    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="exports-")
    ledger_csv_export(spark, root, out=out)
    postings, bad = files.read_postings_csv(spark, os.path.join(out, "exports"))
    assert bad.count() == 0
    fields = ["xtn_date", "checknum", "note", "account", "commodity", "amount", "cleared", "tags"]
    got = [tuple(r[f] for f in fields) for r in postings.collect()]
    want = [tuple(None if r[f] == "" else r[f] for f in fields) for r in load_current_ledger(spark, root).collect()]
    assert not diff(got, want)
    books = {d for d in os.listdir(os.path.join(out, "exports")) if d.startswith("book_id=")}
    assert len(books) == load_current_ledger(spark, root).select("book_id").distinct().count()


def test_written_journals_read_back(spark):
    from sparkbooks.plans.loads import journal_export

    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="journals-")
    entries = journal_export(spark, root, out=out)
    postings, rejects = files.read_journals(spark, os.path.join(out, "journals"), book_pattern=r"book_id=([0-9]+)/")
    back = {(r.book_id, r.xtn_date, r.note) for r in postings.collect()} | {(r.book_id, None, r.line) for r in rejects.collect()}
    assert len(postings.select("file_id", "line_no").distinct().collect()) + rejects.count() == entries.count()
    assert back


def test_journal_files_respect_size_bound(spark):
    from sparkbooks.plans.loads import journal_export
    from sparkbooks.sinks.journal import write_journals

    entries = journal_export(spark, data_dir("sf0.001"))
    out = os.path.join(tempfile.mkdtemp(prefix="bounded-"), "journals")
    write_journals(entries, out, max_file_bytes=4096)
    sizes = []
    for folder, _, names in os.walk(out):
        sizes += [os.path.getsize(os.path.join(folder, n)) for n in names if n.startswith("part-")]
    assert len(sizes) > 1 and max(sizes) <= 4096
    back = spark.read.option("recursiveFileLookup", "true").text(out, wholetext=True).count()
    assert back == len(sizes)
