"""Spark loaders against plain-Python implementations of the same rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from sparkbooks.sources import csv_lines, journals
from tests import brute
from tests.helpers import data_dir

# Made-up export lines covering the dialect's corner cases.
ODD_CSV_LINES = [
    '"2011/07/02","","Corner Cafe","Expenses:Food:Lunch","$","12.50","*",""',
    '"2011/07/02",,"Fox, Hare & ""Sons""","Assets:Checking","$","-12.50",,',
    '2011/07/02,,Corner Cafe,Expenses:Food:Lunch,$,12.5,*,',
    '"2011/02/30",,"x","A","$","1.00","*",',
    '"2011-07-02",,"x","A","$","1.00","*",',
    '"2011/07/02",,"x","A","$","1.005","*",',
    '"2011/07/02",,"x","A","$","1,000.00","*",',
    '"2011/07/02",,"x","A","$"," 1.00","*",',
    '"2011/07/02",,"x","A","$","1.00","**",',
    '"2011/07/02",,"x","A","$","1.00","*"',
    '"2011/07/02",,"x","A","$","1.00","*",,',
    '"2011/07/02",,"x"y,"A","$","1.00","*",',
    '"2011/07/02",,x"y,"A","$","1.00","*",',
    '"2011/07/02",,"unterminated,"A","$","1.00","*",',
    "",
    "date,checknum,payee,account,commodity,amount,cleared,tags",
    '"2011/07/02",,"x","A","$","12345678901234567.00","*",',
    '"2011/07/02",,"x","A","$","1234567890123456.00","*",',
    '"2011/07/02",,"x","  Ünïcödé  ","€","-0","",""',
    ',,,,,,,',
]


def _csv_rows(spark, lines):
    df = spark.createDataFrame([(i, 1, n + 1, l) for n, (i, l) in enumerate(lines)], "export_id long, book_id long, line_no int, line string")
    return {r.line_no: r for r in csv_lines.parse_lines(df).collect()}


def test_csv_lines_match_reference(spark):
    stored = spark.read.parquet(f"{data_dir('sf0.1')}/ledger_csv_lines.parquet").select("line").collect()
    lines = [r.line for r in stored] + ODD_CSV_LINES
    got = _csv_rows(spark, [(1, l) for l in lines])
    bad = 0
    for n, line in enumerate(lines, start=1):
        good, vals = brute.csv_parse(line)
        r = got[n]
        assert r.good == good, line
        if good:
            assert (r.xtn_date, r.checknum, r.note, r.account, r.commodity, r.amount, r.cleared, r.tags) == vals, line
        bad += not good
    assert bad > len(ODD_CSV_LINES) // 2


def test_csv_export_reads_back(spark):
    from sparkbooks.plans.loads import ledger_csv_export
    from sparkbooks.plans.reports import load_current_ledger

    root = data_dir("odd")
    exported = {(r.txn_id, r.leg): r.line for r in ledger_csv_export(spark, root).collect()}
    ledger = {(r.txn_id, r.leg): r for r in load_current_ledger(spark, root).collect()}
    for key, line in exported.items():
        good, vals = brute.csv_parse(line)
        assert good, line
        p = ledger[key]
        want = (p.xtn_date, p.checknum, p.note, p.account, p.commodity, p.amount, p.cleared, p.tags)
        assert vals == tuple(None if v == "" else v for v in want)


def test_latest_good_export_per_book(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.1')}/ledger_csv_lines.parquet")
    loaded, quarantine = csv_lines.load_latest_exports(csv_lines.parse_lines(lines))
    exports = {}
    for r in lines.collect():
        good, _ = brute.csv_parse(r.line)
        e = exports.setdefault(r.export_id, {"book": r.book_id, "at": r.received_at, "good": True, "lines": 0})
        e["good"] &= good
        e["lines"] += 1
    best = {}
    for eid, e in exports.items():
        if e["good"] and (e["book"] not in best or (e["at"], eid) > best[e["book"]][0]):
            best[e["book"]] = ((e["at"], eid), eid)
    want = sum(exports[eid]["lines"] for _, eid in best.values())
    got = loaded.groupBy("export_id").count().collect()
    assert {r.export_id for r in got} == {eid for _, eid in best.values()}
    assert sum(r["count"] for r in got) == want
    assert quarantine.count() == sum(1 for r in lines.collect() if not brute.csv_parse(r.line)[0])


# Made-up journal text with stray lines, comments, tabs, CRLF and bad amounts.
ODD_JOURNAL = "\r\n".join(
    [
        "; preamble line",
        "",
        "2011/01/02 * Corner Cafe",
        "    Expenses:Food:Lunch    $12.50",
        "    Assets:Checking",
        "2011/01/03 ! Pending Shop",
        "    Expenses:Misc    $1.00",
        "    Assets:Checking",
        "2011/01/04 * Tab Indent",
        "\tExpenses:Misc    $1.00",
        "    Assets:Checking",
        "2011/01/05 * Two Omitted",
        "    Expenses:Misc",
        "    Assets:Checking",
        "2011/01/06 * Euro",
        "    Expenses:Misc    EUR1.00",
        "    Assets:Checking",
        "2011/02/30 * Bad Date",
        "    Expenses:Misc    $1.00",
        "    Assets:Checking    $-1.00",
        "2011/01/07 * Spaced  Payee ",
        "    Expenses:Two Words  $3.333",
        "    Assets:Checking",
        "2011/01/08 *",
        "    Expenses:Misc    $-0.50   ",
        "   ",
        "    Assets:Checking    $0.50",
        "2011/01/09 * No legs",
        "2011/01/10 * Comment inside",
        "    Expenses:Misc    $1.00",
        "    ; a comment",
        "    Assets:Checking",
        "2011/01/11 * Unbalanced",
        "    Expenses:Misc    $1.00",
        "    Assets:Checking    $-2.00",
        "2011/01/12 * Thousands",
        "    Expenses:Misc    $1,000.00",
        "    Assets:Checking",
        "2011/01/13 * Single space amount",
        "    Expenses:Misc $1.00",
        "    Assets:Checking    $-1.00",
        "",
    ]
)


def test_journals_match_reference(spark):
    files = spark.read.parquet(f"{data_dir('sf0.01')}/journal_files.parquet").collect()
    bodies = [(r.file_id, r.book_id, r.body) for r in files] + [(1, 7, ODD_JOURNAL)]
    df = spark.createDataFrame(bodies, "file_id long, book_id long, body string")
    postings, rejects = journals.parse_journals(df)
    want_p, want_r = [], []
    for f, b, body in bodies:
        p, r = brute.journal_parse(f, b, body)
        want_p += p
        want_r += r
    got_p = sorted(tuple(r) for r in postings.collect())
    got_r = sorted(tuple(r) for r in rejects.collect())
    assert got_p == sorted(want_p)
    assert got_r == sorted(want_r)
    odd = [r for r in want_r if r[0] == 1]
    assert len(odd) >= 9


def test_journal_lines_are_covered_once(spark):
    files = spark.read.parquet(f"{data_dir('odd')}/journal_files.parquet")
    parsed = journals.parse_files(files).collect()
    bodies = {r.file_id: r.body for r in files.collect()}
    for f in parsed:
        lines = [l[:-1] if l.endswith("\r") else l for l in bodies[f.file_id].split("\n")]
        covered = [s.line_no for s in f.strays]
        starts = [t.line_no for t in f.transactions] + [len(lines) + 1]
        for a, b in zip(starts, starts[1:]):
            covered += [n for n in range(a, b) if n == a or lines[n - 1].strip()]
        nonblank = [n for n, l in enumerate(lines, start=1) if l.strip()]
        assert sorted(covered) == nonblank


# Made-up rule files: valid shapes and every kind of damage.
ODD_RULES = [
    json.dumps(
        [
            {"payee": "A", "dow": 1, "postings": [["Expenses:A", [1.5, 2.5]], ["Assets:B"]]},
            {"payee": ["B", "C"], "day": [1, 15], "dow": 3, "postings": [["Expenses:A", 10], ["Assets:B"]]},
            {"payee": [], "day": 1, "postings": [["Expenses:A", 10], ["Assets:B"]]},
            {"payee": "D", "day": "5", "postings": [["Expenses:A", 10], ["Assets:B"]]},
            {"payee": "E", "day": 5, "postings": [["Expenses:A", 1.234], ["Assets:B"]]},
            {"payee": "F", "day": 5, "postings": [["Expenses:A"], ["Assets:B"]]},
            {"payee": "G", "day": 5, "start": "2010-01-01", "postings": [["Expenses:A", 1], ["Assets:B"]]},
            {"payee": "H", "once": False, "memo": "ignored", "postings": [["Expenses:A", [1, 2, 3]], ["Assets:B"]]},
            {"payee": "I", "day": 5, "probability": 1.5, "postings": [["Expenses:A", 1], ["Assets:B"]]},
            {"payee": "J", "day": 5, "probability": 0.25, "start": "2011/05/01", "end": "2010/01/01",
             "postings": [["Expenses:A", 1], ["Assets:B", -1]]},
            {"postings": [["Expenses:A", 1], ["Assets:B"]]},
            {"payee": "K"},
            {"payee": "L", "day": 5, "postings": [["Expenses:A", [1, 2, 3, 4]], ["Assets:B"]]},
            {"payee": "M é中", "dow": [0, 6], "postings": [["Expenses:A", 1e2], ["Assets:B"]]},
            {"payee": "N", "day": 5.0, "postings": [["Expenses:A", 1], ["Assets:B"]]},
            {"payee": "O", "day": 5, "postings": [["Expenses:A", True], ["Assets:B"]]},
            {"payee": "P", "day": 5, "postings": [[1, 2], ["Assets:B"]]},
            5,
            {"payee": "Q", "day": 5, "end": "2011/02/29", "postings": [["Expenses:A", 1], ["Assets:B"]]},
        ]
    ),
    '[{"payee": "R", "day": 5, "postings": [["Expenses:A", 1], ["Assets:B"]]}',
    '{"payee": "S"}',
    "[]",
]


def _rule_bodies(spark, scale):
    files = spark.read.parquet(f"{data_dir(scale)}/rule_files.parquet").collect()
    return [(r.file_id, r.book_id, r.body) for r in files] + [(100 + i, 9, b) for i, b in enumerate(ODD_RULES)]


def _brute_rules(bodies):
    valid, rejects = [], []
    for f, b, body in bodies:
        v, r = brute.rules_parse(f, b, body)
        valid += v
        rejects += r
    return valid, rejects
