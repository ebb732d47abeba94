"""Closing a year, comparing exports and forecasting net worth."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkbooks.config import BurnSettings
from sparkbooks.operators import reports as R
from sparkbooks.plans import closing, loads, reports, reports_sql
from sparkbooks.schemas import CSV_FIELDS
from sparkbooks.session import job_dir
from sparkbooks.sources import csv_lines as C
from sparkbooks.sources.tables import read_table
from tests.helpers import data_dir, diff, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_opening_entries_match_reference_sql(spark, scale):
    got = closing.carry_forward_ledger(spark, data_dir(scale)).collect()
    assert not diff(got, duckdb_rows(data_dir(scale), reports_sql.CARRY_FORWARD_LEDGER))


def test_closing_keeps_every_carried_balance(spark):
    store, postings = job_dir(spark, "closing-test"), read_table(spark, data_dir("odd"), "postings")
    closing.carry_forward(spark, postings, store)
    old, new = reports.load_current_ledger(spark, data_dir("odd")), closing.new_ledger(spark, store)
    assert new.count() == new.select("txn_id", "leg").distinct().count()
    assert closing.archived_postings(spark, store).where("xtn_date >= '2010-01-01' or xtn_date is null").count() == 0

    def balances(ledger, date):
        kept = ledger.where(F.col("account").rlike("(?i)assets|liabilities") & (F.col("xtn_date") <= date))
        return kept.groupBy("book_id", "account", "commodity").agg(F.sum("amount").alias("b")).where("b <> 0").collect()

    for date in ("2010-01-01", "2010-08-15", "2011-09-30"):
        assert not diff(balances(new, date), balances(old, date))


def test_export_changes_of_made_up_exports(spark):
    a, b = '2010/01/02,,"Shop","Assets:Cash","$",-5.00,"*",', '2010/01/02,,"Shop","Assets:Cash","$",-5.00,,'
    at = [dt.datetime(2010, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 5)]
    exports = [(1, at[0], [a, a]), (2, at[1], [a, "broken"]), (3, at[2], [a, b]), (4, at[3], [b, a.replace("-5.00", "-5.0"), b])]
    rows = [(e, 7, i, line, t) for e, t, lines in exports for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "export_id long, book_id long, line_no int, line string, received_at timestamp")
    got = {(r.export_id, r.cleared): r.change for r in C.export_changes(C.parse_lines(lines)).collect()}
    assert got == {(1, "*"): 2, (3, "*"): -1, (3, None): 1, (4, None): 1}


def test_export_changes_add_up_to_the_load(spark):
    root, total = data_dir("sf0.01"), Counter()
    for r in loads.export_changes(spark, root).collect():
        total[(r.book_id, *[r[c] for c in CSV_FIELDS])] += r.change
    loaded = loads.csv_ledger_load(spark, root).collect()
    assert {k: n for k, n in total.items() if n} == Counter((r.book_id, *[r[c] for c in CSV_FIELDS]) for r in loaded)


def test_point_in_time_burn_equals_single_reports(spark):
    monthly, keys = reports.load_monthly(spark, data_dir("odd")).cache(), ("book_id", "commodity")
    series = reports.point_in_time_burn(spark, data_dir("odd"))
    for month in ("2009-03-01", "2011-07-01"):
        got = series.where(F.col("report_month") == month).drop("report_month", "savings").collect()
        settings = BurnSettings(point_in_time=True)
        assert not diff(got, R.burn_report(monthly, month, keys, settings).collect())
        until = monthly.where(F.col("xtn_month").isNull() | (F.col("xtn_month") <= month))
        cut = {tuple(r) for r in R.burn_report(until, month, keys, settings).collect()}
        assert cut <= {tuple(r) for r in got}
