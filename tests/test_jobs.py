"""Job-level properties: plans, keys, partitioning, refresh resume and publishing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkbooks.operators import enrich as E
from sparkbooks.operators import ledger as L
from sparkbooks.operators import reports as R
from sparkbooks.plans import loads, refresh, reports
from tests.helpers import data_dir, diff


def test_current_ledger_shuffles_once(spark):
    df = reports.ledger_versions_merge(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark):
    df = reports.report_month_resolve(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "requested_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_keyed_statements_equal_separate_books(spark):
    monthly = reports.load_monthly(spark, data_dir("odd"))
    every = R.balance_sheet(monthly, "2011-07-01").collect()
    for book in [r.book_id for r in monthly.select("book_id").distinct().limit(3).collect()]:
        alone = R.balance_sheet(monthly.where(F.col("book_id") == book), "2011-07-01").collect()
        assert not diff([r for r in every if r.book_id == book], alone)


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = reports.income_statement(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = reports.income_statement(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert not diff(one, many)


def test_totals_preserve_sums(spark):
    ledger = L.current_ledger(spark.read.parquet(f"{data_dir('odd')}/postings.parquet"))
    monthly = E.monthly_totals(E.enrich(ledger))
    a = {(r.book_id, r.commodity): r.s for r in ledger.groupBy("book_id", "commodity").agg(F.sum("amount").alias("s")).collect()}
    b = {(r.book_id, r.commodity): r.s for r in monthly.groupBy("book_id", "commodity").agg(F.sum("amount").alias("s")).collect()}
    assert a == b


def test_statement_total_equals_detail(spark):
    rows = reports.income_statement(spark, data_dir("odd")).collect()
    books = {r.book_id for r in rows}
    for book in books:
        mine = [r for r in rows if r.book_id == book]
        total = [r for r in mine if r.account == "Total"]
        detail = [r for r in mine if r.account != "Total"]
        if total:
            assert total[0].this_month == sum((r.this_month for r in detail), total[0].this_month * 0)


def test_burn_history_agrees_with_burn_report(spark):
    root = data_dir("odd")
    hist = reports.burn_history(spark, root).where(F.col("report_month") == dt.date(2011, 7, 1)).drop("report_month")
    assert not diff(hist.collect(), reports.burn_report(spark, root).collect())


def test_full_refresh_publishes_pairs(spark):
    root = data_dir("sf0.001")
    postings = spark.read.parquet(f"{root}/postings.parquet")
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    first = refresh.full_refresh(spark, postings, warehouse)
    a = refresh.published_monthly(spark, warehouse).collect()
    second = refresh.full_refresh(spark, postings, warehouse)
    assert first["version"] != second["version"]
    assert not diff(a, refresh.published_monthly(spark, warehouse).collect())
    enriched = spark.read.parquet(f"{second['version']}/enriched")
    assert enriched.count() == reports.enrich_postings(spark, root).count()


def test_refresh_rejects_bad_input(spark):
    postings = spark.read.parquet(f"{data_dir('sf0.001')}/postings.parquet").withColumn("txn_id", F.lit(None).cast("bigint"))
    with pytest.raises(refresh.InvalidInput):
        refresh.full_refresh(spark, postings, tempfile.mkdtemp(prefix="warehouse-"))
