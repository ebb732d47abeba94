"""A small delivery reads only its own part of the stored ledger."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from sparkbooks.operators import enrich as E
from sparkbooks.operators import ledger as L
from sparkbooks.plans import refresh
from sparkbooks.session import job_dir
from sparkbooks.sources.tables import read_table
from tests.helpers import data_dir, diff


def test_small_delivery_reads_only_its_buckets(spark):
    state, postings = job_dir(spark, "stored-ledger-test"), read_table(spark, data_dir("odd"), "postings")
    refresh.incremental_run(spark, postings, state)
    one = postings.where(F.col("txn_id") == postings.agg(F.min("txn_id")).first()[0])
    again = one.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 3650 DAYS")).withColumn(
        "amount", (F.col("amount") * 2).cast("decimal(18,2)")
    )
    bucket = one.select(F.pmod(F.hash("txn_id"), F.lit(refresh.LEDGER_BUCKETS))).first()[0]
    others = [f for f in glob.glob(f"{state}/ledger/run=*/bucket=*/*.parquet") if f"/bucket={bucket}/" not in f]
    assert others
    for file in others:  # spoilt on purpose: reading any of them fails
        with open(file, "wb") as out:
            out.write(b"made up for this test, not Parquet")
    refresh.apply_rows(spark, state, again)
    want = E.monthly_totals(E.enrich(L.current_ledger(postings.unionByName(again))))
    assert not diff(refresh.stored_totals(spark, state).collect(), want.collect())


def test_a_ledger_without_totals(spark):
    state, postings = job_dir(spark, "ledger-alone-test"), read_table(spark, data_dir("sf0.001"), "postings")
    refresh.upsert_ledger(spark, postings.where("loaded_at < '2009-01-01'"), state)
    got = refresh.upsert_ledger(spark, postings, state)
    assert not diff(got.collect(), L.current_ledger(postings).collect()) and not glob.glob(f"{state}/runs/*/totals")
    with pytest.raises(ValueError, match="without totals"):
        refresh.apply_rows(spark, state, postings)


def test_a_run_stores_only_what_was_delivered(spark):
    state, postings = job_dir(spark, "delivered-only-test"), read_table(spark, data_dir("sf0.001"), "postings")
    late = postings.where("txn_id % 5 = 0").withColumn("loaded_at", F.col("loaded_at") - F.expr("INTERVAL 3650 DAYS"))
    refresh.apply_rows(spark, state, postings)
    folder = refresh.apply_rows(spark, state, late)["live"][-1]
    assert spark.read.parquet(folder).agg(F.max("loaded_at")).first()[0] == late.agg(F.max("loaded_at")).first()[0]
    want = E.monthly_totals(E.enrich(L.current_ledger(postings.unionByName(late))))
    assert not diff(refresh.stored_totals(spark, state).collect(), want.collect())


def test_a_run_stores_only_the_totals_it_changed(spark):
    state, postings = job_dir(spark, "changed-totals-test"), read_table(spark, data_dir("sf0.001"), "postings")
    refresh.apply_rows(spark, state, postings)
    one = postings.where(F.col("txn_id") == postings.agg(F.min("txn_id")).first()[0])
    again = one.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 3650 DAYS"))
    attempt = refresh.apply_rows(spark, state, again)["attempt"]
    assert spark.read.parquet(f"{attempt}/totals").count() <= one.count()
    assert not diff(refresh.stored_totals(spark, state).collect(), E.monthly_totals(E.enrich(L.current_ledger(postings))).collect())


def test_totals_survive_compaction(spark):
    state, postings = job_dir(spark, "compacted-totals-test"), read_table(spark, data_dir("sf0.001"), "postings")
    for part in range(4):
        entry = refresh.apply_rows(spark, state, postings.where(F.col("batch_id") % 4 == part), compact_every=2)
    assert len(entry["totals"]) < 4
    assert not diff(refresh.stored_totals(spark, state).collect(), E.monthly_totals(E.enrich(L.current_ledger(postings))).collect())


def test_a_ledger_of_one_run_is_read_without_a_shuffle(spark):
    state, postings = job_dir(spark, "one-run-test"), read_table(spark, data_dir("sf0.001"), "postings")
    got = refresh.upsert_ledger(spark, postings, state)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert not diff(got.collect(), L.current_ledger(postings).collect())


def test_the_current_ledger_is_sorted_once(spark):
    plan = L.current_ledger(read_table(spark, data_dir("sf0.001"), "postings"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
