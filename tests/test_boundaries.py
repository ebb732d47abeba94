"""Boundary cases of pay periods, account rules, schedules, runways and balancing."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkbooks.functions.columns import normalize_account, pay_period, run_out_date
from sparkbooks.operators.balance import balance_audit, balance_transactions


def test_pay_period(spark):
    ones = ["2010-11-06", "2010-11-22", "2010-12-04", "2010-12-05", "2010-12-07", "2010-12-14"]
    twos = ["2010-11-07", "2010-11-21", "2010-12-15", "2010-12-22", None]
    rows = [(d, 1) for d in ones] + [(d, 2) for d in twos]
    df = spark.createDataFrame(rows, "d string, want int").select(
        F.col("want"), pay_period(F.to_date("d")).alias("got")
    )
    assert all(r.want == r.got for r in df.collect())


@pytest.mark.parametrize(
    "account, want",
    [
        ("Expenses:Taxes:Income", "Expenses:Taxes"),
        ("Expenses:Household", "Expenses:Housing"),
        ("Liabilities:IncomeTax", "Income:Other"),
        ("[Expenses:Food:Budget]", "Expenses:Food:Out"),
        ("Income:401K Match", "Income:Other"),
        ("Income:Salary:Bonus", "Income:Salary:Bonus"),
        ("Expenses:Food:Groceries", "Expenses:Food:Groceries"),
        ("expenses:food", "expenses:food"),
        (None, None),
    ],
)
def test_normalize_account(spark, account, want):
    (row,) = spark.createDataFrame([(account,)], "a string").select(normalize_account(F.col("a")).alias("n")).collect()
    assert row.n == want


@pytest.mark.parametrize(
    "months, want",
    [("0.5", "2011-08-16"), ("9.9", "2012-05-28"), ("12.0", "2012-08-01"), ("-1.5", "2011-06-16"), (None, None)],
)
def test_run_out_date(spark, months, want):
    df = spark.createDataFrame([(months,)], "m string").select(
        run_out_date(F.lit(dt.date(2011, 7, 1)), F.col("m").cast("decimal(38,1)")).alias("d")
    )
    (row,) = df.collect()
    assert row.d == (dt.date.fromisoformat(want) if want else None)


LEGS = "book_id long, txn_id long, leg int, xtn_date date, account string, commodity string, amount decimal(18,2)"


def _ledger(spark, txns):
    rows = []
    for txn_id, legs in txns.items():
        for leg, (commodity, amount) in enumerate(legs):
            rows.append((1, txn_id, leg, dt.date(2011, 1, 1), f"A{leg}", commodity, None if amount is None else Decimal(amount)))
    return spark.createDataFrame(rows, LEGS)


def test_balance_cases(spark):
    ledger = _ledger(
        spark,
        {
            1: [("$", "10.00"), ("$", "2.50"), ("$", None)],
            2: [("$", "10.00"), ("$", "-10.00")],
            3: [("$", "10.00"), ("$", "-9.00")],
            4: [("$", "10.00"), ("$", None), ("$", None)],
            5: [("$", "10.00"), ("EUR", None)],
            6: [("$", "10.00"), ("EUR", "-10.00")],
            7: [(None, "5.00"), (None, "-5.00")],
            8: [("$", "10.00"), (None, None)],
        },
    )
    accepted, _ = balance_transactions(ledger)
    got = {(r.txn_id, r.leg): (r.amount, r.filled) for r in accepted.collect()}
    assert got[(1, 2)] == (Decimal("-12.50"), True)
    assert got[(2, 1)] == (Decimal("-10.00"), False)
    assert got[(7, 0)] == (Decimal("5.00"), False)
    assert {t for t, _ in got} == {1, 2, 7}
    audit = {r.txn_id: (r.reason, r.legs, r.imbalance) for r in balance_audit(ledger).collect()}
    assert audit == {
        3: ("unbalanced", 2, Decimal("1.00")),
        4: ("ambiguous", 3, Decimal("10.00")),
        5: ("mixed_commodity", 2, Decimal("10.00")),
        6: ("unbalanced", 2, Decimal("0.00")),
        8: ("mixed_commodity", 2, Decimal("10.00")),
    }
