"""A small hand-checked book: 18 two-leg transactions and its four reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from sparkbooks.schemas import POSTINGS

BOOK = 1

# (date, debit account, credit account, amount, commodity)
TRANSACTIONS = [
    ("2008-07-01", "Assets:Checking", "Equity:Opening Balances", "5000.00", "$"),
    ("2008-07-26", "Expenses:Rent", "Assets:Checking", "800.00", "$"),
    ("2009-07-22", "Assets:Checking", "Income:Salary", "2000.00", "$"),
    ("2010-06-30", "Expenses:Food:Dinner", "Assets:Checking", "40.00", "$"),
    ("2010-07-06", "Expenses:Food:Groceries", "Liabilities:Amex", "100.00", "$"),
    ("2010-11-07", "Expenses:Taxes:State", "Assets:Checking", "200.00", "$"),
    ("2010-12-07", "Assets:Savings", "Assets:Checking", "500.00", "$"),
    ("2011-06-14", "Expenses:House:Repair", "Assets:Checking", "300.00", "$"),
    ("2011-06-15", "Assets:401K", "Income:401K Match", "150.00", "$"),
    ("2011-06-20", "Expenses:Books", "Assets:Checking", "20.00", "EUR"),
    ("2011-06-22", "Assets:Vanguard", "Assets:Checking", "250.00", "$"),
    ("2011-07-02", "Expenses:Food:Lunch", "Assets:Checking", "12.50", "$"),
    ("2011-07-03", "[Expenses:Food:Budget]", "[Assets:Budget]", "50.00", "$"),
    ("2011-07-04", "assets:cash", "Assets:Checking", "60.00", "$"),
    ("2011-07-05", "Expenses:Travel", "Assets:Checking", "70.00", "$"),
    ("2011-07-06", "Assets:Checking", "Expenses:Travel", "70.00", "$"),
    ("2011-08-01", "Expenses:Rent", "Assets:Checking", "900.00", "$"),
    ("2011-08-02", "Assets:Savings", "Assets:Checking", "600.00", "$"),
]

MONTH = "2011-07-01"

INCOME_STATEMENT = [
    ("Expenses:Food:Groceries", "0.00", "0.00", "100.00", "0.00", "0.00"),
    ("Expenses:Food:Out", "0.00", "0.00", "0.00", "0.00", "62.50"),
    ("Expenses:Housing", "0.00", "0.00", "0.00", "300.00", "0.00"),
    ("Expenses:Rent", "800.00", "0.00", "0.00", "0.00", "0.00"),
    ("Income:Other", "0.00", "0.00", "0.00", "-150.00", "0.00"),
    ("Income:Salary", "0.00", "-2000.00", "0.00", "0.00", "0.00"),
    ("Total", "800.00", "-2000.00", "100.00", "150.00", "62.50"),
]

BALANCE_SHEET = [
    ("Assets:Checking", "4200.00", "6200.00", "6160.00", "4910.00", "4837.50"),
    ("Assets:Savings", "0.00", "0.00", "0.00", "500.00", "500.00"),
    ("Liabilities:Amex", "0.00", "0.00", "-100.00", "-100.00", "-100.00"),
    ("Total", "4200.00", "6200.00", "6060.00", "5310.00", "5297.50"),
    ("assets:cash", "0.00", "0.00", "0.00", "0.00", "60.00"),
]

NET_WORTH = [
    ("2008-07-01", "4200.00"),
    ("2009-07-01", "6200.00"),
    ("2010-06-01", "6160.00"),
    ("2010-07-01", "6060.00"),
    ("2010-11-01", "5860.00"),
    ("2010-12-01", "5860.00"),
    ("2011-06-01", "5310.00"),
    ("2011-07-01", "5237.50"),
]

BURN_REPORT = ("440.00", "2.5", "2011-10-16")


def postings(spark: SparkSession) -> DataFrame:
    """The golden book as delivered postings, one batch per transaction."""
    loaded = dt.datetime(2011, 9, 1)
    rows = []
    for i, (date, debit, credit, amount, commodity) in enumerate(TRANSACTIONS):
        d = dt.date.fromisoformat(date)
        for leg, (account, sign) in enumerate(((debit, 1), (credit, -1))):
            rows.append(
                (i, BOOK, 100 + i, leg, d, None, f"payee {i}", account, commodity, Decimal(amount) * sign, "*", None, loaded)
            )
    return spark.createDataFrame(rows, POSTINGS)
