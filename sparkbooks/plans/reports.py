"""Report jobs over the current ledger of every book in a posting table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.config import INCOME_STATEMENT_FILTER, REPORT_AMOUNT_TYPE
from sparkbooks.functions.columns import to_column
from sparkbooks.operators import accounts as A
from sparkbooks.operators import balance as B
from sparkbooks.operators import enrich as E
from sparkbooks.operators import ledger as L
from sparkbooks.operators import reports as R
from sparkbooks.operators.runs import resolve_runs
from sparkbooks.session import job_dir
from sparkbooks.sinks.store import clustered, write_and_read
from sparkbooks.sources.tables import read_table
from sparkbooks.sql import register_report_functions

REPORT_MONTH = "2011-07-01"
AS_OF_INSTANT = "2010-01-01 00:00:00"
TRIAL_BALANCE_DATE = "2011-06-30"


def load_current_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The current ledger of the posting table under ``root``."""
    return L.current_ledger(read_table(spark, root, "postings"))


def load_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Enriched current-ledger postings."""
    return E.enrich(load_current_ledger(spark, root))


def load_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals of the current ledger."""
    return E.monthly_totals(load_enriched(spark, root))


def ledger_versions_merge(spark: SparkSession, root: str) -> DataFrame:
    """The current ledger: latest delivery per transaction, copies once."""
    return load_current_ledger(spark, root)


def ledger_as_of(spark: SparkSession, root: str, as_of: str | dt.datetime = AS_OF_INSTANT) -> DataFrame:
    """The current ledger as it was known at a past UTC instant."""
    return L.current_ledger(read_table(spark, root, "postings"), as_of=as_of)


def enrich_postings(spark: SparkSession, root: str) -> DataFrame:
    """Every current posting with month, pay period and normalised account."""
    return load_enriched(spark, root)


def enrich_postings_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the enriched postings partitioned by month and return the stored table."""
    out = job_dir(spark, "enrich_postings")
    enriched = load_enriched(spark, root)
    return write_and_read(spark, clustered(enriched, "xtn_month", "book_id"), out, partition_by=("xtn_month",))


def normalize_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct account text of the current ledger and its reporting account."""
    return E.account_map(load_current_ledger(spark, root))


def pay_period_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current ledger summed by book, month, pay period, account and commodity."""
    return E.pay_period_totals(load_enriched(spark, root))


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current ledger summed by book, month, account and commodity."""
    return load_monthly(spark, root)


def select_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Enriched postings that pass the income-statement account filter."""
    return E.select_accounts(load_enriched(spark, root), INCOME_STATEMENT_FILTER)


def income_statement(spark: SparkSession, root: str, month: str = REPORT_MONTH) -> DataFrame:
    """Per book, income, expense and liability flows in five months with a total.

    Rows are ordered by book and account label ('Total' sorts among them).
    """
    return R.income_statement(load_monthly(spark, root), month).orderBy("book_id", "account")


def balance_sheet(spark: SparkSession, root: str, month: str = REPORT_MONTH) -> DataFrame:
    """Per book, asset and liability balances at five month ends with a total, ordered by account."""
    return R.balance_sheet(load_monthly(spark, root), month).orderBy("book_id", "account")


def net_worth(spark: SparkSession, root: str, month: str = REPORT_MONTH) -> DataFrame:
    """Per book, running net worth for every active month up to M, ordered by month."""
    return R.net_worth(load_monthly(spark, root), month).orderBy("book_id", "xtn_month")


def current_burn(spark: SparkSession, root: str, month: str = REPORT_MONTH) -> DataFrame:
    """Per book, average monthly spending over the year before M."""
    return R.current_burn(load_monthly(spark, root), month)


def months_at_current_burn(spark: SparkSession, root: str, month: str = REPORT_MONTH) -> DataFrame:
    """Per book, months of savings at the current burn."""
    return R.months_at_current_burn(load_monthly(spark, root), month)


def burn_report(spark: SparkSession, root: str, month: str = REPORT_MONTH) -> DataFrame:
    """Per book, burn, runway and the date savings run out."""
    return R.burn_report(load_monthly(spark, root), month)


def savings_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per book, the all-time savings balance."""
    return R.savings_balance(load_monthly(spark, root))


def account_period_flows(spark: SparkSession, root: str, month: str = REPORT_MONTH) -> DataFrame:
    """Per book, account and commodity: flow in each comparison month, unfiltered."""
    return R.compare_periods(load_monthly(spark, root), month, cumulative=False)


def account_period_balances(spark: SparkSession, root: str, month: str = REPORT_MONTH) -> DataFrame:
    """Per book, account and commodity: balance through each comparison month, unfiltered."""
    return R.compare_periods(load_monthly(spark, root), month, cumulative=True)


def trial_balance(spark: SparkSession, root: str, as_of: str = TRIAL_BALANCE_DATE) -> DataFrame:
    """Per book, every account's balance per commodity as of a date."""
    return R.trial_balance(load_enriched(spark, root), as_of)


def book_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Books whose postings in some commodity do not sum to zero."""
    return R.book_balance_check(load_current_ledger(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per book, rows delivered more than once."""
    return L.duplicate_deliveries(read_table(spark, root, "postings"))


def ledger_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per book, repeated, superseded and incomplete posting rows."""
    return L.ledger_quality(read_table(spark, root, "postings"))


def net_worth_reconciliation(spark: SparkSession, root: str, month: str = REPORT_MONTH) -> DataFrame:
    """Per book, the balance-sheet total against the net worth at M.

    The monthly totals are stored once in the shared folder and the three
    branches (books, balance sheet, net worth) read the stored table.
    """
    monthly = write_and_read(spark, load_monthly(spark, root), job_dir(spark, "net_worth_reconciliation"))
    books = monthly.select("book_id").distinct()
    bs = (
        R.balance_sheet(monthly, month)
        .where(F.col("account") == "Total")
        .select("book_id", F.col("this_month").alias("balance_sheet_total"))
    )
    nw = (
        R.net_worth(monthly, month)
        .groupBy("book_id")
        .agg(F.max_by("total", "xtn_month").alias("net_worth_total"))
    )
    zero = F.lit(0).cast(REPORT_AMOUNT_TYPE)
    return (
        books.join(bs, "book_id", "left")
        .join(nw, "book_id", "left")
        .select(
            "book_id",
            F.col("balance_sheet_total").cast(REPORT_AMOUNT_TYPE).alias("balance_sheet_total"),
            F.col("net_worth_total").cast(REPORT_AMOUNT_TYPE).alias("net_worth_total"),
            (F.coalesce("balance_sheet_total", zero) - F.coalesce("net_worth_total", zero))
            .cast(REPORT_AMOUNT_TYPE)
            .alias("difference"),
        )
    )


def balance_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted legs with each single omitted amount filled.

    With ``out``, every leg is first written there once, partitioned by
    verdict, so rejected transactions with all their legs are kept aside
    and the accepted part is read back rather than recomputed.
    """
    ledger = load_current_ledger(spark, root)
    if out is None:
        return B.balance_transactions(ledger)[0]
    legs = B.classify_legs(ledger).withColumn(
        "verdict", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    stored = write_and_read(spark, legs.drop("accepted"), out, partition_by=("verdict",))
    return stored.where(F.col("verdict") == "accepted").select(
        "book_id", "txn_id", "leg", "xtn_date", "account", "commodity", "amount", "filled"
    )


def balance_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Balance every current transaction, writing all legs under the shared folder."""
    return balance_transactions(spark, root, out=job_dir(spark, "balance_transactions"))


def transaction_balance_audit(spark: SparkSession, root: str) -> DataFrame:
    """Current transactions that cannot be balanced, with reason and imbalance."""
    return B.balance_audit(load_current_ledger(spark, root))


def late_restatements(spark: SparkSession, root: str, as_of: str = AS_OF_INSTANT) -> DataFrame:
    """Monthly totals changed after ``as_of`` by late rows and restatements."""
    return L.restatement_changes(read_table(spark, root, "postings"), as_of)


def burn_history(
    spark: SparkSession, root: str, first_month: str = "2008-01-01", last_month: str = "2011-09-01"
) -> DataFrame:
    """Per book, burn, runway and run-out date for every report month in a range.

    The per-book monthly spending and savings are built once and stored in
    the shared folder; the grid of books and months and the burn series
    both read that small table.
    """
    per_month = write_and_read(spark, R.burn_months(load_monthly(spark, root)), job_dir(spark, "burn_history"))
    grid = per_month.select("book_id").distinct().select(
        "book_id",
        F.explode(
            F.sequence(to_column(first_month), to_column(last_month), F.expr("interval 1 month"))
        ).alias("report_month"),
    )
    inputs = R.burn_series(None, grid, keys=("book_id",), month_col="report_month", per_month=per_month)
    return R.burn_columns(inputs, F.col("report_month"), keys=("book_id", "report_month"))


def report_month_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Each report request's month text as a month start, or invalid."""
    return resolve_runs(read_table(spark, root, "report_runs"))


def sql_report_functions(spark: SparkSession, root: str, month_text: str = "2011-07-15") -> DataFrame:
    """Store the monthly totals, register the SQL report functions, call them per book."""
    monthly = write_and_read(spark, load_monthly(spark, root), job_dir(spark, "sql_report_functions"))
    register_report_functions(spark, monthly)
    monthly.select("book_id").distinct().createOrReplaceTempView("sparkbooks_books")
    return spark.sql(
        """SELECT book_id, this_month(:m) AS this_month, current_burn(book_id, :m) AS current_burn,
                  months_at_current_burn(book_id, :m) AS months_at_current_burn
           FROM sparkbooks_books""",
        args={"m": month_text},
    )


def account_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly change and running balance of every account and all its parents."""
    return R.account_rollup(load_monthly(spark, root))


def cleared_balance(spark: SparkSession, root: str) -> DataFrame:
    """Cleared against full balance of every account, for reconciling with bank statements."""
    return R.cleared_balance(load_current_ledger(spark, root))


def payee_spending(spark: SparkSession, root: str) -> DataFrame:
    """Spending on expense accounts per month and payee, ranked to show where money goes."""
    return R.payee_spending(load_current_ledger(spark, root))


def account_register(spark: SparkSession, root: str) -> DataFrame:
    """Every posting with its account's running balance, to trace how a balance came about."""
    ledger = load_current_ledger(spark, root).select("book_id", *A.REGISTER_COLUMNS)
    return A.account_register(write_and_read(spark, ledger, job_dir(spark, "account_register")))


def point_in_time_burn(
    spark: SparkSession, root: str, first_month: str = "2008-01-01", last_month: str = "2011-09-01"
) -> DataFrame:
    """Burn and runway per book, commodity and month that later postings leave unchanged."""
    per_month = R.burn_months(load_monthly(spark, root), keys=("book_id", "commodity"))
    stored = write_and_read(spark, per_month, job_dir(spark, "point_in_time_burn"))
    return R.point_in_time_burn(stored, first_month, last_month)
