"""Report jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from sparkbooks.plans import reports, reports_sql
from tests.helpers import data_dir, diff, duckdb_rows

QUERIES = [
    "ledger_versions_merge",
    "ledger_as_of",
    "enrich_postings",
    "normalize_accounts",
    "pay_period_totals",
    "monthly_totals",
    "select_accounts",
    "income_statement",
    "balance_sheet",
    "net_worth",
    "current_burn",
    "months_at_current_burn",
    "burn_report",
    "savings_balance",
    "account_period_flows",
    "account_period_balances",
    "trial_balance",
    "book_balance_check",
    "duplicate_deliveries",
    "ledger_quality_report",
    "transaction_balance_audit",
    "balance_transactions",
    "late_restatements",
    "net_worth_reconciliation",
    "report_month_resolve",
    "burn_history",
    "account_rollup",
    "cleared_balance",
    "payee_spending",
    "account_register",
    "point_in_time_burn",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    got = getattr(reports, name)(spark, root).collect()
    want = duckdb_rows(root, getattr(reports_sql, name.upper()))
    assert not diff(got, want), diff(got, want)
