"""Column expressions shared by the operators."""

from sparkbooks.functions.columns import (
    account_matches,
    is_virtual,
    money_text,
    month_start,
    normalize_account,
    pay_period,
    run_out_date,
    this_month,
    to_column,
)

__all__ = [
    "account_matches",
    "is_virtual",
    "money_text",
    "month_start",
    "normalize_account",
    "pay_period",
    "run_out_date",
    "this_month",
    "to_column",
]
