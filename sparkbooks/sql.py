"""SQL-callable report functions over stored monthly totals.

``register_report_functions`` defines three temporary SQL functions so
analysts can write plain SQL with the month as a parameter::

    SELECT book_id, this_month(:m), current_burn(book_id, :m),
           months_at_current_burn(book_id, :m)
    FROM books

Catalyst decorrelates the function bodies into aggregates and joins, so a
call per book is one distributed plan, not a query per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MONTH = "trunc(to_date(t, 'yyyy-MM-dd'), 'MM')"

# Monthly spending of one book in the burn window of month text ``t``.
_SPEND = f"""
  SELECT xtn_month, sum(amount) AS spend FROM {{view}}
  WHERE book_id = b
    AND contains(account, 'Expenses')
    AND NOT contains(account, 'Depreciation') AND NOT contains(account, 'Taxes')
    AND NOT contains(account, 'Interest') AND NOT contains(account, 'Travel')
    AND xtn_month >= add_months({_MONTH}, -12) AND xtn_month <> {_MONTH}
  GROUP BY xtn_month"""

# All-time savings of one book.
_SAVINGS = "SELECT sum(amount) FROM {view} WHERE book_id = b AND contains(account, 'Assets:Savings')"


def register_report_functions(spark: SparkSession, monthly: DataFrame, view: str = "sparkbooks_monthly_totals") -> None:
    """Register this_month, current_burn and months_at_current_burn.

    ``this_month()`` with no argument is the start of the current month.

    ``monthly`` holds monthly totals (book_id, xtn_month, account,
    commodity, amount); it is exposed as the temporary view ``view``.
    """
    monthly.createOrReplaceTempView(view)
    spend = _SPEND.format(view=view)
    savings = _SAVINGS.format(view=view)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION this_month(t STRING DEFAULT NULL) RETURNS DATE RETURN "
        f"CASE WHEN t IS NULL THEN trunc(current_date(), 'MM') ELSE {_MONTH} END"
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION current_burn(b BIGINT, t STRING)
        RETURNS DECIMAL(38,6) RETURN (
          SELECT CAST(round(CAST(sum(spend) AS DECIMAL(28,2)) / CAST(count(spend) AS DECIMAL(10,0)), 6)
                      AS DECIMAL(38,6))
          FROM ({spend}))"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION months_at_current_burn(b BIGINT, t STRING)
        RETURNS DECIMAL(38,1) RETURN CAST(round(
            CAST(({savings}) * (SELECT count(spend) FROM ({spend})) AS DECIMAL(24,2))
            / nullif(CAST((SELECT sum(spend) FROM ({spend})) AS DECIMAL(22,2)), 0), 1) AS DECIMAL(38,1))"""
    )
