"""Reference SQL (DuckDB dialect) for jobs of ``sparkbooks.plans.insights``."""

from sparkbooks.plans.reports_sql import CURRENT_LEDGER

AGE_OF_MONEY = f"""
WITH {CURRENT_LEDGER},
flows AS (
  SELECT book_id, txn_id, leg, xtn_date, amount > 0 AS spent, abs(amount) AS amount,
    sum(abs(amount)) OVER (PARTITION BY book_id, amount > 0 ORDER BY xtn_date, txn_id, leg) AS upto
  FROM current_ledger
  WHERE commodity = '$' AND xtn_date IS NOT NULL AND amount <> 0
    AND regexp_matches(account, 'income|expenses', 'i') AND NOT regexp_matches(account, '\\[.*\\]', 's')
)
SELECT i.book_id, i.txn_id, i.leg, o.txn_id, o.leg,
  CAST(least(i.upto, o.upto) - greatest(i.upto - i.amount, o.upto - o.amount) AS DECIMAL(38,2)),
  CAST(o.xtn_date - i.xtn_date AS INTEGER)
FROM flows i JOIN flows o
  ON i.book_id = o.book_id AND NOT i.spent AND o.spent AND i.upto > o.upto - o.amount AND o.upto > i.upto - i.amount"""
