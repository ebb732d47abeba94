"""Reference SQL (DuckDB dialect) for the report jobs, used as test oracles.

Each constant computes, over views named after the input tables, what the
job of the same name in ``sparkbooks.plans.reports`` returns. Decimal
ratios are rounded half up with integer arithmetic on cents so the SQL is
exact, not floating point.
"""

# The current ledger: each transaction's latest delivery, identical rows once.
CURRENT_LEDGER = """
current_ledger AS (
  SELECT DISTINCT batch_id, book_id, txn_id, leg, xtn_date, checknum, note, account,
         commodity, amount, cleared, tags, loaded_at
  FROM (
    SELECT *, rank() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC, batch_id DESC) AS rk
    FROM postings
  ) WHERE rk = 1
)"""

# The reporting account of ``account`` under the ordered substring rules.
NORMALIZED_ACCOUNT = """CASE
      WHEN contains(account, 'Expenses:Insurance') THEN 'Expenses:Insurance'
      WHEN contains(account, 'Expenses:Taxes') THEN 'Expenses:Taxes'
      WHEN contains(account, 'Expenses:Hous') THEN 'Expenses:Housing'
      WHEN contains(account, 'Income') AND NOT contains(account, 'Salary') THEN 'Income:Other'
      WHEN contains(account, 'Expenses:Food') AND NOT contains(account, 'Groceries') THEN 'Expenses:Food:Out'
      ELSE account
    END"""

# Month, pay period and normalised account of every current posting.
ENRICHED = f"""
enriched AS (
  SELECT book_id, txn_id, leg, xtn_date,
    CAST(date_trunc('month', xtn_date) AS DATE) AS xtn_month,
    CASE
      WHEN xtn_date >= DATE '2010-12-05' AND day(xtn_date) BETWEEN 1 AND 14 THEN 1
      WHEN xtn_date < DATE '2010-12-05'
           AND (day(xtn_date) BETWEEN 1 AND 6 OR day(xtn_date) BETWEEN 22 AND 31) THEN 1
      ELSE 2
    END AS pay_period,
    {NORMALIZED_ACCOUNT} AS account,
    amount, commodity
  FROM current_ledger
)"""

MONTHLY = """
monthly AS (
  SELECT book_id, xtn_month, account, commodity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
  FROM enriched GROUP BY ALL
)"""

BASE = "WITH " + CURRENT_LEDGER + "," + ENRICHED + "," + MONTHLY

LEDGER_VERSIONS_MERGE = "WITH " + CURRENT_LEDGER + " SELECT * FROM current_ledger"

LEDGER_AS_OF = """
SELECT DISTINCT batch_id, book_id, txn_id, leg, xtn_date, checknum, note, account,
       commodity, amount, cleared, tags, loaded_at
FROM (
  SELECT *, rank() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC, batch_id DESC) AS rk
  FROM postings WHERE loaded_at <= TIMESTAMPTZ '2010-01-01 00:00:00+00'
) WHERE rk = 1
"""

ENRICH_POSTINGS = BASE + " SELECT * FROM enriched"

NORMALIZE_ACCOUNTS = (
    "WITH "
    + CURRENT_LEDGER
    + f" SELECT account, {NORMALIZED_ACCOUNT} AS normalized"
    + " FROM (SELECT DISTINCT account FROM current_ledger WHERE account IS NOT NULL)"
)

PAY_PERIOD_TOTALS = (
    BASE
    + """
SELECT book_id, xtn_month, pay_period, account, commodity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM enriched GROUP BY ALL"""
)

MONTHLY_TOTALS = BASE + " SELECT * FROM monthly"

INCOME_FILTER = """
  commodity = '$'
  AND (contains(lower(account), 'income') OR contains(lower(account), 'expenses')
       OR contains(lower(account), 'liabilities'))
  AND NOT contains(account, '401K') AND NOT contains(account, 'Depreciation')
  AND NOT contains(account, 'Amex') AND NOT regexp_matches(account, '\\[.*\\]', 's')"""

BALANCE_FILTER = """
  commodity = '$'
  AND (contains(lower(account), 'assets') OR contains(lower(account), 'liabilities'))
  AND NOT contains(account, '401K') AND NOT contains(account, 'WePay')
  AND NOT contains(account, 'Schwab') AND NOT contains(account, 'Vanguard')
  AND NOT regexp_matches(account, '\\[.*\\]', 's')"""

SELECT_ACCOUNTS = BASE + " SELECT * FROM enriched WHERE " + INCOME_FILTER


def _periods(op: str) -> str:
    cols = []
    for name, back in (
        ("three_years_ago", 36),
        ("two_years_ago", 24),
        ("one_year_ago", 12),
        ("one_month_ago", 1),
        ("this_month", 0),
    ):
        cols.append(
            f"CAST(coalesce(sum(CASE WHEN xtn_month {op} CAST(DATE '2011-07-01' - INTERVAL {back} MONTH AS DATE)"
            f" THEN amount END), 0) AS DECIMAL(38,2)) AS {name}"
        )
    return ",\n  ".join(cols)


def _statement(op: str, flt: str) -> str:
    return (
        BASE
        + f""",
detail AS (
  SELECT book_id, account, {_periods(op)} FROM monthly WHERE {flt} GROUP BY book_id, account
  UNION ALL
  SELECT book_id, 'Total' AS account, {_periods(op)} FROM monthly WHERE {flt} GROUP BY book_id
)
SELECT * FROM detail
WHERE three_years_ago <> 0 OR two_years_ago <> 0 OR one_year_ago <> 0 OR one_month_ago <> 0 OR this_month <> 0"""
    )


INCOME_STATEMENT = _statement("=", INCOME_FILTER)
BALANCE_SHEET = _statement("<=", BALANCE_FILTER)

ACCOUNT_PERIOD_FLOWS = BASE + f" SELECT book_id, account, commodity, {_periods('=')} FROM monthly GROUP BY ALL"
ACCOUNT_PERIOD_BALANCES = BASE + f" SELECT book_id, account, commodity, {_periods('<=')} FROM monthly GROUP BY ALL"

NET_WORTH = (
    BASE
    + """,
kept AS (
  SELECT book_id, xtn_month, sum(amount) AS amount FROM enriched
  WHERE commodity = '$' AND (contains(account, 'Assets') OR contains(account, 'Liabilities'))
    AND NOT contains(account, '401K') AND NOT contains(account, 'Schwab')
    AND NOT contains(account, 'WePay') AND NOT contains(account, 'Vanguard')
    AND NOT regexp_matches(account, '\\[.*\\]', 's')
    AND xtn_month IS NOT NULL AND xtn_month <= DATE '2011-07-01'
  GROUP BY ALL
)
SELECT book_id, xtn_month,
  CAST(sum(amount) OVER (PARTITION BY book_id ORDER BY xtn_month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS total
FROM kept"""
)

# Spending per book and month inside the burn window, and all-time savings, in cents.
BURN_INPUTS = (
    BASE
    + """,
per_month AS (
  SELECT book_id, xtn_month,
    sum(CASE WHEN contains(account, 'Expenses') AND NOT contains(account, 'Depreciation')
              AND NOT contains(account, 'Taxes') AND NOT contains(account, 'Interest')
              AND NOT contains(account, 'Travel')
              AND xtn_month >= DATE '2010-07-01' AND xtn_month <> DATE '2011-07-01'
         THEN amount END) AS spend,
    sum(CASE WHEN contains(account, 'Assets:Savings') THEN amount END) AS savings
  FROM monthly GROUP BY ALL
),
inputs AS (
  SELECT book_id,
    CAST(sum(spend) * 100 AS HUGEINT) AS spend_cents,
    CAST(count(spend) AS HUGEINT) AS n,
    CAST(sum(savings) * 100 AS HUGEINT) AS savings_cents,
    sum(savings) AS savings
  FROM per_month GROUP BY book_id
),
burn AS (
  SELECT book_id, savings,
    CASE WHEN n > 0 THEN sign(spend_cents)
      * ((2 * abs(spend_cents) * 10000 + n) // (2 * n)) END AS burn_micros,
    CASE WHEN n > 0 THEN sign(spend_cents)
      * ((2 * abs(spend_cents) + n) // (2 * n)) END AS burn_cents,
    CASE WHEN n > 0 AND spend_cents <> 0 AND savings_cents IS NOT NULL THEN
      sign(savings_cents) * sign(spend_cents)
      * ((2 * abs(savings_cents) * n * 10 + abs(spend_cents)) // (2 * abs(spend_cents))) END AS months_tenths
  FROM inputs
)"""
)

CURRENT_BURN = BURN_INPUTS + """
SELECT book_id, CAST(CAST(burn_micros AS DECIMAL(38,0)) / 1000000 AS DECIMAL(38,6)) AS burn FROM burn"""

MONTHS_AT_CURRENT_BURN = BURN_INPUTS + """
SELECT book_id, CAST(CAST(months_tenths AS DECIMAL(38,0)) / 10 AS DECIMAL(38,1)) AS months FROM burn"""

BURN_REPORT = BURN_INPUTS + """
SELECT book_id,
  CAST(CAST(burn_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS burn,
  CAST(CAST(months_tenths AS DECIMAL(38,0)) / 10 AS DECIMAL(38,1)) AS months,
  CAST(DATE '2011-07-01'
       + to_months(CAST(1 + trunc(months_tenths / 10) AS INTEGER))
       + to_days(CAST(trunc((months_tenths - 10 * trunc(months_tenths / 10)) * 3) AS INTEGER)) AS DATE)
    AS drop_dead
FROM burn"""

SAVINGS_BALANCE = BURN_INPUTS + " SELECT book_id, CAST(savings AS DECIMAL(38,2)) AS savings FROM burn"

TRIAL_BALANCE = (
    BASE
    + """
SELECT book_id, account, commodity, CAST(sum(amount) AS DECIMAL(38,2)) AS balance
FROM enriched WHERE xtn_date IS NOT NULL AND xtn_date <= DATE '2011-06-30' GROUP BY ALL"""
)

BOOK_BALANCE_CHECK = (
    "WITH "
    + CURRENT_LEDGER
    + """
SELECT book_id, commodity, CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM current_ledger GROUP BY ALL HAVING sum(amount) <> 0"""
)

DUPLICATE_DELIVERIES = """
SELECT book_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(sum(n - 1) AS BIGINT) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM postings GROUP BY ALL) GROUP BY book_id HAVING sum(n - 1) > 0"""

LEDGER_QUALITY_REPORT = (
    "WITH "
    + CURRENT_LEDGER
    + """,
distinct_rows AS (
  SELECT batch_id, book_id, txn_id, leg, xtn_date, checknum, note, account, commodity, amount,
         cleared, tags, loaded_at, count(*) AS n
  FROM postings GROUP BY ALL
),
latest AS (
  SELECT txn_id, max(loaded_at) AS la FROM postings GROUP BY txn_id
),
latest_batch AS (
  SELECT p.txn_id, max(p.batch_id) AS lb FROM postings p JOIN latest l
    ON p.txn_id = l.txn_id AND p.loaded_at = l.la GROUP BY p.txn_id
),
per_book AS (
  SELECT d.book_id,
    sum(n) AS row_count,
    sum(n - 1) AS repeated_rows,
    sum(CASE WHEN d.loaded_at <> l.la OR d.batch_id <> lb.lb THEN 1 ELSE 0 END) AS superseded_rows
  FROM distinct_rows d JOIN latest l USING (txn_id) JOIN latest_batch lb USING (txn_id)
  GROUP BY d.book_id
),
txns AS (
  SELECT book_id, count(*) AS transactions,
    sum(CASE WHEN nb >= 2 THEN 1 ELSE 0 END) AS restated_transactions
  FROM (SELECT book_id, txn_id, count(DISTINCT batch_id) AS nb FROM postings GROUP BY ALL)
  GROUP BY book_id
),
nulls AS (
  SELECT book_id,
    count(*) FILTER (WHERE xtn_date IS NULL) AS null_date_rows,
    count(*) FILTER (WHERE account IS NULL) AS null_account_rows,
    count(*) FILTER (WHERE commodity IS NULL) AS null_commodity_rows,
    count(*) FILTER (WHERE amount IS NULL) AS null_amount_rows
  FROM current_ledger GROUP BY book_id
)
SELECT p.book_id, CAST(row_count AS BIGINT) AS row_count, CAST(repeated_rows AS BIGINT) AS repeated_rows,
  CAST(superseded_rows AS BIGINT) AS superseded_rows, CAST(transactions AS BIGINT) AS transactions,
  CAST(restated_transactions AS BIGINT) AS restated_transactions,
  CAST(coalesce(null_date_rows, 0) AS BIGINT) AS null_date_rows,
  CAST(coalesce(null_account_rows, 0) AS BIGINT) AS null_account_rows,
  CAST(coalesce(null_commodity_rows, 0) AS BIGINT) AS null_commodity_rows,
  CAST(coalesce(null_amount_rows, 0) AS BIGINT) AS null_amount_rows
FROM per_book p JOIN txns USING (book_id) LEFT JOIN nulls USING (book_id)"""
)

# Transactions of the current ledger that cannot be balanced, with the reason.
TRANSACTION_BALANCE_AUDIT = (
    "WITH "
    + CURRENT_LEDGER
    + """,
per_commodity AS (
  SELECT book_id, txn_id, commodity, sum(amount) AS csum, count(*) AS n, count(amount) AS n_amounts
  FROM current_ledger GROUP BY ALL
),
per_txn AS (
  SELECT book_id, txn_id, sum(n) AS legs, sum(n - n_amounts) AS nulls,
    max(CASE WHEN coalesce(csum, 0) <> 0 THEN 1 ELSE 0 END) AS off,
    count(*) AS groups, count(commodity) AS named, sum(csum) AS imbalance
  FROM per_commodity GROUP BY ALL
)
SELECT book_id, txn_id,
  CASE WHEN nulls >= 2 THEN 'ambiguous' WHEN nulls = 1 THEN 'mixed_commodity' ELSE 'unbalanced' END AS reason,
  CAST(legs AS INTEGER) AS legs, CAST(imbalance AS DECIMAL(28,2)) AS imbalance
FROM per_txn
WHERE NOT ((nulls = 0 AND off = 0) OR (nulls = 1 AND groups = 1 AND named = 1))"""
)

# Legs of balanced transactions, with the single omitted amount filled.
BALANCE_TRANSACTIONS = (
    "WITH "
    + CURRENT_LEDGER
    + """,
per_commodity AS (
  SELECT txn_id, commodity, sum(amount) AS csum, count(*) AS n, count(amount) AS n_amounts
  FROM current_ledger GROUP BY ALL
),
per_txn AS (
  SELECT txn_id, sum(n - n_amounts) AS nulls,
    max(CASE WHEN coalesce(csum, 0) <> 0 THEN 1 ELSE 0 END) AS off,
    count(*) AS groups, count(commodity) AS named, sum(csum) AS total
  FROM per_commodity GROUP BY ALL
)
SELECT c.book_id, c.txn_id, c.leg, c.xtn_date, c.account, c.commodity,
  CAST(CASE WHEN c.amount IS NULL THEN -t.total ELSE c.amount END AS DECIMAL(18,2)) AS amount,
  c.amount IS NULL AS filled
FROM current_ledger c JOIN per_txn t USING (txn_id)
WHERE (t.nulls = 0 AND t.off = 0) OR (t.nulls = 1 AND t.groups = 1 AND t.named = 1)"""
)

# Monthly totals at an instant against now, where they differ.
LATE_RESTATEMENTS = (
    "WITH "
    + CURRENT_LEDGER
    + """,
then_ledger AS (
  SELECT DISTINCT batch_id, book_id, txn_id, leg, xtn_date, checknum, note, account,
         commodity, amount, cleared, tags, loaded_at
  FROM (
    SELECT *, rank() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC, batch_id DESC) AS rk
    FROM postings WHERE loaded_at <= TIMESTAMPTZ '2010-01-01 00:00:00+00'
  ) WHERE rk = 1
),
sides AS (
  SELECT book_id, CAST(date_trunc('month', xtn_date) AS DATE) AS xtn_month, """
    + NORMALIZED_ACCOUNT
    + """ AS account, commodity, amount, 1 AS now_side, 0 AS then_side FROM current_ledger
  UNION ALL
  SELECT book_id, CAST(date_trunc('month', xtn_date) AS DATE) AS xtn_month, """
    + NORMALIZED_ACCOUNT
    + """ AS account, commodity, amount, 0, 1 FROM then_ledger
),
sums AS (
  SELECT book_id, xtn_month, account, commodity,
    CAST(sum(amount) FILTER (WHERE then_side = 1) AS DECIMAL(28,2)) AS amount_as_of,
    CAST(sum(amount) FILTER (WHERE now_side = 1) AS DECIMAL(28,2)) AS amount_now
  FROM sides GROUP BY ALL
)
SELECT *, CAST(coalesce(amount_now, 0) - coalesce(amount_as_of, 0) AS DECIMAL(38,2)) AS change
FROM sums WHERE amount_as_of IS DISTINCT FROM amount_now"""
)

# Balance-sheet Total this month against the latest net-worth total, per book.
NET_WORTH_RECONCILIATION = f"""
WITH bs AS ({BALANCE_SHEET}),
nw AS ({NET_WORTH}),
books AS (SELECT DISTINCT book_id FROM postings),
bs_total AS (SELECT book_id, this_month AS balance_sheet_total FROM bs WHERE account = 'Total'),
nw_last AS (SELECT book_id, arg_max(total, xtn_month) AS net_worth_total FROM nw GROUP BY book_id)
SELECT b.book_id, CAST(balance_sheet_total AS DECIMAL(38,2)) AS balance_sheet_total,
  CAST(net_worth_total AS DECIMAL(38,2)) AS net_worth_total,
  CAST(coalesce(balance_sheet_total, 0) - coalesce(net_worth_total, 0) AS DECIMAL(38,2)) AS difference
FROM books b LEFT JOIN bs_total USING (book_id) LEFT JOIN nw_last USING (book_id)"""

# Each report request's month text resolved to a month start, or invalid.
REPORT_MONTH_RESOLVE = """
WITH t AS (
  SELECT run_id, book_id, regexp_replace(month, '^\\s+|\\s+$', '', 'g') AS m FROM report_runs
),
d AS (
  SELECT run_id, book_id,
    CASE WHEN regexp_full_match(m, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(m, '%Y-%m-%d') END AS ts
  FROM t
)
SELECT run_id, book_id, CAST(date_trunc('month', ts) AS DATE) AS report_month, coalesce(ts IS NOT NULL, false) AS valid
FROM d"""

# Burn, runway and run-out date of every book for every month start in a range.
BURN_HISTORY = (
    BASE
    + """,
per_month AS (
  SELECT book_id, xtn_month,
    sum(CASE WHEN contains(account, 'Expenses') AND NOT contains(account, 'Depreciation')
              AND NOT contains(account, 'Taxes') AND NOT contains(account, 'Interest')
              AND NOT contains(account, 'Travel') THEN amount END) AS spend
  FROM monthly GROUP BY ALL
),
savings AS (
  SELECT book_id, CAST(sum(CASE WHEN contains(account, 'Assets:Savings') THEN amount END) * 100 AS HUGEINT) AS savings_cents
  FROM monthly GROUP BY book_id
),
grid AS (
  SELECT book_id, CAST(m AS DATE) AS report_month
  FROM (SELECT DISTINCT book_id FROM monthly),
       generate_series(TIMESTAMP '2008-01-01', TIMESTAMP '2011-09-01', INTERVAL 1 MONTH) AS g(m)
),
inputs AS (
  SELECT g.book_id, g.report_month,
    CAST(sum(p.spend) * 100 AS HUGEINT) AS spend_cents, CAST(count(p.spend) AS HUGEINT) AS n
  FROM grid g LEFT JOIN per_month p
    ON p.book_id = g.book_id AND p.xtn_month >= CAST(g.report_month - INTERVAL 12 MONTH AS DATE)
   AND p.xtn_month <> g.report_month
  GROUP BY ALL
),
burn AS (
  SELECT i.book_id, i.report_month,
    CASE WHEN n > 0 THEN sign(spend_cents) * ((2 * abs(spend_cents) + n) // (2 * n)) END AS burn_cents,
    CASE WHEN n > 0 AND spend_cents <> 0 AND savings_cents IS NOT NULL THEN
      sign(savings_cents) * sign(spend_cents)
      * ((2 * abs(savings_cents) * n * 10 + abs(spend_cents)) // (2 * abs(spend_cents))) END AS months_tenths
  FROM inputs i JOIN savings s USING (book_id)
)
SELECT book_id, report_month,
  CAST(CAST(burn_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS burn,
  CAST(CAST(months_tenths AS DECIMAL(38,0)) / 10 AS DECIMAL(38,1)) AS months,
  CAST(report_month
       + to_months(CAST(1 + trunc(months_tenths / 10) AS INTEGER))
       + to_days(CAST(trunc((months_tenths - 10 * trunc(months_tenths / 10)) * 3) AS INTEGER)) AS DATE)
    AS drop_dead
FROM burn"""
)

ACCOUNT_ROLLUP = (
    BASE
    + """, parts AS (
  SELECT *, string_split(account, ':') AS p FROM monthly
), cut AS (
  SELECT book_id, xtn_month, commodity, amount, account AS node FROM parts
  UNION ALL
  SELECT book_id, xtn_month, commodity, amount, array_to_string(p[1:i], ':')
  FROM (SELECT *, unnest(range(1, len(p))) AS i FROM parts)
), nodes AS (
  SELECT book_id, xtn_month, commodity, amount,
    CASE WHEN contains(node, '[') AND NOT regexp_matches(node, '\\[.*\\]', 's') THEN node || ']' ELSE node END AS account
  FROM cut
), sums AS (
  SELECT book_id, xtn_month, account, commodity, sum(amount) AS amount FROM nodes GROUP BY ALL
)
SELECT s.book_id, s.xtn_month, s.account, s.commodity,
  CAST(1 + length(s.account) - length(replace(s.account, ':', '')) AS INTEGER) AS depth,
  CAST(s.amount AS DECIMAL(38,2)) AS amount,
  CAST(sum(o.amount) AS DECIMAL(38,2)) AS balance
FROM sums s LEFT JOIN sums o ON o.book_id = s.book_id AND o.account IS NOT DISTINCT FROM s.account
  AND o.commodity IS NOT DISTINCT FROM s.commodity AND o.xtn_month <= s.xtn_month
GROUP BY s.book_id, s.xtn_month, s.account, s.commodity, s.amount"""
)

CLEARED_BALANCE = (
    "WITH "
    + CURRENT_LEDGER
    + """ SELECT book_id, account, commodity,
  CAST(coalesce(sum(amount) FILTER (cleared = '*'), 0) AS DECIMAL(38,2)) AS cleared_balance,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS balance,
  count(*) FILTER (cleared IS DISTINCT FROM '*') AS uncleared_postings,
  max(xtn_date) FILTER (cleared = '*') AS last_cleared
FROM current_ledger GROUP BY ALL"""
)

PAYEE_SPENDING = (
    "WITH "
    + CURRENT_LEDGER
    + """, sums AS (
  SELECT book_id, CAST(date_trunc('month', xtn_date) AS DATE) AS xtn_month, note AS payee, commodity,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS spending
  FROM current_ledger
  WHERE regexp_matches(account, 'expenses', 'i') AND NOT regexp_matches(account, '\\[.*\\]', 's')
  GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY book_id, xtn_month, commodity ORDER BY spending DESC) AS INTEGER) AS spending_rank FROM sums"""
)

ACCOUNT_REGISTER = (
    "WITH "
    + CURRENT_LEDGER
    + """ SELECT book_id, txn_id, leg, xtn_date, note, account, commodity, amount, cleared,
  CASE WHEN xtn_date IS NOT NULL THEN CAST(coalesce(sum(amount) OVER (
    PARTITION BY book_id, account, commodity, xtn_date IS NULL ORDER BY xtn_date, txn_id, leg
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(38,2)) END AS balance
FROM current_ledger"""
)

CARRY_FORWARD_LEDGER = (
    "WITH "
    + CURRENT_LEDGER
    + """, legs AS (
  SELECT book_id, account, commodity, sum(amount) AS amount FROM current_ledger
  WHERE xtn_date < DATE '2010-01-01' AND (contains(lower(account), 'assets') OR contains(lower(account), 'liabilities'))
  GROUP BY ALL HAVING sum(amount) <> 0
), entries AS (
  SELECT * FROM legs
  UNION ALL
  SELECT book_id, 'Equity:Opening Balances', commodity, -sum(amount) FROM legs GROUP BY book_id, commodity HAVING sum(amount) <> 0
)
SELECT book_id, DATE '2010-01-01' AS xtn_date, account, commodity, CAST(amount AS DECIMAL(38,2)) AS amount FROM entries"""
)

# Burn per book, commodity and month start, from months up to that one only.
POINT_IN_TIME_BURN = (
    BASE
    + """,
grid AS (
  SELECT book_id, commodity, CAST(m AS DATE) AS report_month
  FROM (SELECT DISTINCT book_id, commodity FROM monthly),
       generate_series(TIMESTAMP '2008-01-01', TIMESTAMP '2011-09-01', INTERVAL 1 MONTH) AS g(m)
),
per_month AS (
  SELECT book_id, commodity, xtn_month,
    sum(CASE WHEN contains(account, 'Expenses') AND NOT contains(account, 'Depreciation')
              AND NOT contains(account, 'Taxes') AND NOT contains(account, 'Interest')
              AND NOT contains(account, 'Travel') THEN amount END) AS spend,
    sum(CASE WHEN contains(account, 'Assets:Savings') THEN amount END) AS savings
  FROM monthly GROUP BY ALL
),
inputs AS (
  SELECT g.book_id, g.commodity, g.report_month,
    CAST(sum(spend) FILTER (xtn_month >= report_month - INTERVAL 12 MONTH AND xtn_month < report_month) * 100 AS HUGEINT) AS spend_cents,
    CAST(count(spend) FILTER (xtn_month >= report_month - INTERVAL 12 MONTH AND xtn_month < report_month) AS HUGEINT) AS n,
    CAST(sum(savings) * 100 AS HUGEINT) AS savings_cents
  FROM grid g LEFT JOIN per_month p ON p.book_id = g.book_id AND p.commodity IS NOT DISTINCT FROM g.commodity
    AND p.xtn_month <= g.report_month
  GROUP BY ALL
),
burn AS (
  SELECT *,
    CASE WHEN n > 0 THEN sign(spend_cents) * ((2 * abs(spend_cents) + n) // (2 * n)) END AS burn_cents,
    CASE WHEN n > 0 AND spend_cents <> 0 AND savings_cents IS NOT NULL THEN
      sign(savings_cents) * sign(spend_cents)
      * ((2 * abs(savings_cents) * n * 10 + abs(spend_cents)) // (2 * abs(spend_cents))) END AS months_tenths
  FROM inputs
)
SELECT book_id, commodity, report_month,
  CAST(CAST(burn_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS burn,
  CAST(CAST(savings_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS savings,
  CAST(CAST(months_tenths AS DECIMAL(38,0)) / 10 AS DECIMAL(38,1)) AS months,
  CAST(report_month
       + to_months(CAST(1 + trunc(months_tenths / 10) AS INTEGER))
       + to_days(CAST(trunc((months_tenths - 10 * trunc(months_tenths / 10)) * 3) AS INTEGER)) AS DATE)
    AS drop_dead
FROM burn"""
)
