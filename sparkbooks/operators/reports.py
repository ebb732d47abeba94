"""Statements and burn-rate reports over monthly totals.

All reports take ``keys`` (the book columns) and a report month ``M`` that
is either a literal (folded into the plan as constants) or a column, so a
batch of requests for many books and months runs as one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbooks.config import (
    BALANCE_SHEET_FILTER,
    DEFAULT_BURN,
    DEFAULT_PERIODS,
    INCOME_STATEMENT_FILTER,
    NET_WORTH_FILTER,
    REPORT_AMOUNT_TYPE,
    AccountFilter,
    BurnSettings,
    Periods,
)
from sparkbooks.functions.columns import account_matches, is_virtual, month_start, run_out_date, to_column

Month = Column | str


def _zero() -> Column:
    return F.lit(0).cast(REPORT_AMOUNT_TYPE)


def _period_sums(month: Column, cumulative: bool, periods: Periods) -> list[Column]:
    sums = []
    for name, back in zip(periods.names, periods.months_back):
        p = F.add_months(month, -back) if back else month
        cond = F.col("xtn_month") <= p if cumulative else F.col("xtn_month") == p
        sums.append(F.coalesce(F.sum(F.when(cond, F.col("amount"))), _zero()).cast(REPORT_AMOUNT_TYPE).alias(name))
    return sums


def compare_periods(
    monthly: DataFrame,
    month: Month,
    cumulative: bool = False,
    keys: Sequence[str] = ("book_id",),
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Per keys, account and commodity: flow in, or balance through, each period.

    ``cumulative=False`` sums exactly each comparison month (flows);
    ``cumulative=True`` sums every month up to it (balances). No filter and
    no total row; null accounts and commodities form their own rows.
    """
    m = to_column(month)
    return monthly.groupBy(*keys, "account", "commodity").agg(*_period_sums(m, cumulative, periods))


def statement(
    monthly: DataFrame,
    month: Month,
    flt: AccountFilter,
    cumulative: bool,
    keys: Sequence[str] = ("book_id",),
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Filtered per-account comparison with a ``Total`` row per book.

    Account rows and the total come from one scan through grouping sets.
    Rows whose periods are all zero are dropped, the total included.
    """
    m = to_column(month)
    kept = monthly.where(account_matches(F.col("account"), F.col("commodity"), flt))
    grouped = kept.groupingSets([[*keys, "account"], list(keys)], *keys, "account").agg(
        *_period_sums(m, cumulative, periods), F.grouping("account").alias("_is_total")
    )
    nonzero = None
    for name in periods.names:
        c = F.col(name) != _zero()
        nonzero = c if nonzero is None else nonzero | c
    return grouped.where(nonzero).select(
        *keys,
        F.when(F.col("_is_total") == 1, F.lit("Total")).otherwise(F.col("account")).alias("account"),
        *periods.names,
    )


def income_statement(
    monthly: DataFrame,
    month: Month,
    keys: Sequence[str] = ("book_id",),
    flt: AccountFilter = INCOME_STATEMENT_FILTER,
) -> DataFrame:
    """Each income, expense and liability account's flow in five months."""
    return statement(monthly, month, flt, cumulative=False, keys=keys)


def balance_sheet(
    monthly: DataFrame,
    month: Month,
    keys: Sequence[str] = ("book_id",),
    flt: AccountFilter = BALANCE_SHEET_FILTER,
) -> DataFrame:
    """Each asset and liability account's balance at five month ends."""
    return statement(monthly, month, flt, cumulative=True, keys=keys)


def net_worth(
    monthly: DataFrame,
    month: Month,
    keys: Sequence[str] = ("book_id",),
    flt: AccountFilter = NET_WORTH_FILTER,
) -> DataFrame:
    """Running net worth for every month with a kept posting, up to M.

    Reads enriched postings or monthly totals alike. The running sum is a
    window per book over at most one row per month, after aggregation.
    """
    m = to_column(month)
    kept = monthly.where(
        account_matches(F.col("account"), F.col("commodity"), flt)
        & F.col("xtn_month").isNotNull()
        & (F.col("xtn_month") <= m)
    )
    per_month = kept.groupBy(*keys, "xtn_month").agg(F.sum("amount").alias("amount"))
    w = Window.partitionBy(*keys).orderBy("xtn_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(*keys, "xtn_month", F.sum("amount").over(w).cast(REPORT_AMOUNT_TYPE).alias("total"))


def trial_balance(enriched: DataFrame, as_of: Month, keys: Sequence[str] = ("book_id",)) -> DataFrame:
    """Every account's balance per commodity from dated postings up to a date."""
    d = to_column(as_of)
    dated = enriched.where(F.col("xtn_date").isNotNull() & (F.col("xtn_date") <= d))
    return dated.groupBy(*keys, "account", "commodity").agg(
        F.sum("amount").cast(REPORT_AMOUNT_TYPE).alias("balance")
    )


def book_balance_check(ledger: DataFrame, keys: Sequence[str] = ("book_id",)) -> DataFrame:
    """Books whose amounts in some commodity do not sum to zero."""
    totals = ledger.groupBy(*keys, "commodity").agg(F.sum("amount").cast(REPORT_AMOUNT_TYPE).alias("total"))
    return totals.where(F.col("total") != _zero())


def monthly_reports(
    monthly: DataFrame, month: Month | None = None, keys: Sequence[str] = ("book_id",)
) -> dict[str, DataFrame]:
    """The four reports of one month (by default the current one), each lazy.

    All four read the same monthly totals; pass a stored or cached table
    when they are written together.
    """
    m = F.trunc(F.current_date(), "month") if month is None else to_column(month)
    return {
        "income_statement": income_statement(monthly, m, keys),
        "balance_sheet": balance_sheet(monthly, m, keys),
        "net_worth": net_worth(monthly, m, keys),
        "burn_report": burn_report(monthly, m, keys),
    }


# ---------------------------------------------------------------- burn rate


def burn_inputs(
    monthly: DataFrame,
    month: Month,
    keys: Sequence[str] = ("book_id",),
    settings: BurnSettings = DEFAULT_BURN,
) -> DataFrame:
    """Per book: total and count of monthly spending in the burn window, and savings.

    One row for every book present in the input, whether or not it has
    spending or savings. ``spend_total / spend_months`` is the exact burn.
    Savings span all dates, months after M included; burn counts months
    from M minus the lookback, except M itself, months after M included.
    With ``settings.point_in_time`` nothing after M counts. Add the commodity
    to ``keys`` to keep currencies apart.
    """
    m = to_column(month)
    in_window = (F.col("xtn_month") >= F.add_months(m, -settings.lookback_months)) & (F.col("xtn_month") != m)
    spend = account_matches(F.col("account"), F.col("commodity"), settings.burn_filter) & in_window
    saving = account_matches(F.col("account"), F.col("commodity"), settings.savings_filter)
    if settings.point_in_time:
        spend, saving = spend & (F.col("xtn_month") < m), saving & (F.col("xtn_month") <= m)
    per_month = monthly.groupBy(*keys, "xtn_month").agg(
        F.sum(F.when(spend, F.col("amount"))).alias("spend"),
        F.sum(F.when(saving, F.col("amount"))).alias("savings"),
    )
    return per_month.groupBy(*keys).agg(
        F.sum("spend").cast("decimal(28,2)").alias("spend_total"),
        F.count("spend").alias("spend_months"),
        F.sum("savings").cast(REPORT_AMOUNT_TYPE).alias("savings"),
    )


def exact_burn(total: Column, months: Column, scale: int) -> Column:
    """Average monthly spending rounded half up to ``scale`` decimals.

    The division keeps 12 decimals before rounding, which is exact for the
    small month counts of a burn window.
    """
    ratio = total.cast("decimal(28,2)") / months.cast("decimal(10,0)")
    return F.round(F.when(months > 0, ratio), scale).cast(f"decimal(38,{scale})")


def runway_months(savings: Column, total: Column, months: Column) -> Column:
    """Savings divided by the exact burn (savings * months / total), to 1 decimal.

    Null when savings or burn is null, or burn is zero.
    """
    num = (savings * months).cast("decimal(24,2)")
    den = total.cast("decimal(22,2)")
    ratio = F.when((months > 0) & (den != 0), num / den)
    return F.round(ratio, 1).cast("decimal(38,1)")


def current_burn(
    monthly: DataFrame, month: Month, keys: Sequence[str] = ("book_id",), settings: BurnSettings = DEFAULT_BURN
) -> DataFrame:
    """Average monthly spending over the year before M, to 6 decimals."""
    inputs = burn_inputs(monthly, month, keys, settings)
    return inputs.select(*keys, exact_burn(F.col("spend_total"), F.col("spend_months"), 6).alias("burn"))


def months_at_current_burn(
    monthly: DataFrame, month: Month, keys: Sequence[str] = ("book_id",), settings: BurnSettings = DEFAULT_BURN
) -> DataFrame:
    """How many months savings last at the current burn, to 1 decimal."""
    inputs = burn_inputs(monthly, month, keys, settings)
    return inputs.select(
        *keys, runway_months(F.col("savings"), F.col("spend_total"), F.col("spend_months")).alias("months")
    )


def savings_balance(monthly: DataFrame, keys: Sequence[str] = ("book_id",)) -> DataFrame:
    """The all-time savings balance per book; null with no savings amount."""
    saving = account_matches(F.col("account"), F.col("commodity"), DEFAULT_BURN.savings_filter)
    return monthly.groupBy(*keys).agg(
        F.sum(F.when(saving, F.col("amount"))).cast(REPORT_AMOUNT_TYPE).alias("savings")
    )


def burn_columns(
    inputs: DataFrame,
    month: Column,
    keys: Sequence[str],
    settings: BurnSettings = DEFAULT_BURN,
) -> DataFrame:
    """burn (2 decimals), months (1 decimal) and drop_dead from burn inputs."""
    months = runway_months(F.col("savings"), F.col("spend_total"), F.col("spend_months"))
    return inputs.select(
        *keys,
        exact_burn(F.col("spend_total"), F.col("spend_months"), 2).alias("burn"),
        months.alias("months"),
        run_out_date(month, months, settings.days_per_month).alias("drop_dead"),
    )


def burn_report(
    monthly: DataFrame, month: Month, keys: Sequence[str] = ("book_id",), settings: BurnSettings = DEFAULT_BURN
) -> DataFrame:
    """Burn, runway in months and the date savings run out, per book."""
    m = to_column(month)
    return burn_columns(burn_inputs(monthly, m, keys, settings), m, keys, settings)


def burn_months(monthly: DataFrame, keys: Sequence[str] = ("book_id",), settings: BurnSettings = DEFAULT_BURN) -> DataFrame:
    """Per book and month: spending under the burn filter and savings.

    One small row per book and month; every burn figure for any report
    month derives from it.
    """
    spend_filter = account_matches(F.col("account"), F.col("commodity"), settings.burn_filter)
    save_filter = account_matches(F.col("account"), F.col("commodity"), settings.savings_filter)
    return monthly.groupBy(*keys, "xtn_month").agg(
        F.sum(F.when(spend_filter, F.col("amount"))).cast("decimal(28,2)").alias("spend"),
        F.sum(F.when(save_filter, F.col("amount"))).cast(REPORT_AMOUNT_TYPE).alias("savings"),
    )


def burn_series(
    monthly: DataFrame | None,
    requests: DataFrame,
    keys: Sequence[str] = ("book_id",),
    month_col: str = "report_month",
    settings: BurnSettings = DEFAULT_BURN,
    per_month: DataFrame | None = None,
) -> DataFrame:
    """Burn inputs for many report months per book at once.

    ``requests`` holds ``keys`` and ``month_col``; ``per_month`` may be a
    stored ``burn_months`` table. Each request adds three probe rows, at M
    minus the lookback, at M and at the month after M. One window per book,
    ordered by month descending, gives the spending from any month onward
    (a suffix sum); the burn window is the suffix from M minus the lookback
    less M's own month, which is the suffix at M less the suffix after M.
    Savings are a sum over the book. Work is linear in the rows of each
    book: no join and no pairing of report months with spending months.
    """
    per_month = burn_months(monthly, keys, settings) if per_month is None else per_month
    req = requests.select(*keys, month_col).distinct()
    data = per_month.select(
        *keys,
        "xtn_month",
        "spend",
        "savings",
        F.lit(None).cast("date").alias(month_col),
        F.lit(None).cast("int").alias("probe"),
    )
    offsets = F.array(
        *[
            F.struct(F.lit(i).alias("probe"), F.add_months(F.col(month_col), back).alias("xtn_month"))
            for i, back in enumerate((-settings.lookback_months, 0, 1))
        ]
    )
    probes = req.select(*keys, month_col, F.explode(offsets).alias("p")).select(
        *keys,
        "p.xtn_month",
        F.lit(None).cast("decimal(28,2)").alias("spend"),
        F.lit(None).cast(REPORT_AMOUNT_TYPE).alias("savings"),
        month_col,
        "p.probe",
    )
    by_book = Window.partitionBy(*keys)
    suffix = by_book.orderBy(F.col("xtn_month").desc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    valued = data.unionByName(probes).select(
        *keys,
        month_col,
        "probe",
        F.coalesce(F.sum("spend").over(suffix), F.lit(0)).alias("total"),
        F.count("spend").over(suffix).alias("months"),
        F.sum("savings").over(by_book).alias("savings"),
    ).where(F.col("probe").isNotNull())

    def at(probe: int, col: str) -> Column:
        return F.max(F.when(F.col("probe") == probe, F.col(col)))

    per_request = valued.groupBy(*keys, month_col).agg(
        (at(0, "total") - (at(1, "total") - at(2, "total"))).alias("spend_total"),
        (at(0, "months") - (at(1, "months") - at(2, "months"))).alias("spend_months"),
        F.max("savings").alias("savings"),
    )
    return per_request.select(
        *keys,
        month_col,
        F.col("spend_total").cast("decimal(28,2)").alias("spend_total"),
        F.col("spend_months").cast("long").alias("spend_months"),
        F.col("savings").cast(REPORT_AMOUNT_TYPE).alias("savings"),
    )


def point_in_time_burn(
    per_month: DataFrame,
    first_month: Month,
    last_month: Month,
    keys: Sequence[str] = ("book_id", "commodity"),
    settings: BurnSettings = DEFAULT_BURN,
) -> DataFrame:
    """Burn, savings, runway and run-out date for every month of a range, from data up to that month.

    ``per_month`` is a stored ``burn_months`` table with the same ``keys``. The
    report months are added to it as rows, and one window per key reads the
    lookback and the savings so far; a key has at most one row per month and
    one per report month.
    """
    months = F.sequence(to_column(first_month), to_column(last_month), F.expr("interval 1 month"))
    asked = per_month.select(*keys).distinct().select(*keys, F.explode(months).alias("xtn_month"), F.lit(True).alias("_asked"))
    rows = per_month.where(F.col("xtn_month").isNotNull()).unionByName(asked, allowMissingColumns=True)
    by_month = Window.partitionBy(*keys).orderBy(F.year("xtn_month") * 12 + F.month("xtn_month"))
    lookback = by_month.rangeBetween(-settings.lookback_months, -1)
    inputs = rows.select(
        *keys,
        F.col("xtn_month").alias("report_month"),
        "_asked",
        F.sum("spend").over(lookback).cast("decimal(28,2)").alias("spend_total"),
        F.count("spend").over(lookback).alias("spend_months"),
        F.sum("savings").over(by_month.rangeBetween(Window.unboundedPreceding, 0)).cast(REPORT_AMOUNT_TYPE).alias("savings"),
    ).where("_asked")
    burn = burn_columns(inputs, F.col("report_month"), (*keys, "report_month", "savings"), settings)
    return burn.select(*keys, "report_month", "burn", "savings", "months", "drop_dead")


def net_worth_forecast(
    recorded: DataFrame,
    projected: DataFrame,
    books: DataFrame,
    month: Month,
    months: int = 12,
    keys: Sequence[str] = ("book_id",),
    flt: AccountFilter = NET_WORTH_FILTER,
) -> DataFrame:
    """Net worth of ``books`` in the months from M on: recorded before M, projected from M.

    Both inputs are monthly totals. What was recorded before M counts as the
    month before it, so one running sum per book gives the forecast.
    """
    m = to_column(month)
    kept = account_matches(F.col("account"), F.col("commodity"), flt)
    opening = recorded.where(kept & (F.col("xtn_month") < m)).join(books, list(keys), "left_semi")
    coming = projected.where(kept & F.col("xtn_month").between(m, F.add_months(m, months - 1)))
    idle = books.select(*keys, F.explode(F.sequence(m, F.add_months(m, months - 1), F.expr("interval 1 month"))).alias("xtn_month"))
    changes = (
        opening.select(*keys, F.add_months(m, -1).alias("xtn_month"), "amount")
        .unionByName(coming.select(*keys, "xtn_month", "amount"))
        .unionByName(idle.withColumn("amount", _zero()))
    )
    sums = changes.groupBy(*keys, "xtn_month").agg(F.sum("amount").cast(REPORT_AMOUNT_TYPE).alias("projected_change"))
    so_far = Window.partitionBy(*keys).orderBy("xtn_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("projected_change").over(so_far).cast(REPORT_AMOUNT_TYPE)
    return sums.withColumn("net_worth", total).where(F.col("xtn_month") >= m)


# ------------------------------------------------------- many report months


def period_probes(
    requests: DataFrame, keys: Sequence[str], month_col: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """One row per request and comparison period: its index and month."""
    items = F.array(
        *[
            F.struct(F.lit(i).alias("period"), F.add_months(F.col(month_col), -back).alias("period_month"))
            for i, back in enumerate(periods.months_back)
        ]
    )
    return requests.select(*keys, month_col, F.explode(items).alias("q")).select(
        *keys, month_col, "q.period", "q.period_month"
    )


def balances_at(monthly: DataFrame, months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each account's balance at the months asked for its book.

    ``months`` holds ``keys`` and ``period_month``. The months asked for are
    added to each account's totals as rows without an amount, and one running
    sum per account gives them their balance. The work follows the totals and
    the balances returned, not the length of the calendar.
    """
    per_month = (
        monthly.where(F.col("xtn_month").isNotNull())
        .groupBy(*keys, "account", "xtn_month")
        .agg(F.sum("amount").alias("amount"))
    )
    asked = (
        per_month.select(*keys, "account")
        .distinct()
        .join(months.select(*keys, F.col("period_month").alias("xtn_month")).distinct(), list(keys))
        .withColumn("_asked", F.lit(True))
    )
    so_far = Window.partitionBy(*keys, "account").orderBy("xtn_month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum("amount").over(so_far)
    return (
        per_month.unionByName(asked, allowMissingColumns=True)
        .select(*keys, "account", F.col("xtn_month").alias("period_month"), balance.alias("amount"), "_asked")
        .where("_asked")
        .drop("_asked")
    )


def statements_for_requests(
    monthly: DataFrame,
    requests: DataFrame,
    flt: AccountFilter,
    cumulative: bool,
    keys: Sequence[str] = ("book_id",),
    month_col: str = "report_month",
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """A statement (as ``statement``) for every (keys, month_col) request.

    Flows join each request's period months to the monthly totals;
    balances join them to the balances at those months. Each request touches
    only the rows of its five periods.
    """
    kept = monthly.where(account_matches(F.col("account"), F.col("commodity"), flt))
    probes = period_probes(requests.select(*keys, month_col).distinct(), keys, month_col, periods)
    if cumulative:
        values = balances_at(kept, probes, keys)
    else:
        values = kept.select(*keys, "account", F.col("xtn_month").alias("period_month"), "amount")
    joined = values.join(probes, [*keys, "period_month"])
    all_keys = [*keys, month_col]
    sums = [
        F.coalesce(F.sum(F.when(F.col("period") == i, F.col("amount"))), _zero()).cast(REPORT_AMOUNT_TYPE).alias(name)
        for i, name in enumerate(periods.names)
    ]
    grouped = joined.groupingSets([[*all_keys, "account"], all_keys], *all_keys, "account").agg(
        *sums, F.grouping("account").alias("_is_total")
    )
    nonzero = None
    for name in periods.names:
        c = F.col(name) != _zero()
        nonzero = c if nonzero is None else nonzero | c
    return grouped.where(nonzero).select(
        *all_keys,
        F.when(F.col("_is_total") == 1, F.lit("Total")).otherwise(F.col("account")).alias("account"),
        *periods.names,
    )


def net_worth_for_requests(
    monthly: DataFrame,
    requests: DataFrame,
    keys: Sequence[str] = ("book_id",),
    month_col: str = "report_month",
    flt: AccountFilter = NET_WORTH_FILTER,
) -> DataFrame:
    """The net-worth series up to each requested month.

    Running totals do not depend on the report month, so each book's
    series is computed once and cut at every requested month; the join
    emits exactly the output rows.
    """
    kept = monthly.where(
        account_matches(F.col("account"), F.col("commodity"), flt) & F.col("xtn_month").isNotNull()
    )
    per_month = kept.groupBy(*keys, "xtn_month").agg(F.sum("amount").alias("amount"))
    w = Window.partitionBy(*keys).orderBy("xtn_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = per_month.select(*keys, "xtn_month", F.sum("amount").over(w).cast(REPORT_AMOUNT_TYPE).alias("total"))
    req = requests.select(*keys, month_col).distinct()
    return series.join(req, list(keys)).where(F.col("xtn_month") <= F.col(month_col)).select(
        *keys, month_col, "xtn_month", "total"
    )


def account_nodes(account: Column) -> Column:
    """An account's text and its parents: the text before each colon.

    The parent of a virtual account stays virtual: ``[Assets:Budget]`` has
    the parent ``[Assets]``. A null account is a node without parents.
    """
    parts = F.split(account, ":")
    cut = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda _, i: F.array_join(F.slice(parts, F.lit(1), i + 1), ":"))
    closed = F.transform(cut, lambda p: F.when(p.contains("[") & ~is_virtual(p), F.concat(p, F.lit("]"))).otherwise(p))
    return F.when(account.isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.array_append(closed, account))


def account_rollup(monthly: DataFrame, keys: Sequence[str] = ("book_id",)) -> DataFrame:
    """Monthly totals summed up the account tree, with running balances.

    ``depth`` is 1 for top accounts and null for the null account. Months
    that are null have no balance and add to none.
    """
    node = ("account", "commodity")
    nodes = monthly.select(*keys, "xtn_month", F.explode(account_nodes(F.col("account"))).alias("account"), "commodity", "amount")
    sums = nodes.groupBy(*keys, "xtn_month", *node).agg(F.sum("amount").cast(REPORT_AMOUNT_TYPE).alias("amount"))
    so_far = Window.partitionBy(*keys, *node).orderBy("xtn_month").rowsBetween(Window.unboundedPreceding, 0)
    dated = F.col("xtn_month").isNotNull()
    balance = F.when(dated, F.sum(F.when(dated, F.col("amount"))).over(so_far)).cast(REPORT_AMOUNT_TYPE)
    depth = F.size(F.split("account", ":"))
    return sums.select(*keys, "xtn_month", *node, F.when(F.col("account").isNotNull(), depth).alias("depth"), "amount", balance.alias("balance"))


def cleared_balance(ledger: DataFrame, keys: Sequence[str] = ("book_id",)) -> DataFrame:
    """Per account and commodity: cleared and full balance, uncleared postings and the last cleared date."""
    cleared = F.coalesce(F.col("cleared") == "*", F.lit(False))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(REPORT_AMOUNT_TYPE)
    return ledger.groupBy(*keys, "account", "commodity").agg(
        total(F.when(cleared, F.col("amount"))).alias("cleared_balance"),
        total(F.col("amount")).alias("balance"),
        F.count(F.when(~cleared, 1)).alias("uncleared_postings"),
        F.max(F.when(cleared, F.col("xtn_date"))).alias("last_cleared"),
    )


def payee_spending(ledger: DataFrame, keys: Sequence[str] = ("book_id",)) -> DataFrame:
    """Spending on expense accounts per month, payee and commodity, ranked within the month.

    Virtual budget accounts spend nothing and are left out; refunds lower
    the spending of their payee. Ranks are given after adding up.
    """
    spent = ledger.where(F.col("account").rlike("(?i)expenses") & ~is_virtual(F.col("account")))
    sums = spent.groupBy(*keys, month_start(F.col("xtn_date")).alias("xtn_month"), F.col("note").alias("payee"), "commodity").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(REPORT_AMOUNT_TYPE).alias("spending")
    )
    order = Window.partitionBy(*keys, "xtn_month", "commodity").orderBy(F.desc("spending"))
    return sums.withColumn("spending_rank", F.rank().over(order))
