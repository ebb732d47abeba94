"""Periods of steady monthly spending."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbooks.config import BURN_FILTER, REPORT_AMOUNT_TYPE, AccountFilter
from sparkbooks.functions.columns import account_matches

#: Burn accounts in dollars.
SPENDING_FILTER = replace(BURN_FILTER, commodity="$")


def split_levels(series: np.ndarray) -> list[list[int]]:
    """Where the periods of each row of ``series`` start, for the cheapest split.

    A split costs the squared distances from each period's average, plus
    2 ln(n) v per period, where v is half the average squared step between
    neighbours. Of equally cheap splits one with the fewest periods is taken.
    All rows are solved together, one column after another.
    """
    rows, n = series.shape
    series = series - series.mean(axis=1, keepdims=True)
    noise = (np.diff(series, axis=1) ** 2).mean(axis=1) / 2 if n > 1 else np.zeros(rows)
    fee = 2 * np.log(n) * noise
    zero = np.zeros((rows, 1))
    sums, squares = (np.hstack([zero, np.cumsum(a, axis=1)]) for a in (series, series**2))
    cost, periods = np.zeros((rows, n + 1)), np.zeros((rows, n + 1), np.int64)
    last = np.zeros((rows, n + 1), np.int64)
    every = np.arange(rows)
    for end in range(1, n + 1):
        length = end - np.arange(end)
        spread = squares[:, [end]] - squares[:, :end] - (sums[:, [end]] - sums[:, :end]) ** 2 / length
        total = cost[:, :end] + np.maximum(spread, 0) + fee[:, None]
        cheapest = total.min(axis=1, keepdims=True)
        # Sums of squares are only this exact; what differs by less is a tie.
        tie = total <= cheapest + 1e-9 * (fee[:, None] + 1e-3)
        start = np.where(tie, periods[:, :end], n + 1).argmin(axis=1)
        cost[:, end], periods[:, end], last[:, end] = total[every, start], periods[every, start] + 1, start
    out = []
    for row in last.tolist():
        starts, end = [], n
        while end:
            end = row[end]
            starts.append(end)
        out.append(starts[::-1])
    return out


def spending_levels(
    monthly: DataFrame, first: dt.date, last: dt.date, keys: Sequence[str] = ("book_id",), flt: AccountFilter = SPENDING_FILTER
) -> DataFrame:
    """Split each book's months from ``first`` to ``last`` into periods of steady spending.

    Every book of ``monthly`` has at least one period; months without spending
    count as zero. Returns keys, from_month, to_month and the period's average
    month. A book's series has one number per month, so a busy book is no more
    work than others once its postings are summed.
    """
    n = (last.year - first.year) * 12 + last.month - first.month + 1
    number = F.months_between("xtn_month", F.lit(first)).cast("int")
    spent = F.when(account_matches(F.col("account"), F.col("commodity"), flt), F.col("amount"))
    per_month = monthly.groupBy(*keys, number.alias("i")).agg(F.coalesce(F.sum(spent), F.lit(0)).alias("amount"))
    known = F.when(F.col("i").between(0, n - 1), F.struct("i", "amount"))
    found = F.map_from_entries(F.collect_list(known))
    books = per_month.groupBy(*keys).agg(found.alias("found"))
    series = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.col("found")[i], F.lit(0).cast("decimal(38,2)")))

    @F.arrow_udf("array<int>")
    def starts(values: pa.Array) -> pa.Array:
        return pa.array(split_levels(values.flatten().to_numpy().reshape(len(values), n)), pa.list_(pa.int32()))

    # The list of starts ends with the month after the last, so each start has a successor.
    split = books.select(*keys, series.alias("series")).withColumn("starts", starts(F.col("series").cast("array<double>")))
    split = split.withColumn("starts", F.concat("starts", F.array(F.lit(n))))
    periods = split.select(*keys, "series", "starts", F.posexplode(F.slice("starts", 1, F.size("starts") - 1)).alias("p", "start"))
    periods = periods.withColumn("after", F.col("starts")[F.col("p") + 1])
    months = F.slice("series", F.col("start") + 1, F.col("after") - F.col("start"))
    total = F.aggregate(months, F.lit(0).cast("decimal(38,2)"), lambda a, b: (a + b).cast("decimal(38,2)"))
    level = F.round(total.try_cast("decimal(28,2)") / (F.col("after") - F.col("start")).cast("decimal(5,0)"), 2)
    return periods.select(
        *keys,
        F.add_months(F.lit(first), F.col("start")).alias("from_month"),
        F.add_months(F.lit(first), F.col("after") - 1).alias("to_month"),
        level.cast(REPORT_AMOUNT_TYPE).alias("level"),
    )
