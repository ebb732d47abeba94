"""Amounts far outside what an account has seen before, from stored quantile sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbooks.config import REPORT_AMOUNT_TYPE
from sparkbooks.functions.columns import is_virtual

SERIES = ("book_id", "account", "commodity")

#: Items that a sketch keeps at most per level; its quartiles are then off in rank by under half a percent.
SKETCH_SIZE = 800

#: With fewer earlier amounts nothing is unusual.
FEWEST_AMOUNTS = 20

#: How many times the distance between the quartiles an amount may lie beyond them.
REACH = 3


def delivered_amounts(postings: DataFrame) -> DataFrame:
    """Delivered income and expense postings, copies once, with the month they were loaded in (UTC)."""
    account = F.col("account")
    kept = postings.where(account.rlike("(?i)income|expenses") & ~is_virtual(account) & F.col("amount").isNotNull())
    day = F.date_from_unix_date(F.expr("cast(unix_micros(loaded_at) div 86400000000 as int)"))
    rows = kept.select("batch_id", "txn_id", "leg", *SERIES, "amount", F.trunc(day, "month").alias("loaded_month"))
    return rows.dropDuplicates(["batch_id", "txn_id", "leg"])


def summarise(amounts: DataFrame) -> DataFrame:
    """One quantile sketch of the amounts, in cents, per account and month of loading. Sketches combine before the shuffle."""
    cents = (F.col("amount") * 100).cast("bigint")
    return amounts.groupBy(*SERIES, "loaded_month").agg(
        F.kll_sketch_agg_bigint(cents, F.lit(SKETCH_SIZE)).alias("sketch"), F.count(F.lit(1)).alias("n")
    )


def merged(summaries: DataFrame) -> DataFrame:
    """One summary per account out of those of several months, as of the last one."""
    return summaries.groupBy(*SERIES).agg(
        F.max("loaded_month").alias("loaded_month"), F.kll_merge_agg_bigint("sketch").alias("sketch"), F.sum("n").alias("n")
    )


def usual_ranges(summaries: DataFrame) -> DataFrame:
    """Per account and month, the range of usual amounts by all months before it; none without enough of them."""
    earlier = Window.partitionBy(*SERIES).orderBy("loaded_month").rowsBetween(Window.unboundedPreceding, -1)
    history = summaries.select(
        *SERIES, "loaded_month", F.sum("n").over(earlier).alias("seen"), F.kll_merge_agg_bigint("sketch").over(earlier).alias("history")
    ).where(F.col("seen") >= FEWEST_AMOUNTS)

    def quartile(rank: float):
        found = F.when(F.col("seen") >= FEWEST_AMOUNTS, F.kll_sketch_get_quantile_bigint("history", F.lit(rank)))
        return (found.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(2,2)")).cast("decimal(22,2)")

    ranges = history.select(*SERIES, "loaded_month", quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    reach = REACH * (F.col("q3") - F.col("q1"))
    return ranges.select(
        *SERIES,
        "loaded_month",
        (F.col("q1") - reach).cast(REPORT_AMOUNT_TYPE).alias("lower"),
        (F.col("q3") + reach).cast(REPORT_AMOUNT_TYPE).alias("upper"),
    )


def flag_unusual(amounts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Amounts outside the usual range of their account at their month of loading."""
    limits = ranges.withColumnsRenamed({c: f"_{c}" for c in (*SERIES, "loaded_month")})
    same = F.col("loaded_month") == F.col("_loaded_month")
    for c in SERIES:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    beyond = (F.col("amount") < F.col("lower")) | (F.col("amount") > F.col("upper"))
    return amounts.join(limits, same & beyond).select("batch_id", "book_id", "txn_id", "leg", "account", "commodity", "amount", "lower", "upper")
