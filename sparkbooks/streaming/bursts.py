"""Bursts of purchases on an expense account, kept current as postings arrive.

Each micro-batch stores, per posting, the delivery it came in and the purchase
in it, without exchanging any rows. Bursts are read from all batches so far: of
a transaction that came more than once the earliest delivery counts, even if its
postings came in several batches, and a purchase may start, extend or join
bursts however late it arrives, so no watermark drops any.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkbooks.config import REPORT_AMOUNT_TYPE
from sparkbooks.functions.columns import is_virtual
from sparkbooks.sinks import commits

#: Folders of earlier batches that are read side by side before they are joined into one.
MOST_FOLDERS = 16

SERIES = ("book_id", "account", "commodity")


def delivered(postings: DataFrame) -> DataFrame:
    """Per posting its transaction and delivery, with the purchase in it.

    Postings that are no purchase keep nulls there: an earlier delivery
    counts even if it has no purchase.
    """
    account = F.col("account")
    bought = account.rlike("(?i)expenses") & ~is_virtual(account) & F.col("xtn_date").isNotNull() & (F.col("amount") > 0)
    purchase = [F.when(F.col("_bought"), F.col(c)).alias(c) for c in ("leg", *SERIES, "xtn_date", "amount")]
    return postings.withColumn("_bought", bought).select("txn_id", "loaded_at", "batch_id", *purchase)


def earliest(stored: DataFrame) -> DataFrame:
    """The stored rows of each transaction's earliest delivery, copies once."""
    so_far = Window.partitionBy("txn_id").orderBy("loaded_at", "batch_id").rowsBetween(Window.unboundedPreceding, 0)
    loaded_at, batch_id = (F.first(c).over(so_far).eqNullSafe(F.col(c)) for c in ("loaded_at", "batch_id"))
    return stored.withColumn("_first", loaded_at & batch_id).where("_first").drop("_first").distinct()


def start_bursts(spark: SparkSession, postings: DataFrame, state: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Store the purchases of a posting stream under ``state``; a replayed batch is stored once."""

    def store(batch: DataFrame, epoch: int) -> None:
        log = f"{state}/_commits"
        if commits.find(spark, log, epoch):
            return
        last = commits.latest(spark, log)
        folder = f"{state}/batches/{uuid.uuid4().hex}"
        batch.write.parquet(folder)
        live = [*(last["live"] if last else []), folder]
        if len(live) > MOST_FOLDERS:
            joined = f"{state}/batches/{uuid.uuid4().hex}"
            earliest(spark.read.parquet(*live)).write.parquet(joined)
            live = [joined]
        if not commits.commit(spark, log, epoch, {"live": live}):
            raise RuntimeError(f"another query committed batch {epoch} under {state} first")

    writer = delivered(postings).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def find_bursts(purchases: DataFrame, most_days: int = 3, fewest: int = 3) -> DataFrame:
    """Bursts of at least ``fewest`` purchases, each at most ``most_days`` after the one before.

    Purchases are summed per day first, so the window over an account sees at
    most one row a day.
    """
    days = purchases.groupBy(*SERIES, "xtn_date").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("spent"))
    in_order = Window.partitionBy(*SERIES).orderBy("xtn_date")
    days = days.withColumn("starts", F.coalesce(F.datediff("xtn_date", F.lag("xtn_date").over(in_order)) > most_days, F.lit(True)))
    days = days.withColumn("burst", F.sum(F.col("starts").cast("int")).over(in_order))
    bursts = days.groupBy(*SERIES, "burst").agg(
        F.min("xtn_date").alias("first_date"),
        F.max("xtn_date").alias("last_date"),
        F.sum("n").alias("purchases"),
        F.sum("spent").cast(REPORT_AMOUNT_TYPE).alias("spending"),
    )
    return bursts.where(F.col("purchases") >= fewest).drop("burst")


def stored_bursts(spark: SparkSession, state: str) -> DataFrame:
    """The bursts among all purchases stored so far."""
    last = commits.latest(spark, f"{state}/_commits")
    if last is None:
        raise FileNotFoundError(f"no batch stored under {state}")
    return find_bursts(earliest(spark.read.parquet(*last["live"])).where(F.col("xtn_date").isNotNull()))
