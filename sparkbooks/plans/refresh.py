"""Refresh jobs: full reload and batch-by-batch upkeep of the stored tables.

Both jobs publish through a commit log (``sparkbooks.sinks.commits``):
every version is written to a fresh folder and becomes visible only when
its commit file is created, so readers never see a half-written pair of
tables and a stopped run leaves nothing behind that a rerun must undo.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbooks.operators import enrich as E
from sparkbooks.operators import incremental as I
from sparkbooks.operators import ledger as L
from sparkbooks.schemas import POSTINGS
from sparkbooks.session import job_dir
from sparkbooks.sinks import commits
from sparkbooks.sinks.store import clustered, read_stored, write_and_read
from sparkbooks.sources.tables import read_table


#: Buckets of a stored ledger. Choose more for a large one, so that each holds about a gigabyte.
LEDGER_BUCKETS = 32


class InvalidInput(ValueError):
    """The posting table cannot be loaded as it is."""


def validate_postings(postings: DataFrame) -> None:
    """Check the posting schema and the never-null key columns before any write."""
    have = {f.name: f.dataType for f in postings.schema.fields}
    for field in POSTINGS.fields:
        if field.name not in have:
            raise InvalidInput(f"missing column {field.name}")
        if field.name == "loaded_at" and isinstance(have[field.name], (T.TimestampType, T.TimestampNTZType)):
            continue
        if have[field.name] != field.dataType:
            raise InvalidInput(f"column {field.name} is {have[field.name].simpleString()}")
    missing = postings.where(
        F.col("batch_id").isNull() | F.col("book_id").isNull() | F.col("txn_id").isNull()
        | F.col("leg").isNull() | F.col("loaded_at").isNull()
    ).limit(1).count()
    if missing:
        raise InvalidInput("null batch_id, book_id, txn_id, leg or loaded_at")


def full_refresh(spark: SparkSession, postings: DataFrame, warehouse: str) -> dict:
    """Build enriched postings and monthly totals, then publish them together.

    Enriched postings are partitioned by month; monthly totals are
    written next to them. Returns the commit entry.
    """
    validate_postings(postings)
    version = f"{warehouse}/versions/{uuid.uuid4().hex}"
    enriched = E.enrich(L.current_ledger(postings))
    clustered(enriched, "xtn_month", "book_id").write.partitionBy("xtn_month").parquet(f"{version}/enriched")
    stored = read_stored(spark, enriched, f"{version}/enriched")
    E.monthly_totals(stored).write.parquet(f"{version}/monthly")
    last = commits.latest(spark, f"{warehouse}/_commits")
    entry = {"version": version, "kind": "full"}
    if not commits.commit(spark, f"{warehouse}/_commits", (last["sequence"] + 1) if last else 0, entry):
        raise RuntimeError("another refresh committed first")
    return entry


def published_monthly(spark: SparkSession, warehouse: str) -> DataFrame:
    """Monthly totals of the last published full refresh."""
    last = commits.latest(spark, f"{warehouse}/_commits")
    if last is None:
        raise FileNotFoundError(f"nothing published under {warehouse}")
    return spark.read.parquet(f"{last['version']}/monthly").select(
        "book_id", "xtn_month", "account", "commodity", F.col("amount").cast("decimal(28,2)").alias("amount")
    )


def ledger_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full reload into a warehouse under the shared folder; returns the monthly totals."""
    warehouse = job_dir(spark, "ledger_refresh")
    full_refresh(spark, read_table(spark, root, "postings"), warehouse)
    return published_monthly(spark, warehouse)


# ---------------------------------------------------------------- incremental


def _version_col() -> Column:
    return F.struct(F.unix_micros(F.col("loaded_at")).alias("micros"), F.col("batch_id"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.hash("txn_id"), F.lit(buckets))


def _read_ledger(spark: SparkSession, state: str, paths: list[str]) -> DataFrame:
    """Stored ledger rows with the bucket that their folder is named for."""
    schema = T.StructType([*POSTINGS.fields, T.StructField("run", T.StringType()), T.StructField("bucket", T.IntegerType())])
    return spark.read.schema(schema).option("basePath", f"{state}/ledger").parquet(*paths)


def _write_ledger(spark: SparkSession, rows: DataFrame, state: str, buckets: int) -> str:
    """Store the current ledger of ``rows`` in a fresh folder, one folder in it per bucket of transactions.

    Rows move once: ``repartition`` hashes as ``_bucket`` does, so with a
    multiple of ``buckets`` each task finds the latest deliveries of one bucket
    and writes them in order.
    """
    path = f"{state}/ledger/run={uuid.uuid4().hex}"
    tasks = buckets * math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / buckets)
    current = L.current_ledger(rows.select(*POSTINGS.fieldNames()).repartition(tasks, "txn_id"))
    current.withColumn("bucket", _bucket(buckets)).sortWithinPartitions("bucket", "txn_id").write.partitionBy("bucket").parquet(path)
    return path


def apply_rows(
    spark: SparkSession,
    state: str,
    rows: DataFrame,
    sequence: int | None = None,
    extra: dict | None = None,
    compact_every: int = 16,
    buckets: int = LEDGER_BUCKETS,
    with_totals: bool = True,
) -> dict | None:
    """Apply posting rows to the stored state and commit them as one step.

    Writes the latest delivery of each transaction in ``rows`` and what it
    changes in the monthly totals into fresh folders, then commits. The stored ledger is
    divided into ``buckets`` by transaction, a number that the first run fixes,
    and only the buckets of the transactions in ``rows`` are read. Of these,
    only ids are compared; whole rows are fetched for the transactions that
    were stored before. Every ``compact_every`` runs the run stores the whole
    current ledger and all changes of totals instead of only its own, so later runs read one compacted
    folder plus the few runs after it, not every run ever made. Each commit
    lists the folders still needed, so a run opens one commit file.
    ``sequence`` defaults to the next one; if that sequence is already
    committed (a replayed stream epoch), nothing is done and None is
    returned. A state kept without totals holds the ledger alone, for good.
    """
    log = f"{state}/_commits"
    last = commits.latest(spark, log)
    sequence = ((last["sequence"] + 1) if last else 0) if sequence is None else sequence
    if commits.find(spark, log, sequence):
        return None
    live = last["live"] if last else []
    rows = rows.select(*POSTINGS.fieldNames())
    if last:
        buckets = last["buckets"]
        if with_totals and not last["totals"]:
            raise ValueError(f"the state under {state} was built without totals")
    ledger = _write_ledger(spark, rows, state, buckets)
    attempt = f"{state}/runs/{uuid.uuid4().hex}"
    if with_totals:
        written = _read_ledger(spark, state, [ledger])
        changes = I.group_deltas(written, 1)
        if last:
            touched = [r["bucket"] for r in written.select("bucket").distinct().collect()]
            stored = _read_ledger(spark, state, live).where(F.col("bucket").isin(touched))
            again = write_and_read(spark, I.delivered_again(stored, written), f"{attempt}/again")
            previous = L.current_ledger(stored.join(again, "txn_id", "left_semi"))
            previous = write_and_read(spark, previous, f"{attempt}/previous")
            changes = changes.unionByName(I.redelivered_deltas(previous, written.join(again, "txn_id", "left_semi")))
        I.sum_deltas(changes).write.parquet(f"{attempt}/totals")
    totals = [*(last["totals"] if last else []), f"{attempt}/totals"] if with_totals else []
    compact = len(live) >= compact_every
    if compact:
        ledger = _write_ledger(spark, _read_ledger(spark, state, [*live, ledger]), state, buckets)
        if with_totals:
            I.sum_deltas(spark.read.parquet(*totals)).write.parquet(f"{attempt}/totals_so_far")
            totals = [f"{attempt}/totals_so_far"]
    entry = {
        "live": [ledger] if compact else [*live, ledger],
        "totals": totals,
        "attempt": attempt,
        "buckets": buckets,
        "compacted": compact,
        **(extra or {}),
    }
    if not commits.commit(spark, log, sequence, entry):
        raise RuntimeError("another run committed first")
    entry["sequence"] = sequence
    return entry


def incremental_run(
    spark: SparkSession, postings: DataFrame, state: str, upto: dt.datetime | None = None, with_totals: bool = True
) -> dict | None:
    """Apply every batch after the last applied one, up to ``upto`` (inclusive).

    Batches are taken in (loaded_at, batch_id) order and whole; the commit
    records the high-water mark. A run that stops before its commit is
    invisible; the next run starts again from the last commit, so no batch
    is lost or applied twice. Returns the commit entry, or None when
    nothing was pending.
    """
    last = commits.latest(spark, f"{state}/_commits")
    rows = postings.select(*POSTINGS.fieldNames())
    if last is not None:
        mark = F.struct(F.lit(last["loaded_micros"]).cast("bigint"), F.lit(last["batch_id"]).cast("bigint"))
        since = F.timestamp_micros(F.lit(last["loaded_micros"]).cast("bigint"))
        rows = rows.where((F.col("loaded_at") >= since) & (_version_col() > mark))  # the plain bound reaches the scan
    if upto is not None:
        bound = upto if upto.tzinfo is not None else upto.replace(tzinfo=dt.timezone.utc)
        rows = rows.where(F.col("loaded_at") <= F.lit(bound))
    top = rows.agg(F.max(_version_col()).alias("v")).first()["v"]
    if top is None:
        return None
    mark = {"loaded_micros": int(top["micros"]), "batch_id": int(top["batch_id"])}
    return apply_rows(spark, state, rows, extra=mark, with_totals=with_totals)


def stored_ledger(spark: SparkSession, state: str) -> DataFrame:
    """The current ledger held by the state: the latest stored rows of every transaction."""
    last = commits.latest(spark, f"{state}/_commits")
    if last is None:
        raise FileNotFoundError(f"no committed run under {state}")
    rows = _read_ledger(spark, state, last["live"])
    return L.current_ledger(rows) if len(last["live"]) > 1 else rows.select(*POSTINGS.fieldNames())  # one run stores each transaction once


def upsert_ledger(spark: SparkSession, postings: DataFrame, state: str) -> DataFrame:
    """Upsert every pending delivery into the stored ledger and return it.

    Restated transactions replace their stored legs; identical rows count
    once. Each call commits one run, so calling it again with the same
    input changes nothing. The state holds no monthly totals.
    """
    incremental_run(spark, postings, state, with_totals=False)
    return stored_ledger(spark, state)


def stored_totals(spark: SparkSession, state: str) -> DataFrame:
    """The monthly totals after the last committed run."""
    last = commits.latest(spark, f"{state}/_commits")
    if last is None:
        raise FileNotFoundError(f"no committed run under {state}")
    return I.public_totals(spark.read.parquet(*last["totals"]))


def yearly_cuts(first_year: int = 2006, last_year: int = 2012) -> list[dt.datetime]:
    """Run boundaries at the start of each year, UTC."""
    return [dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in range(first_year, last_year + 1)]


def incremental_refresh(
    spark: SparkSession, root: str, cuts: Sequence[dt.datetime] | None = None
) -> DataFrame:
    """Apply the posting table in several runs (one per cut, then the rest).

    Returns the stored totals after the last run; they equal the monthly
    totals of the whole table.
    """
    state = job_dir(spark, "incremental_refresh")
    postings = read_table(spark, root, "postings")
    for cut in list(cuts if cuts is not None else yearly_cuts()) + [None]:
        incremental_run(spark, postings, state, upto=cut)
    return stored_totals(spark, state)


def ledger_versions_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the posting table into a stored ledger under the shared folder; return it."""
    return upsert_ledger(spark, read_table(spark, root, "postings"), job_dir(spark, "ledger_versions_merge"))
