"""Streaming loads of arriving journal files and report requests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sparkbooks.plans import runs as RUNS
from sparkbooks.sinks import commits
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sources.journals import parse_files, postings_of, rejects_of


def start_journal_load(spark: SparkSession, files: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Parse journal files as they arrive; write postings and rejects.

    Each file is parsed once, as a whole, in the micro-batch that brings
    it. Both outputs of an epoch go to a fresh folder and are committed
    together under the epoch id, so a restarted query skips committed
    epochs and redoes only an unfinished one.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        log = f"{out}/_commits"
        if commits.find(spark, log, epoch_id):
            return
        folder = f"{out}/epochs/{epoch_id}-{uuid.uuid4().hex}"
        parsed = write_and_read(spark, parse_files(batch), f"{folder}/parsed")
        postings_of(parsed).write.parquet(f"{folder}/postings")
        rejects_of(parsed).write.parquet(f"{folder}/rejects")
        if not commits.commit(spark, log, epoch_id, {"postings": f"{folder}/postings", "rejects": f"{folder}/rejects"}):
            raise RuntimeError(f"another query committed epoch {epoch_id} under {out} first")

    return (
        files.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def loaded_journals(spark: SparkSession, out: str, part: str = "postings") -> DataFrame:
    """All committed ``postings`` (or ``rejects``) of a journal stream."""
    paths = [e[part] for e in commits.entries(spark, f"{out}/_commits")]
    return spark.read.parquet(*paths)


def start_report_runs(
    spark: SparkSession, monthly: DataFrame, runs: DataFrame, out: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Answer report requests as they arrive, publishing reports per new month.

    Each micro-batch is served like a batch of requests; runs already
    answered under ``out`` are skipped, so a restarted query answers no
    run twice.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        RUNS.serve_runs(spark, monthly, batch, out)

    return (
        runs.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def serve_report_stream(
    spark: SparkSession, monthly: DataFrame, runs: DataFrame, out: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Store the monthly totals under ``out`` (a fresh folder per start), then answer the run stream.

    The static side of every micro-batch is the stored table, so no batch
    recomputes the ledger.
    """
    stored = write_and_read(spark, monthly, f"{out}/_monthly/{uuid.uuid4().hex}")
    return start_report_runs(spark, stored, runs, out, checkpoint, **trigger)
