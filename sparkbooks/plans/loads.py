"""Load and export jobs: CSV ledger exports in, CSV and journal text out."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.functions.columns import month_start, normalize_account, pay_period
from sparkbooks.operators import ledger as L
from sparkbooks.operators.enrich import monthly_totals
from sparkbooks.plans.reports import load_current_ledger
from sparkbooks.session import job_dir
from sparkbooks.sinks import versions
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sinks.csv_export import csv_lines, write_csv_exports
from sparkbooks.operators.round_trip import round_trip_check
from sparkbooks.sinks.journal import journal_entries, write_journals
from sparkbooks.sources import csv_lines as C
from sparkbooks.sources import journals as J
from sparkbooks.sources.tables import read_table


def csv_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger export line that breaks the dialect or the posting types."""
    return C.bad_lines(read_table(spark, root, "ledger_csv_lines"))


def load_csv_exports(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Validate, quarantine and load each book's latest good export into ``store``.

    Every line is validated before anything is published. Postings go to
    ``store/postings`` as a new version keyed by book, so each loaded book
    is replaced as a whole and other books keep their rows (read them with
    ``sinks.versions.read``). The enriched and monthly tables of the loaded
    books are rebuilt the same way; bad lines of every damaged export go to
    ``store/quarantine``. Returns the loaded rows.
    """
    parsed = C.parse_lines(lines).withColumn("line", F.when(~F.col("good"), F.col("line")))
    postings, quarantine = C.load_latest_exports(write_and_read(spark, parsed, f"{store}/parsed/{uuid.uuid4().hex}"))
    loaded = write_and_read(spark, postings, f"{store}/staging/{uuid.uuid4().hex}")
    quarantine.write.parquet(f"{store}/quarantine/{uuid.uuid4().hex}")
    versions.publish(spark, loaded, f"{store}/postings", keys=("book_id",), order=("export_id", "line_no"))
    enriched = loaded.select(
        "book_id",
        "export_id",
        "line_no",
        "xtn_date",
        month_start(F.col("xtn_date")).alias("xtn_month"),
        pay_period(F.col("xtn_date")).alias("pay_period"),
        normalize_account(F.col("account")).alias("account"),
        "amount",
        "commodity",
    )
    versions.publish(spark, enriched, f"{store}/enriched", keys=("book_id",), order=("xtn_month",))
    versions.publish(spark, monthly_totals(enriched), f"{store}/monthly", keys=("book_id",))
    return loaded


def csv_ledger_load(spark: SparkSession, root: str) -> DataFrame:
    """Load each book's latest fully valid export, replacing its earlier postings."""
    store = job_dir(spark, "csv_ledger_load")
    return load_csv_exports(spark, read_table(spark, root, "ledger_csv_lines"), store)


def export_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which postings each new full export of a book adds or removes."""
    parsed = C.parse_lines(read_table(spark, root, "ledger_csv_lines")).drop("line")
    return C.export_changes(write_and_read(spark, parsed, job_dir(spark, "export_changes")))


def ledger_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The current ledger as CSV lines; with ``out``, one export file set per book.

    With ``out`` the lines are built once and stored by book, and the per-book
    text files are written from the stored copy.
    """
    if out is None:
        return csv_lines(load_current_ledger(spark, root))
    postings = read_table(spark, root, "postings")
    moved = write_and_read(spark, L.in_several_books(postings), f"{out}/moved")
    # A line is shorter than the columns it is made of, so it is built before the exchange.
    lines = L.latest_by_book(csv_lines(postings, "loaded_at", "batch_id"), moved).drop("loaded_at", "batch_id")
    stored = write_and_read(spark, lines, f"{out}/lines", compression="zstd")
    write_csv_exports(stored, f"{out}/exports")
    return stored


def ledger_csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the current ledger as CSV per book under the shared folder."""
    return ledger_csv_export(spark, root, out=job_dir(spark, "ledger_csv_export"))


# ---------------------------------------------------------------- journals


def journal_ledger_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Parse journal files into balanced postings.

    With ``store``, accepted postings go to ``store/postings/<run>`` and
    rejected transactions and stray lines to ``store/rejects/<run>``, a
    fresh folder per run; the postings are read back from the store.
    """
    parsed = J.parse_files(read_table(spark, root, "journal_files"))
    if store is None:
        return J.postings_of(parsed)
    run = uuid.uuid4().hex
    parsed = write_and_read(spark, parsed, f"{store}/parsed/{run}")
    J.rejects_of(parsed).write.parquet(f"{store}/rejects/{run}")
    return write_and_read(spark, J.postings_of(parsed), f"{store}/postings/{run}")


def journal_ledger_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load journals into a store under the shared folder."""
    return journal_ledger_load(spark, root, store=job_dir(spark, "journal_ledger_load"))


def journal_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Journal transactions that cannot be loaded, and stray lines."""
    return J.parse_journals(read_table(spark, root, "journal_files"))[1]


def journal_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current-ledger dollar transactions as journal entries; with ``out``, written per book.

    With ``out`` the entries are built once and stored; sizing and
    writing the journal files read the stored copy.
    """
    entries = journal_entries(load_current_ledger(spark, root))
    if out is None:
        return entries
    stored = write_and_read(spark, entries, f"{out}/entries")
    write_journals(stored, f"{out}/journals")
    return stored


def journal_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Export journal text per book under the shared folder."""
    return journal_export(spark, root, out=job_dir(spark, "journal_export"))


def journal_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Whether each exported transaction reads back as the balanced original."""
    ledger = load_current_ledger(spark, root)
    return round_trip_check(ledger)
