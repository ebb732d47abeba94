"""Plain-text journals: one file per row, parsed into balanced postings.

Format: a header ``yyyy/MM/dd * payee`` starts a transaction; each
following line is a leg: four spaces, an account (single spaces allowed),
then optionally two or more spaces and ``$`` with a signed two-decimal
amount. At most one leg per transaction omits its amount; it is filled with
minus the sum of the others.

Plan: a file is one row, and it is cut into transactions inside that row
with array functions (split into lines, find the header positions, slice
between them), so parsing needs no shuffle, no sort and no window. Files
are spread evenly over tasks first because each is costly to parse. Every
test is a JVM regular expression; no Python runs per line. The largest unit
of work is one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbooks.config import AMOUNT_TYPE
from sparkbooks.functions.columns import let
from sparkbooks.session import spread

# A transaction starts on a line beginning with a date and a space.
TXN_START = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} "
# A valid header: date, space, '*', space, payee (anything, possibly empty).
HEADER = r"(?s)^([0-9]{4}/[0-9]{2}/[0-9]{2}) \* (.*)$"
# A leg: four spaces, account, optional '  $amount', optional trailing spaces.
LEG = r"^    ((?!;)[^ ]++(?: [^ ]++)*+)(?: {2,}\$(-?[0-9]+\.[0-9]{2}))? *+\z"
# A line holding only white space.
BLANK = r"(?U)^\s*+\z"


def _lines(body: Column) -> Column:
    """The file's lines, each without one trailing carriage return."""
    return F.transform(F.split(body, "\n", -1), lambda l: F.regexp_replace(l, r"\r\z", ""))


def _leg(line: Column, line_no: Column) -> Column:
    """A body line as (line_no, blank, is_leg, account, amount)."""

    def from_account(account: Column) -> Column:
        amount_text = F.regexp_extract(line, LEG, 2)
        amount = F.when(amount_text != "", amount_text.try_cast(AMOUNT_TYPE))
        # An amount too large to hold makes a bad line, not an omitted amount.
        is_leg = (account != "") & ((amount_text == "") | amount.isNotNull())
        return F.struct(
            line_no.alias("line_no"),
            line.rlike(BLANK).alias("blank"),
            is_leg.alias("is_leg"),
            F.when(is_leg, account).alias("account"),
            amount.alias("amount"),
        )

    return let(F.regexp_extract(line, LEG, 1), from_account)


def _transaction(lines: Column, first: Column, next_first: Column) -> Column:
    """One transaction from its first line up to the next header."""
    return let(F.slice(lines, first, next_first - first), lambda own: _verdict(own, first))


def _verdict(own: Column, first: Column) -> Column:
    header = F.element_at(own, 1)
    body = F.filter(
        F.transform(F.slice(own, 2, F.size(own)), lambda l, j: _leg(l, first + j + 1)),
        lambda x: ~x["blank"],
    )

    def decide(b: Column) -> Column:
        head = F.regexp_extract(header, HEADER, 1)
        date = F.when(header.rlike(HEADER), F.try_to_date(head, "yyyy/MM/dd"))
        legs = F.filter(b, lambda x: x["is_leg"])
        bad = F.size(b) - F.size(legs)
        omitted = F.size(F.filter(legs, lambda x: x["amount"].isNull()))
        total = F.aggregate(
            legs,
            F.lit(0).cast("decimal(28,2)"),
            lambda acc, x: (acc + F.coalesce(x["amount"], F.lit(0))).cast("decimal(28,2)"),
        )
        fill = (-total).try_cast(AMOUNT_TYPE)
        accepted = (
            date.isNotNull()
            & (bad == 0)
            & (F.size(legs) >= 1)
            & (((omitted == 0) & (total == 0)) | ((omitted == 1) & fill.isNotNull()))
        )
        return F.struct(
            first.alias("line_no"),
            header.alias("line"),
            F.coalesce(accepted, F.lit(False)).alias("accepted"),
            date.alias("xtn_date"),
            F.regexp_extract(header, HEADER, 2).alias("note"),
            F.transform(
                legs,
                lambda x: F.struct(
                    x["account"].alias("account"),
                    F.coalesce(x["amount"], fill).alias("amount"),
                    x["amount"].isNull().alias("filled"),
                ),
            ).alias("legs"),
        )

    return let(body, decide)


def _file(lines: Column) -> Column:
    """A file's transactions and stray lines, from its lines."""
    n = F.size(lines)
    starts = F.filter(F.sequence(F.lit(1), n), lambda i: F.element_at(lines, i).rlike(TXN_START))

    def cut(starts: Column) -> Column:
        first_start = F.coalesce(F.try_element_at(starts, F.lit(1)), n + 1)
        before = F.when(first_start > 1, F.slice(lines, 1, first_start - 1)).otherwise(
            F.array().cast("array<string>")
        )
        strays = F.filter(
            F.transform(before, lambda l, j: F.struct((j + 1).alias("line_no"), l.alias("line"))),
            lambda x: ~x["line"].rlike(BLANK),
        )
        transactions = F.transform(
            starts,
            lambda s, k: _transaction(lines, s, F.coalesce(F.try_element_at(starts, k + 2), n + 1)),
        )
        return F.struct(transactions.alias("transactions"), strays.alias("strays"))

    return let(starts, cut)


def parse_text(body: Column) -> Column:
    """A whole journal text as a struct of transactions and stray lines."""
    return let(_lines(body), _file)


def parse_files(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Per file: its transactions (with verdicts and legs) and its stray lines.

    Columns: file_id, book_id, transactions (array of structs with
    line_no, line, accepted, xtn_date, note, legs) and strays (array of
    line_no, line for non-blank lines before the first transaction). The
    file's lines and header positions are bound once per file, so the
    work is linear in the file's length.
    """
    parsed = spread(files, "file_id").select(
        "file_id", "book_id", parse_text(F.col(body_col)).alias("_parsed")
    )
    return parsed.select("file_id", "book_id", "_parsed.transactions", "_parsed.strays")


def postings_of(parsed: DataFrame) -> DataFrame:
    """One row per leg of every accepted transaction, at its first line."""
    txns = parsed.select("file_id", "book_id", F.explode("transactions").alias("t")).where("t.accepted")
    legs = txns.select("file_id", "book_id", "t.line_no", "t.xtn_date", "t.note", F.posexplode("t.legs").alias("leg", "l"))
    return legs.select(
        "file_id",
        "book_id",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("leg").cast("int").alias("leg"),
        "xtn_date",
        "note",
        F.col("l.account").alias("account"),
        F.lit("$").alias("commodity"),
        F.col("l.amount").cast(AMOUNT_TYPE).alias("amount"),
        F.lit("*").alias("cleared"),
        F.col("l.filled").alias("filled"),
    )


def rejects_of(parsed: DataFrame) -> DataFrame:
    """Rejected transactions at their first line, and stray lines."""
    rejected = F.filter("transactions", lambda t: ~t["accepted"])
    items = F.concat(
        F.transform(rejected, lambda t: F.struct(t["line_no"].alias("line_no"), t["line"].alias("line"))),
        F.col("strays"),
    )
    return parsed.select("file_id", "book_id", F.explode(items).alias("r")).select(
        "file_id", "book_id", F.col("r.line_no").cast("int").alias("line_no"), F.col("r.line").alias("line")
    )


def parse_journals(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(postings, rejects) from journal files.

    Postings: one row per leg of every accepted transaction, at the
    transaction's first line. Rejects: one row per rejected transaction at
    its first line, and one per non-blank line before a file's first
    transaction.
    """
    parsed = parse_files(files)
    return postings_of(parsed), rejects_of(parsed)
