"""Ledger CSV exports stored one text line per row.

Dialect: no header, eight comma-separated fields (date ``yyyy/MM/dd``,
check number, payee, account, commodity, amount, cleared, tags). A field
is either wrapped in double quotes, with ``""`` for a quote inside, or
unquoted without quotes or commas. Empty fields, quoted or not, are null.

Parsing is one regular expression per line, evaluated in the JVM: a line
either matches the eight-field shape or is bad. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbooks.config import AMOUNT_TYPE
from sparkbooks.schemas import CSV_FIELDS

# One field: quoted (quotes doubled inside) or unquoted (no quote, no comma).
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
LINE_PATTERN = "^" + ",".join([_FIELD] * len(CSV_FIELDS)) + r"\z"
# Successive fields of a line already known to have the eight-field shape.
FIELD_TOKEN = "(?:^|(?<=,))" + _FIELD

_DATE_SHAPE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
_AMOUNT_SHAPE = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` bound to a lambda variable, so it is evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _unquoted(raw: Column) -> Column:
    """Field text with its quotes removed and doubled quotes undone."""
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.startswith('"'), inner).otherwise(raw)


def _typed(fields: Column) -> Column:
    """The eight texts as a typed record, with the texts that decide validity."""
    date_text, amount_text = fields[0], fields[5]
    return F.struct(
        F.when(date_text.rlike(_DATE_SHAPE), F.try_to_date(date_text, "yyyy/MM/dd")).alias("xtn_date"),
        fields[1].alias("checknum"),
        fields[2].alias("note"),
        fields[3].alias("account"),
        fields[4].alias("commodity"),
        F.when(amount_text.rlike(_AMOUNT_SHAPE), amount_text.try_cast(AMOUNT_TYPE)).alias("amount"),
        fields[6].alias("cleared"),
        fields[7].alias("tags"),
        date_text.alias("_date_text"),
        amount_text.alias("_amount_text"),
    )


def _verdict(rec: Column) -> Column:
    good = (
        (rec["_date_text"].isNull() | rec["xtn_date"].isNotNull())
        & (rec["_amount_text"].isNull() | rec["amount"].isNotNull())
        & (rec["cleared"].isNull() | (F.length(rec["cleared"]) <= 1))
    )
    return F.struct(*[rec[n].alias(n) for n in CSV_FIELDS], good.alias("good"))


def line_record(line: Column) -> Column:
    """One struct per line: the typed fields and ``good``.

    Built as a single expression in which every intermediate value (the
    token array, the unquoted texts, the typed record) is bound once, so
    it costs one pass of each regex even where the optimizer copies the
    expression into a pushed-down filter.
    """
    tokens = F.when(line.rlike(LINE_PATTERN), F.regexp_extract_all(line, F.lit(FIELD_TOKEN), 1))
    record = _let(tokens, lambda raw: _let(_texts(raw), _verdict_of))
    return F.when(line.isNotNull(), record)


def _texts(raw: Column) -> Column:
    """Unquoted field texts, empty ones as null."""
    return F.transform(F.transform(raw, _unquoted), lambda t: F.when(t != "", t))


def _verdict_of(fields: Column) -> Column:
    typed = _let(_typed(fields), _verdict)
    return F.when(fields.isNull(), _bad_record()).otherwise(typed)


def _bad_record() -> Column:
    nulls = [F.lit(None).cast(t).alias(n) for n, t in zip(CSV_FIELDS, _FIELD_TYPES)]
    return F.struct(*nulls, F.lit(False).alias("good"))


_FIELD_TYPES = ("date", "string", "string", "string", "string", "decimal(18,2)", "string", "string")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed posting fields and ``good`` to every line.

    A line is good when it has the eight-field shape, its date is empty or
    a real ``yyyy/MM/dd`` date, its amount is empty or a plain decimal with
    at most two decimals that fits ``decimal(18,2)``, and its cleared mark
    has at most one character.
    """
    rec = lines.withColumn("_rec", F.coalesce(line_record(F.col(line_col)), _bad_record()))
    return rec.select(*lines.columns, *[F.col(f"_rec.{n}").alias(n) for n in CSV_FIELDS], F.col("_rec.good").alias("good"))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every line that breaks the dialect or the posting types."""
    return parse_lines(lines).where(~F.col("good")).select("export_id", "book_id", "line_no", "line")


def good_exports(parsed: DataFrame) -> DataFrame:
    """The exports without a bad line.

    Export verdicts are combined map-side per export before the shuffle,
    so the shuffled rows number the exports, not the lines.
    """
    exports = parsed.groupBy("export_id", "book_id", "received_at").agg(
        F.min(F.col("good").cast("int")).alias("all_good"),
    )
    return exports.where(F.col("all_good") == 1).drop("all_good")


def latest_good_exports(parsed: DataFrame) -> DataFrame:
    """Per book, the good export with the greatest received_at, then export_id."""
    return good_exports(parsed).groupBy("book_id").agg(
        F.max(F.struct("received_at", "export_id")).getField("export_id").alias("export_id")
    )


def load_latest_exports(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed postings of each book's latest fully valid export, and quarantined lines.

    Returns (postings, quarantine). Quarantine lists the bad lines of every
    export that holds one, so no book is replaced by a damaged file.
    ``parsed`` comes from ``parse_lines`` and is read three times; pass a stored table.
    """
    chosen = latest_good_exports(parsed)
    postings = parsed.join(chosen, ["book_id", "export_id"], "left_semi").select(
        "book_id", "export_id", "line_no", *CSV_FIELDS
    )
    quarantine = parsed.where(~F.col("good")).select("export_id", "book_id", "line_no", "line")
    return postings, quarantine


def export_changes(parsed: DataFrame) -> DataFrame:
    """Postings that each good export of a book adds to or removes from the one before it.

    A posting counts once for its own export and minus once for the next one,
    so a single aggregate compares all exports, and what stayed the same
    cancels out. ``parsed`` is read twice; pass a stored table.
    """
    in_order = Window.partitionBy("book_id").orderBy("received_at", "export_id")
    exports = good_exports(parsed).select("book_id", "export_id", F.lead("export_id").over(in_order).alias("next_id"))
    sides = F.array(
        F.struct(F.col("export_id").alias("id"), F.lit(1).alias("n")),
        F.struct(F.col("next_id").alias("id"), F.lit(-1).alias("n")),
    )
    counted = parsed.join(exports, ["book_id", "export_id"]).select("book_id", *CSV_FIELDS, F.explode(sides).alias("side"))
    changes = (
        counted.where(F.col("side.id").isNotNull())
        .groupBy("book_id", F.col("side.id").alias("export_id"), *CSV_FIELDS)
        .agg(F.sum("side.n").cast("bigint").alias("change"))
    )
    return changes.where(F.col("change") != 0)
