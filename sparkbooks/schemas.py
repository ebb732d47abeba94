"""Schemas of the stored tables and of loader outputs."""

from __future__ import annotations

from pyspark.sql import types as T

from sparkbooks.config import AMOUNT_TYPE

POSTING_COLUMNS: tuple[str, ...] = (
    "batch_id",
    "book_id",
    "txn_id",
    "leg",
    "xtn_date",
    "checknum",
    "note",
    "account",
    "commodity",
    "amount",
    "cleared",
    "tags",
    "loaded_at",
)

POSTINGS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("leg", T.IntegerType()),
        T.StructField("xtn_date", T.DateType()),
        T.StructField("checknum", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("cleared", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The eight CSV fields of a ledger export, in file order.
CSV_FIELDS: tuple[str, ...] = (
    "xtn_date",
    "checknum",
    "note",
    "account",
    "commodity",
    "amount",
    "cleared",
    "tags",
)

LEG = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("low", AMOUNT_TYPE),
        T.StructField("high", AMOUNT_TYPE),
        T.StructField("mode", AMOUNT_TYPE),
    ]
)
