"""Suggest an account for each posting from how other postings are filed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What postings filed alike share, besides their payee: their place in the transaction and their sign.
PLACE = ("leg", "side")

#: A payee's most used accounts that are compared with a book's at once. Only books with fewer than two of them look further.
USUAL = 16


def _first_two(counts: DataFrame, keys: tuple[str, ...], name: str) -> DataFrame:
    """Per key, the two accounts with the largest ``n``, as struct columns; equal ones by account text."""
    best = Window.partitionBy(*keys).orderBy(F.desc("n"), "account")
    ranked = counts.withColumn("rank", F.row_number().over(best)).where("rank <= 2")
    pick = lambda rank: F.max(F.when(F.col("rank") == rank, F.struct("account", "n", "in_book"))).alias(f"{name}_{rank}")
    return ranked.groupBy(*keys).agg(pick(1), pick(2))


def _suggestion(name: str) -> Column:
    """The first account once the posting itself no longer counts."""
    first, second = F.col(f"{name}_1"), F.col(f"{name}_2")
    others = first.n - 1
    ahead = second.isNull() | (others > second.n) | ((others == second.n) & (first.account < second.account))
    stays = (others > 0) & (first.in_book > 1) & ahead
    return F.when(~first.account.eqNullSafe(F.col("account")) | stays, first.account).otherwise(second.account)


def _answers(groups: DataFrame, *more: Column) -> DataFrame:
    """Per group of postings filed alike, its ``usual`` account, and the one for postings that are filed there already."""
    names = ("payee", "place", "book")
    usual = groups.withColumn("account", F.coalesce(*(F.col(f"{name}_1").account for name in names)))
    return usual.select("book_id", "payee", *PLACE, F.col("account").alias("usual"), F.coalesce(*map(_suggestion, names)).alias("other"), *more)


def suggest_accounts(ledger: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """Per posting of a stored current ledger: (book_id, txn_id, leg, account, suggested_account).

    Among the accounts of its own book, a posting gets the one that postings
    of all books with its payee, leg number and sign use most; failing that, the
    one most used in its book for such legs, or at all. Its own account counts
    nowhere, so a misfiled posting doesn't confirm itself. A null payee or amount
    is a value like any other. Without another account in the book, or without
    a book, the suggestion is null.

    A payee known to many books has many accounts, so the ``USUAL`` ones are
    compared with a book's own first. Where these leave the answer open, every
    account of the book is looked up among all of the payee's. ``keep`` may store
    a table that is read several times under a name, and return it.
    """
    postings = ledger.select(
        "book_id", "txn_id", "leg", "account",
        F.coalesce(F.lower(F.trim("note")), F.lit("")).alias("payee"), F.coalesce(F.signum("amount").cast("int"), F.lit(0)).alias("side"),
    )
    alike, at, place = ("book_id", "payee", *PLACE), ("payee", *PLACE), ("book_id", *PLACE)
    counts = keep(postings.groupBy(*alike, "account").agg(F.count(F.lit(1)).alias("n")), "counts")
    filed = counts.where("account is not null")

    def added(*keys: str) -> DataFrame:
        return filed.groupBy(*keys, "account").agg(F.sum("n").alias("n"))

    in_book = added("book_id").withColumn("in_book", F.col("n"))
    own = in_book.groupBy("book_id").agg(F.map_from_entries(F.collect_list(F.struct("account", "n"))).alias("own"))
    places = keep(
        counts.select(*place).distinct()
        .join(_first_two(added(*place).withColumn("in_book", F.col("n")), place, "place"), list(place), "left")
        .join(_first_two(in_book, ("book_id",), "book").join(own, "book_id"), "book_id", "left"),
        "places",
    )
    by_payee = keep(added(*at), "payees")
    ranked = by_payee.withColumn("rank", F.row_number().over(Window.partitionBy(*at).orderBy(F.desc("n"), "account")))
    usual = ranked.where(F.col("rank") <= USUAL + 1).groupBy(*at).agg(
        F.array_sort(F.collect_list(F.when(F.col("rank") <= USUAL, F.struct("rank", "account", "n")))).alias("accounts"),
        (F.max("rank") > USUAL).alias("has_more"),
    )
    groups = counts.select(*alike).distinct().join(usual, list(at), "left").join(places, list(place), "left")
    in_both = F.filter("accounts", lambda a: F.map_contains_key("own", a.account))
    groups = groups.withColumn(
        "both", F.transform(F.slice(in_both, 1, 2), lambda a: F.struct(a.account.alias("account"), a.n.alias("n"), F.element_at("own", a.account).alias("in_book")))
    )
    found = groups.withColumns({"payee_1": F.get("both", F.lit(0)), "payee_2": F.get("both", F.lit(1))})
    is_open = F.coalesce(F.col("has_more") & (F.size("both") < 2), F.lit(False)).alias("is_open")
    found = keep(_answers(found, is_open), "found")
    left = found.where("is_open").select(*alike)
    looked_up = _first_two(left.join(in_book.drop("n"), "book_id").join(by_payee, [*at, "account"]), alike, "payee")
    rest = _answers(left.join(looked_up, list(alike), "left").join(places, list(place), "left"), F.lit(False).alias("is_open"))
    known = found.where("not is_open").unionByName(rest).drop("is_open")
    suggested = F.when(F.col("account").eqNullSafe(F.col("usual")), F.col("other")).otherwise(F.col("usual"))
    return postings.join(known, list(alike), "left").select("book_id", "txn_id", "leg", "account", suggested.alias("suggested_account"))
