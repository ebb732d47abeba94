"""Held-out accuracy, and defined results for odd rows."""

import os

from sparkbooks.llm import language_zstd
from sparkbooks.sources.tables import read_table


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = language_zstd.document_languages(spark, root).join(read_table(spark, root, "documents").select("doc_id", "lang"), "doc_id")
    held = got.where("held_out and lang is not null")
    wrong = held.where("lang_pred <> lang")
    print(held.count(), wrong.count(), wrong.where("accepted").count(), held.where("not accepted").count())
    assert wrong.count() < 0.01 * held.count()
    assert got.where("score < 0 or score > 1 or score is null").count() == 0


def test_odd_rows(spark):
    rows = [(1, "le chat et la souris dans la maison " * 30, "fr"), (2, "the cat and the mouse in the house " * 30, "en"), (3, None, "en"), (4, "12 34 !!", None), (5, "", "fr")]
    docs = spark.createDataFrame(rows, "language long, text string, lang string")
    words = language_zstd.fit_dictionaries(docs)
    assert set(words) == {"en", "fr"}
    more = spark.createDataFrame([(6, "the house and the cat", None), (7, "dans la maison " * 99_000, None)], docs.schema)
    got = [tuple(r.language) for r in language_zstd.identify_languages(docs.unionByName(more), words).collect()]
    assert [g[0] for g in got] == ["fr", "en", "und", "und", "und", "en", "fr"]
    assert got[2] == ("und", 0.0, False) and got[0][2] and got[0][1] > 0.5
    signs = spark.createDataFrame([(t,) for t in ("²", "½ ²", "Ⅷ", "_ 5")], "text string")
    assert {r.language.lang for r in language_zstd.identify_languages(signs, words).collect()} == {"und"}
    assert language_zstd.fit_dictionaries(docs.limit(0)) == {}
    assert language_zstd.identify_languages(docs, {}).where("language.lang = 'und'").count() == 5
