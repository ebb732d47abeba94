"""Held-out precision and recall, and defined results for odd rows."""

import os

import numpy as np

from sparkbooks.llm import toxicity
from sparkbooks.sources.tables import read_table


def test_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = toxicity.document_toxicity(spark, root).where("held_out").join(read_table(spark, root, "labels"), "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    print(n)
    hits, missed, false = n.get((1, 1), 0), n.get((1, 0), 0), n.get((0, 1), 0)
    # German and Spanish have about forty toxic examples each to learn from here.
    assert hits > 0.8 * (hits + missed) and hits > 0.95 * (hits + false)


def test_buckets_of_long_texts_do_not_depend_on_pieces(monkeypatch):
    text = " ".join(f"wörd{i} end" for i in range(3000))
    whole = toxicity.present_buckets(text)
    monkeypatch.setattr(toxicity, "PIECE", 100)
    assert np.array_equal(whole, toxicity.present_buckets(text))
    assert len(toxicity.present_buckets(None)) == len(toxicity.present_buckets("")) == 0


def test_odd_rows(spark):
    # Insults made up for the test.
    rows = [(i, "you blorfy zump" if i % 3 == 0 else f"a kind word {i}", i) for i in range(60)] + [(None, None, 1), (99, None, None), (100, "", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(3, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i] > 0.5) == (i % 3 == 0) for i in range(60)) and got[99] == got[100] == got[None] < 0.5
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, none).where("toxicity > 0.01").count() == 0
