"""Losses equal a plain version of both models; good and poor documents differ."""

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkbooks.llm import cross_entropy as ce
from sparkbooks.sources.tables import read_table

ROWS = [
    (1, "The cat sat on the mat."), (2, "the dog sat on the log"), (3, "zzz qqq éé zzz"), (4, None), (5, ""), (None, "the cat"),
    (7, "the cat"), (7, "the cat"), (8, " \n\t "), (9, "猫が the猫座る。 123-abc's\x00end"), (10, "Ünïcode 😀😀 naïve..." * 50), (None, None),
]


def words(text):
    return re.findall(r"[　-鿿]|[0-9a-z\u0080-⿿ꀀ-\U0010ffff]+|[!-\x7f]", (text or "").lower())


def plain(rows, wanted):
    texts = [(i, [*words(t), None]) for i, t in rows]
    pairs = lambda t: list(zip([None, *t], t))
    counts = [Counter(), Counter()], [Counter(), Counter()]
    for i, t in texts:
        for single, pair in counts[: 1 + (i in wanted)]:
            single.update(t)
            pair.update(pairs(t))
    (alone, _), (alone_target, _) = counts
    size, target = sum(alone.values()), sum(alone_target.values())
    losses = []
    for (single, pair), weight in ((counts[1], 1), (counts[0], target / size)):
        loss = lambda a, b: -math.log2((pair[a, b] * weight + ce.PRIOR * (single[b] * weight + 1) / (target + len(alone))) / (single[a] * weight + ce.PRIOR))
        losses.append([sum(loss(*p) for p in pairs(t)) / len(t) if len(t) > 1 else 0 for _, t in texts])
    return sorted(zip([len(t) - 1 for _, t in texts], *losses))


@pytest.mark.parametrize("batch_bytes", [10**6, 20])
def test_equals_plain_models(spark, batch_bytes):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("batch", F.lit("kept"))
    wanted = spark.createDataFrame([(1,), (2,), (2,), (None,), (99,)], "doc_id int").withColumn("batch", F.lit(1))
    got = ce.cross_entropy_difference(docs, wanted, batch_bytes).collect()
    for (n, a, b), (m, c, d) in zip(sorted((r.n_words, r.target_loss, r.background_loss) for r in got), plain(ROWS, {1, 2}), strict=True):
        assert n == m and a == pytest.approx(c) and b == pytest.approx(d)
    score = {r.doc_id: r.score for r in got}
    assert score[1] < score[3] and score[4] == score[5] == score[8] == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    text = " ".join(t.lower() for _, t in ROWS if t).encode()
    whole = ce.word_keys(text)
    monkeypatch.setattr(ce, "PIECE", 5)
    assert (ce.word_keys(text) == whole).all()
    assert len(whole) == len(words(text.decode())) and len(set(whole.tolist())) == len(set(words(text.decode())))


def test_empty_tables(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert all(abs(r.score) < 1e-9 for r in ce.cross_entropy_difference(docs, docs.select("doc_id").limit(0)).collect())
    assert ce.cross_entropy_difference(docs.limit(0), docs).count() == 0


def test_good_documents_score_lower(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = ce.document_scores(spark, root).join(read_table(spark, root, "labels"), "doc_id")
    by = {r.quality: r.score for r in scores.groupBy("quality").agg(F.avg("score").alias("score")).collect()}
    assert by[1] < by[0]
