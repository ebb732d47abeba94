"""Counts equal a plain version; rules learned on half of the labels hold on the rest."""

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sparkbooks.llm import quality_rules
from sparkbooks.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, hit = Counter(triples), set()
    for i, t in enumerate(triples):
        if often[t] > 1:
            hit.update((i, i + 1, i + 2))
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(hit)


def test_counts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\x0b", "a b", "a b a b a", "x y z é\n é\n", "a\nb\na\n\na \na", "#*$%&|<> <p>"]
    texts += [" ".join(rng.choices(["é", "to", "be\n", "|", "or"], k=k)) for k in (3, 30, 500, 5000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, counts int")
    for r in quality_rules.with_counts(docs).collect():
        assert tuple(r.counts)[:5] == plain(texts[r.doc_id]), texts[r.doc_id]


def test_rules_find_planted_conditions():
    rng = np.random.default_rng(0)
    values = {"a": rng.random(6000), "b": rng.random(6000), "c": rng.random(6000)}
    poor = (values["a"] > 0.8) | ((values["b"] < 0.3) & (values["c"] > 0.6))
    rules = quality_rules.learn_rules(values, poor)
    met = np.any([quality_rules._covered(r, values) for r in rules], axis=0)
    assert (met == poor).mean() > 0.98
    assert quality_rules.learn_rules(values, np.zeros(6000, bool)) == []


def test_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    rules = quality_rules.fit_rules(docs, labels.where("doc_id % 4 <> 1"))
    held = quality_rules.judge(docs.join(labels.withColumnRenamed("quality", "good").where("doc_id % 4 = 1"), "doc_id"), rules)
    n = {tuple(r)[:2]: r["count"] for r in held.groupBy("good", F.col("quality.rule").isNull().alias("kept")).count().collect()}
    print(n, [" and ".join(map(str, r)) for r in rules])
    assert n.get((1, True), 0) > 0.98 * (n.get((1, True), 0) + n.get((1, False), 0))
    assert n.get((0, False), 0) > 0.9 * (n.get((0, True), 0) + n.get((0, False), 0))


def test_empty_tables_and_columns_that_stay(spark):
    docs = spark.createDataFrame([(1, "good words " * 40, "x"), (None, None, None)], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.fit_rules(docs, labels) == []
    text = " ".join(f"w{i}" for i in range(60))
    both = docs.unionByName(spark.createDataFrame([(2, text, "y")], docs.schema))
    assert [tuple(r) for r in quality_rules.keep_good(both, []).collect()] == [(2, text, "y")]
    assert quality_rules.keep_good(docs.limit(0), []).count() == 0
