"""Hits equal a brute-force search for every window in every document; all rows are made up."""

import hashlib
import os
import random
import re

import pytest

from sparkbooks.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, size=13):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i : i + size]
            for j in range(len(doc) - len(window) + 1):
                if doc[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["the", "of", "Ünder", "x1", "naïve", "東京"] + [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 12, 13, 14, 40])))) for i in range(25)]
    items += [(3, "the the the the the the the the the the the the the the"), (10, items[4][1]), (90, None), (91, "..."), (None, "of the of")]
    texts = [None, "", "...", "the " * 40, "THE, of-the"]
    for _ in range(80):
        text = rng.choices(vocabulary, k=rng.choice([0, 10, 900]))
        for _, passage in rng.choices(items[:25], k=rng.choice([0, 1, 3])):
            cut = passage.upper().split(" ")
            start = rng.choice([0, 0, 5])
            text[rng.randrange(len(text) + 1) : 0] = cut[start:]
        texts.append(rng.choice([" ", ".\n"]).join(text))
    return texts, items


@pytest.mark.parametrize("block_words", [10**6, 150])
def test_equals_brute_force(spark, rows, block_words):
    texts, items = rows
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.judged(decontaminate.find_passages(docs, bench, block_words=block_words)).collect()
    assert len(got) == len(texts)
    named = [x for x in items if x[0] is not None]
    for r in got:
        assert (r.passages.n_words, r.n_hit, r.passages["items"], r.contaminated) == plain(texts[r.doc_id], named), r.doc_id


def test_empty_tables_and_columns_that_stay(spark, rows):
    docs = spark.createDataFrame([(1, "a b", "c", 5), (None, None, None, None)], "doc_id long, text string, passages string, n_hit int")
    none = spark.createDataFrame([], "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, none)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()] == [None]
    assert decontaminate.drop_contaminated(docs.limit(0), bench).count() == 0


def test_digest_of_no_items(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = decontaminate.document_contamination(spark, root).where("n_items = 0").first()
    assert got.items_sha256 == hashlib.sha256(b"").hexdigest() and not got.contaminated
