"""Fingerprints and groups equal a brute-force version over small made-up rows."""

import random

import numpy as np
import xxhash

from sparkbooks.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=2):
    """Smallest position reachable from each position."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        todo = [i] if root[i] == i else []
        while todo:
            j = todo.pop()
            for k in range(len(prints)):
                if root[k] == k and k > i and (prints[j] ^ prints[k]).bit_count() <= distance:
                    root[k] = i
                    todo.append(k)
    return root


def made_up_texts():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "One", "one", "one TWO", "x y z", "Ä b c d"]
    for _ in range(60):
        text = rng.choices(words, k=rng.choice([5, 40, 300]))
        texts.append(" ".join(text))
        for _ in range(rng.choice([0, 1, 3])):
            changed = list(text)
            changed[rng.randrange(len(changed))] = rng.choice(words)
            texts.append(" ".join(changed))
    return texts + texts[10:20]


def test_equals_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(prints)


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 8)
    rng = random.Random(3)
    prints = []
    for _ in range(8):
        centre = rng.getrandbits(64)
        prints += [centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(9)) for _ in range(60)]
    prints = sorted(set(np.array(prints, np.uint64).view(np.int64).tolist()))
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    got = {r["print"]: r.group for r in simhash.near_groups(spark, frame).collect()}
    roots = plain_groups([p % 2**64 for p in prints])
    assert got == {p: prints[r] for p, r in zip(prints, roots)}


def test_thresholds_sum_to_what_the_pigeonhole_needs():
    rng = np.random.default_rng(1)
    sample = rng.integers(-(2**63), 2**63 - 1, 500)
    for total in (10, 10**6, 10**12):
        plan = simhash.plan_parts(sample, total)
        left_out = (64 - sum(len(g) for g, _ in plan)) > 0
        assert sum(t + 1 for _, t in plan) == 3 or left_out
    spent, chosen = simhash.allocate([{-1: 0, 0: 5, 1: 6}, {-1: 0, 0: 100, 1: 900}], 0)
    assert chosen == (1, -1) and spent == 6


def test_one_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(200))
    rows = [(3, long, "a"), (1, long, "b"), (1, long, "b"), (2, "another text entirely here", None), (None, None, None), (None, "", "x"), (7, long + " end", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 1, 2]
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_one_copy_stays_whatever_the_columns_are_called(spark):
    names = ("_id", "_key", "_text_key", "kept_id", "kept_key", "text_key")
    docs = spark.createDataFrame([(i, "one two three four", *names) for i in (4, 3, 3)], ", ".join(["doc_id long", "text string", *(f"{n} string" for n in names)]))
    got = simhash.keep_one(docs)
    assert got.columns == docs.columns and [tuple(r) for r in got.collect()] == [(3, "one two three four", *names)]
