"""Ids equal those of the tiktoken library; decoding gives the text back."""

import hashlib
import itertools

import numpy as np
import tiktoken

from sparkbooks.llm import byte_bpe

#: Odd texts made up for the test.
TEXTS = [
    None, "", " ", "\n\n  \t x", "It's we'LL they've", "Ünïcode ß ñandú 東京 🎉🎉 ‍﻿", "a" * 30_000, "ab" * 4000 + "!" * 999,
    "1234567890 ٣٤٥ ½", " \x1c\x85\xa0 x  y", "<|endoftext|>", "\x00\x01\x7f", "the the the", "é" * 501 + " é",
]


def test_equals_tiktoken():
    bpe = byte_bpe.load()
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(bpe.tokens)}, special_tokens={})
    for text in TEXTS:
        assert bpe.encode(text).tolist() == other.encode_ordinary(text or ""), text
        assert bpe.decode(bpe.encode(text)) == (text or "").encode()


def test_white_space_runs_that_are_tokens():
    runs = [b"  ", b"   ", b"\n ", b" \n", b"\n\n", b" \n ", b" a", b"  a"]
    bpe = byte_bpe.ByteBpe([bytes([i]) for i in range(256)] + runs)
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(bpe.tokens)}, special_tokens={})
    for n in range(1, 7):
        for text in map("".join, itertools.product(" \na", repeat=n)):
            assert bpe.encode(text).tolist() == other.encode_ordinary(text), repr(text)


def test_round_trip_in_spark(spark):
    bpe = byte_bpe.load()
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, "again", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = byte_bpe.token_digests(docs, bpe).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(TEXTS):
        ids = bpe.encode(text)
        assert by_id[i].n_tokens == len(ids)
        assert by_id[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert by_id[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode(docs, bpe).columns == docs.columns
    apart = byte_bpe.decode(byte_bpe.encode(docs, bpe), bpe).select("doc_id", "token_ids", "decoded")
    together = byte_bpe.encode_and_decode(docs, bpe).select("doc_id", "tokens.ids", "tokens.decoded")
    assert sorted(map(repr, map(tuple, apart.collect()))) == sorted(map(repr, map(tuple, together.collect())))


def test_memory_of_long_stretches_is_bounded(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_CHARS", 10_000)
    bpe = byte_bpe.load()
    for i in range(30):
        text = f"a {i}" + "東京" * 1000
        assert bpe.decode(bpe.encode(text)) == text.encode()
        assert sum(map(len, bpe._after_space)) < 13_000


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.token_digests(docs, byte_bpe.load()).count() == 0
