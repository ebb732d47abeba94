"""Ids and decoded texts equal those of the sentencepiece library."""

import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from sparkbooks.llm import piece_bpe

#: Odd texts made up for the test.
TEXTS = [
    None, "", " ", "  ", " a", "a ", "a  b", "   a   b  ", "▁", "a▁ b", "\x00a", "ＡＢ", "<s> x</s>", "\n\n", "é", "東京 漢字", "🎉🎉x ‍﻿",
    "a" * 5000, "ab" * 3000, " " * 3000 + "x", "\t\tif (x) {\n        return;\n}", "=" * 200, "İıß", "<0x0A>",
]


@pytest.fixture(scope="module")
def bpe():
    return piece_bpe.load()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_bpe.default_model_file())


def test_equals_the_library(bpe, library):
    pick = random.Random(7)
    short = ["".join(pick.choices("abcdeiorstn  ▁.=-\nA1é漢", k=pick.randint(1, 40))) for _ in range(3000)]
    runs = ["".join(pick.choices("ab =/", k=pick.randint(1, 80))) for _ in range(1000)]
    long = ["".join(pick.choices("etaoinshrdlu", k=k)) for k in (1999, 2000, 2001, 9000)]
    texts = [*TEXTS, *short, *runs, *long]
    for text, ids in zip(texts, bpe.encode_all(texts), strict=True):
        assert ids.tolist() == library.encode(text or "", add_bos=True, add_eos=True), text
        assert bpe.decode(ids.tolist()) == library.decode(ids.tolist()), text


def test_decodes_any_ids(bpe, library):
    pick = random.Random(8)
    for _ in range(3000):
        ids = [pick.choice([pick.randrange(32000), pick.randrange(3, 259), 0, 1, 2, 35, 28705]) for _ in range(pick.randint(1, 12))]
        assert bpe.decode(ids) == library.decode(ids), ids


def test_forgets_words_when_they_take_too_much(bpe, library, monkeypatch):
    monkeypatch.setattr(piece_bpe, "REMEMBERED", 100)
    for text in ["one two", "three one", "two"]:
        assert bpe.encode(text).tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert len(bpe._known) == 1


def test_in_spark(spark, bpe):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, "again", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    got = piece_bpe.piece_digests(docs, bpe).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(TEXTS):
        ids = bpe.encode(text)
        assert by_id[i].n_tokens == len(ids)
        assert by_id[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert by_id[i].decoded_sha256 == hashlib.sha256(bpe.decode(ids.tolist()).encode()).hexdigest()
    apart = piece_bpe.decode(piece_bpe.encode(docs, bpe), bpe)
    assert apart.columns == [*docs.columns, "decoded"]
    together = piece_bpe.encode_and_decode(docs, bpe).select("doc_id", "pieces.ids", "pieces.decoded")
    apart = apart.select("doc_id", "piece_ids", "decoded")
    assert sorted(map(repr, map(tuple, apart.collect()))) == sorted(map(repr, map(tuple, together.collect())))
    assert piece_bpe.piece_digests(docs.limit(0), bpe).count() == 0
