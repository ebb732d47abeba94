"""Byte-level BPE encoding and decoding through a sentencepiece model.

A rank file (one base64 token and its merge rank per line) is turned into a
sentencepiece BPE model: every byte becomes one printable character, every
token a piece scored by its negative rank, and normalisation is switched off.
Merging the best-scored pair first is then merging the lowest rank first, so
the model gives the same ids as the rank file does. Text is cut into
pre-tokens by a split pattern, each encoded on its own; ids are decoded by
joining the bytes of their tokens.

The model travels to the tasks as a broadcast; its size is that of the
vocabulary file, whatever the corpus.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.sources.tables import read_table

#: The split pattern the rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte b is written as the character at this code point plus b: printable, never white space.
FIRST_BYTE_CHAR = 0x100

#: Distinct stretches of text whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000

#: Characters these stretches have together before a worker starts afresh, as texts without spaces have few but long ones.
REMEMBERED_CHARS = 20_000_000

#: Characters of text encoded together; bounds the memory of a batch of many documents.
BATCH_CHARS = 2_000_000

#: A space amid white space, or after it at the end, belongs to a longer pre-token. Before any other space a pre-token ends.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, at the index of their rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} are not 0 to {len(ranked) - 1}")
    return [ranked[i] for i in range(len(ranked))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _spell(token: bytes) -> str:
    return (np.frombuffer(token, np.uint8).astype("<u2") + FIRST_BYTE_CHAR).astype("<u2").tobytes().decode("utf-16-le")


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks.

    The unknown piece that the format asks for takes the id after the last
    rank; with all 256 bytes among the tokens it is never produced.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _message(1, _message(1, _spell(token).encode()) + struct.pack("<Bf", 2 << 3 | 5, -float(rank)) + _number(3, normal))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_message(1, _message(1, b"<unk>") + struct.pack("<Bf", 2 << 3 | 5, 0.0) + _number(3, unknown)))
    absent = (1 << 64) - 1
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(tokens)) + b"".join(_number(f, absent) for f in (41, 42, 43))
    identity = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _message(2, trainer) + _message(3, identity)


class ByteBpe:
    """Encoder and decoder over one vocabulary; picklable, with a memory of its own in each worker."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN, model: bytes | None = None):
        self.tokens, self.pattern, self.model = tokens, pattern, model or model_bytes(tokens)
        self._remembered_chars = 0

    def __reduce__(self):
        return ByteBpe, (self.tokens, self.pattern, self.model)

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _whole(self) -> dict[bytes, bytes]:
        return {token: struct.pack("<I", rank) for rank, token in enumerate(self.tokens)}

    @cached_property
    def _split(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def _after_space(self) -> dict[str, bytes]:
        return {}

    def _packed(self, stretches: list[str]) -> Iterator[bytes]:
        """Packed ids of stretches of text, each of their pre-tokens encoded separately."""
        cut = list(map(self._split, stretches))
        ids, merge = {}, []
        for word in set(chain.from_iterable(cut)):
            raw = word.encode()
            if raw in self._whole:  # a pre-token that is itself a token needs no merging
                ids[word] = self._whole[raw]
            else:
                merge.append((word, raw))
        if merge:
            spelt = _spell(b"\xff".join(raw for _, raw in merge)).split(_spell(b"\xff"))
            found = self._processor.encode(spelt, num_threads=1)
            flat = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
            ends = np.cumsum([0, *map(len, found)]) * 4
            ids.update((word, flat[i:j]) for (word, _), i, j in zip(merge, ends[:-1].tolist(), ends[1:].tolist(), strict=True))
        return (b"".join(map(ids.__getitem__, words)) for words in cut)

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; none for null and empty text."""
        after = self._after_space
        if len(after) > REMEMBERED or self._remembered_chars > REMEMBERED_CHARS:
            after.clear()
            self._remembered_chars = 0
        heads, rest = [], []
        for text in texts:
            head, *others = [text or ""] if not text or INNER_SPACE.search(text) else text.split(" ")
            heads.append(head)
            rest.append(others)
        unseen = list(set(chain.from_iterable(rest)).difference(after))
        self._remembered_chars += sum(map(len, unseen))
        after.update(zip(unseen, self._packed([" " + w for w in unseen]), strict=True))
        return [
            np.frombuffer(b"".join([head, *map(after.__getitem__, others)]), "<u4")
            for head, others in zip(self._packed(heads), rest, strict=True)
        ]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def batches(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Runs of texts of about BATCH_CHARS characters together; one longer text is a run of its own."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text or "") > BATCH_CHARS:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text or "")
    yield some


def _encoded(texts: pa.Array, bpe: ByteBpe) -> pa.Array:
    parts = [ids for some in batches(texts.to_pylist()) for ids in bpe.encode_all(some)]
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint32), *parts]).astype(np.int32)))


def _decoded(rows: pa.Array, bpe: ByteBpe) -> pa.Array:
    return pa.array([bpe.decode(row.values.to_numpy().tolist() if row.is_valid else ()) for row in rows], pa.binary())


def _packed_ids(rows: pa.Array) -> pa.Array:
    return pa.array([row.values.to_numpy().astype("<u4").tobytes() if row.is_valid else b"" for row in rows], pa.binary())


def encode(df: DataFrame, bpe: ByteBpe, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array of integers.

    Null and empty texts give an empty array. A column already named ``ids``
    is replaced; all others stay. No shuffle.
    """
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _encoded(texts, shared.value)

    return df.withColumn(ids, encoded(F.col(text)))


def decode(df: DataFrame, bpe: ByteBpe, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the UTF-8 bytes that the ids of each row stand for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("binary")
    def joined(rows: pa.Array) -> pa.Array:
        return _decoded(rows, shared.value)

    return df.withColumn(decoded, joined(F.col(ids)))


def encode_and_decode(df: DataFrame, bpe: ByteBpe, text: str = "text", name: str = "tokens") -> DataFrame:
    """Add ``name``: struct<ids, packed, decoded>, the token ids of every whole text and what they decode to.

    ``packed`` holds the ids as little-endian unsigned 32-bit integers, one
    after another. Each text is encoded once; ``decode`` over the column of
    ``encode`` in one plan would encode it for either column. Null texts are
    taken as empty. A column already named ``name`` is replaced. No shuffle.
    """
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("struct<ids:array<int>,packed:binary,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, shared.value)
        return pa.StructArray.from_arrays([ids, _packed_ids(ids), _decoded(ids, shared.value)], names=["ids", "packed", "decoded"])

    return df.withColumn(name, both(F.col(text)))


def load(path: str | None = None) -> ByteBpe:
    """The encoder of a rank file, by default the one of ``default_rank_file``."""
    return ByteBpe(read_ranks(path or default_rank_file()))


def token_digests(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Per document: number of tokens, digest of its packed ids, digest of the bytes they decode to."""
    both = encode_and_decode(docs.select("doc_id", "text"), bpe)
    return both.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2("tokens.packed", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text of the documents table under ``root``."""
    return token_digests(read_table(spark, root, "documents"), load())
