"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text becomes a row of characters, spaces written as U+2581 with one more in
front. BPE then merges the neighbouring pair whose union is the best-scored
piece, ties going to the leftmost, until no pair is a piece. Here many words
are merged together: their symbols lie in one flat numpy array, each round
finds every word's best pair rank by a segmented minimum, merges all its
occurrences from the left, and compacts the array. Words end where two
characters meet that no piece holds side by side, so no merge crosses them.

Ids equal those of the sentencepiece library, byte pieces for unknown
characters included. The vocabulary travels to the tasks as a broadcast; its
size is that of the model file, whatever the corpus.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from sparkbooks.llm.byte_bpe import batches
from sparkbooks.sources.tables import read_table

SPACE = "▁"

#: Rank of a pair that is no piece; also that of a word's last symbol.
NO_PAIR = np.int32(2**31 - 1)

#: A word of more symbols is merged on its own with a heap, as its rounds would each pass over all of it.
LONG_WORD = 2_000

#: Bytes of words and their ids that a worker remembers, roughly, before it starts afresh.
REMEMBERED = 100_000_000

#: What a remembered word takes besides its characters and ids.
WORD_OVERHEAD = 250

#: Words as they are merged: each has at least one space in front.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def default_model_file() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _one_mark_a_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one-mark-a-byte", _one_mark_a_byte)


class PairTable:
    """Merged symbol of each pair of symbols, looked up for whole arrays at once (open addressing)."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.mask = (1 << max(4, int(len(left) * 4).bit_length())) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.values = np.full(self.mask + 1, -1, np.int32)
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of keys that want one slot, one gets it
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(32)).astype(np.int64) & self.mask

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged symbol of each pair, -1 where there is none."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        seen = self.keys[slots]
        found = np.where(seen == keys, self.values[slots], -1)
        open_ = np.flatnonzero((seen != keys) & (seen != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            seen = self.keys[slots[open_]]
            hit = seen == keys[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (seen != -1)]
        return found


class PieceBpe:
    """Encoder and decoder of one model; picklable, with a memory of its own in each worker."""

    def __init__(self, model: bytes):
        self.model, self._size = model, 0
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm, trainer, kind = proto.normalizer_spec, proto.trainer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        kinds = {p.type for p in proto.pieces}
        if (
            trainer.model_type != trainer.BPE
            or not trainer.byte_fallback
            or norm.precompiled_charsmap
            or norm.remove_extra_whitespaces
            or not norm.add_dummy_prefix
            or kinds & {kind.USER_DEFINED, kind.UNUSED}
        ):
            raise ValueError("only BPE models with byte pieces, a space in front and no other normalisation are read")
        self.begin, self.end, self.unknown = trainer.bos_id, trainer.eos_id, trainer.unk_id
        self.pieces = [(p.piece, p.score) if p.type == kind.NORMAL else None for p in proto.pieces]
        #: What each id stands for in decoded text; begin and end stand for nothing.
        self.spelt = [b"" if s is None else s[0].replace(SPACE, " ").encode() for s in self.pieces]
        self.spelt[self.unknown] = trainer.unk_surface.encode()
        self.byte_ids = np.zeros(256, np.uint32)
        for i, p in enumerate(proto.pieces):
            if p.type == kind.BYTE:
                value = int(p.piece[1:-1], 16)
                self.byte_ids[value], self.spelt[i] = i, bytes([value])

    def __reduce__(self):
        return PieceBpe, (self.model,)

    @cached_property
    def _tables(self) -> tuple:
        """Symbols are piece ids; characters that are no piece get numbers after those of the pieces."""
        texts = {p[0]: i for i, p in enumerate(self.pieces) if p}
        best_first = {score: rank for rank, score in enumerate(sorted({p[1] for p in self.pieces if p}, reverse=True))}
        ranks = np.array([best_first[p[1]] if p else NO_PAIR for p in self.pieces], np.int32)
        symbols = dict(texts)
        for char in sorted({c for text in texts for c in text}):
            symbols.setdefault(char, len(self.pieces) + ord(char))
        pairs = [
            (symbols[text[:i]], symbols[text[i:]], merged)
            for text, merged in texts.items()
            for i in range(1, len(text))
            if text[:i] in symbols and text[i:] in symbols
        ]
        left, right, merged = np.array(pairs or np.empty((0, 3)), np.int64).T
        chars = np.arange(0x110000, dtype=np.int32) + len(self.pieces)
        for text, symbol in texts.items():
            if len(text) == 1:
                chars[ord(text)] = symbol
        beside = sorted({ord(a) << 32 | ord(b) for text in texts for a, b in zip(text, text[1:], strict=False)})
        beside = np.array(beside, np.int64)
        return PairTable(left, right, merged), ranks, chars, PairTable(beside >> 32, beside & 0xFFFFFFFF, np.ones(len(beside), np.int32))

    @cached_property
    def _merged_pair(self) -> dict[int, int]:
        table = self._tables[0]
        used = table.keys != -1
        return dict(zip(table.keys[used].tolist(), table.values[used].tolist(), strict=True))

    @cached_property
    def _known(self) -> dict[str, bytes]:
        """Packed ids of words already merged, each without its first space."""
        return {}

    def _ranks(self, left: np.ndarray, right: np.ndarray, within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbol and rank of pairs; none where ``within`` is false."""
        table, ranks, _, _ = self._tables
        merged = np.where(within, table.find(left, right), -1)
        return merged, np.where(merged >= 0, ranks[merged], NO_PAIR)

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """One long word: best pair first from a heap. Returns its symbols, -1 where one was merged away."""
        merged_pair, ranks, syms = self._merged_pair, self._tables[1].tolist(), symbols.tolist()
        after, before = [*range(1, len(syms)), -1], list(range(-1, len(syms) - 1))
        heap = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (new := merged_pair.get(syms[i] << 32 | syms[j])) is not None:
                heapq.heappush(heap, (ranks[new], i, syms[i], syms[j], new))

        for i in range(len(syms) - 1):
            offer(i, i + 1)
        while heap:
            _, i, left, right, new = heapq.heappop(heap)
            j = after[i]
            if j < 0 or syms[i] != left or syms[j] != right:
                continue  # one of the two has been merged since
            syms[i], syms[j], after[i] = new, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            after[j] = -1
            offer(before[i], i)
            offer(i, after[i])
        return np.array(syms, np.int32)

    def _merge_rounds(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Merge all words together. Returns the symbols at their first characters' places, -1 elsewhere."""
        out = np.full(len(symbols), -1, np.int32)
        at = np.arange(len(symbols))
        same = np.append(word[1:] == word[:-1], False)
        merged, rank = self._ranks(symbols, np.append(symbols[1:], 0), same)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            done = best == NO_PAIR
            if done.any():
                out[at[done]] = symbols[done]
                symbols, word, at, merged, rank, best = (a[~done] for a in (symbols, word, at, merged, rank, best))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            # In a chain of overlapping pairs every second one is merged, from the left.
            first = np.append(True, np.diff(hits) != 1)
            nth = np.arange(len(hits)) - np.flatnonzero(first)[np.cumsum(first) - 1]
            hits = hits[nth % 2 == 0]
            new = merged[hits]
            # Neighbours of the new symbols, as they are when pairs are merged one by one from the left.
            right, left = np.minimum(hits + 2, len(symbols) - 1), np.maximum(hits - 1, 0)
            has_right = (hits + 2 < len(symbols)) & (word[right] == word[hits])
            has_left = (hits > 0) & (word[left] == word[hits])
            beside = np.append(False, np.diff(hits) == 2)
            left_symbol = np.where(beside, np.append(0, new[:-1]), symbols[left])
            _, rank_right = self._ranks(new, symbols[right], has_right)
            _, rank_left = self._ranks(left_symbol, new, has_left)
            # A new pair as good as this one comes before the word's other occurrences: they wait.
            urgent = np.minimum(rank_left, rank_right) <= best[hits]
            if urgent.any():
                earlier = np.cumsum(urgent) - urgent
                opening = np.append(True, word[hits][1:] != word[hits][:-1])
                keep = earlier == earlier[np.flatnonzero(opening)[np.cumsum(opening) - 1]]
                hits, new = hits[keep], new[keep]
            symbols[hits] = new
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            moved = np.zeros(len(symbols), bool)
            moved[hits] = True
            symbols, word, at, merged, rank, moved = (a[stay] for a in (symbols, word, at, merged, rank, moved))
            moved[:-1] |= moved[1:]
            changed = np.flatnonzero(moved)
            following = np.minimum(changed + 1, len(symbols) - 1)
            within = (following > changed) & (word[following] == word[changed])
            merged[changed], rank[changed] = self._ranks(symbols[changed], symbols[following], within)
        return out

    def _merge(self, words: list[str]) -> list[bytes]:
        """Packed ids of words, none of which is empty."""
        _, _, chars, beside = self._tables
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        joined = beside.find(points, np.append(points[1:], 0)) >= 0
        joined[ends - 1] = False
        word = np.cumsum(np.append(0, ~joined[:-1]))
        symbols, sizes = chars[points], np.bincount(word)
        out = np.full(len(symbols), -1, np.int32)
        long = sizes > LONG_WORD
        for number in np.flatnonzero(long).tolist():
            i = int(np.searchsorted(word, number))
            out[i : i + sizes[number]] = self._merge_long(symbols[i : i + sizes[number]])
        short = ~long[word]
        out[short] = self._merge_rounds(symbols[short], word[short])
        # Characters without a piece become the byte pieces of their UTF-8 form.
        kept = np.flatnonzero(out >= 0)
        ids, owner = out[kept].astype(np.uint32), np.searchsorted(ends, kept, side="right")
        strange = np.flatnonzero(ids >= len(self.pieces))
        if len(strange):
            spelt = [chr(c).encode() for c in (ids[strange] - len(self.pieces)).tolist()]
            times = np.ones(len(ids), np.int64)
            times[strange] = list(map(len, spelt))
            first = (np.cumsum(times) - times)[strange]
            ids, owner = np.repeat(ids, times), np.repeat(owner, times)
            places = np.repeat(first - np.append(0, np.cumsum(times[strange])[:-1]), times[strange]) + np.arange(times[strange].sum())
            ids[places] = self.byte_ids[np.frombuffer(b"".join(spelt), np.uint8)]
        packed = ids.astype("<u4").tobytes()
        cuts = (np.searchsorted(owner, np.arange(len(words) + 1)) * 4).tolist()
        return [packed[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers, begin and end included; null is taken as empty."""
        if self._size > REMEMBERED:
            self._known.clear()
            self._size = 0
        known, cut = self._known, []
        for text in texts:
            if not text:
                cut.append(())
            elif "  " in text or SPACE in text or text[0] == " ":
                cut.append([word[1:] for word in WORDS.findall(SPACE + text.replace(" ", SPACE))])
            else:
                cut.append(text.split(" "))
        unseen = list(set(chain.from_iterable(cut)).difference(known))
        if unseen:
            ids = self._merge([SPACE + word for word in unseen])
            known.update(zip(unseen, ids, strict=True))
            self._size += sum(map(len, ids)) + 4 * sum(map(len, unseen)) + WORD_OVERHEAD * len(unseen)
        begin, end = np.array([self.begin], "<u4").tobytes(), np.array([self.end], "<u4").tobytes()
        return [np.frombuffer(b"".join([begin, *map(known.__getitem__, words), end]), "<u4") for words in cut]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids: the space put in front is dropped, bytes that are no UTF-8 become U+FFFD."""
        marks = (self.begin, self.end)
        inner = ids[1:-1]
        if self.begin in inner or self.end in inner:  # bytes on both sides of a mark are no one character
            runs = [list(run) for mark, run in groupby(ids, marks.__contains__) if not mark]
        else:
            runs = [ids]
        text = "".join(b"".join(map(self.spelt.__getitem__, run)).decode("utf-8", "one-mark-a-byte") for run in runs)
        if text[:1] == " " and self.pieces[next(i for i in ids if self.spelt[i])]:  # a space written as a byte piece stays
            return text[1:]
        return text


def load(path: str | None = None) -> PieceBpe:
    """The encoder of a model file, by default the one of ``default_model_file``."""
    with open(path or default_model_file(), "rb") as file:
        return PieceBpe(file.read())


def _encoded(texts: pa.Array, bpe: PieceBpe) -> pa.Array:
    parts = [ids for some in batches(texts.to_pylist()) for ids in bpe.encode_all(some)]
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint32), *parts]).astype(np.int32)))


def _decoded(rows: pa.Array, bpe: PieceBpe) -> pa.Array:
    return pa.array([bpe.decode(row.values.to_numpy().tolist() if row.is_valid else ()) for row in rows], pa.string())


def encode(df: DataFrame, bpe: PieceBpe, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add the ids of every whole text, begin and end included, as an array of integers.

    Null and empty texts have these two ids only. A column already named
    ``ids`` is replaced; all others stay. No shuffle.
    """
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _encoded(texts, shared.value)

    return df.withColumn(ids, encoded(F.col(text)))


def decode(df: DataFrame, bpe: PieceBpe, ids: str = "piece_ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that the ids of each row stand for; null ids give empty text."""
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("string")
    def joined(rows: pa.Array) -> pa.Array:
        return _decoded(rows, shared.value)

    return df.withColumn(decoded, joined(F.col(ids)))


def encode_and_decode(df: DataFrame, bpe: PieceBpe, text: str = "text", name: str = "pieces") -> DataFrame:
    """Add ``name``: struct<ids, packed, decoded>, the ids of every whole text and what they decode to.

    ``packed`` holds the ids as little-endian unsigned 32-bit integers. Each
    text is encoded once. A column already named ``name`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("struct<ids:array<int>,packed:binary,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, shared.value)
        packed = pa.array([row.values.to_numpy().astype("<u4").tobytes() for row in ids], pa.binary())
        return pa.StructArray.from_arrays([ids, packed, _decoded(ids, shared.value)], names=["ids", "packed", "decoded"])

    return df.withColumn(name, both(F.col(text)))


def piece_digests(docs: DataFrame, bpe: PieceBpe) -> DataFrame:
    """Per document: number of ids, digest of the packed ids, digest of the text they decode to."""
    both = encode_and_decode(docs.select("doc_id", "text"), bpe)
    return both.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2("pieces.packed", 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every text of the documents table under ``root``."""
    return piece_digests(read_table(spark, root, "documents"), load())
