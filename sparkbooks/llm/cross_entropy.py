"""Score documents by how much better a target language model predicts them than a background model.

Both are models of word pairs with one vocabulary, all words of the corpus, and
one smoothing: the target model counts the documents marked as wanted, the
background model counts every document, scaled to the size of the target. A
document's score is its loss per word under the target model minus that under
the background model; the lower, the more it resembles the target.

The models grow with the corpus, so no machine ever holds one whole. Documents
are gathered in batches of bounded size. Each batch sends every word and pair it
has, once, to the part of the model that counts it, and gets the counts of all
batches back. A frequent word is thus one entry per batch, however many texts
use it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from sparkbooks.session import job_dir
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sources.tables import read_table

#: How many observations the distribution of single words counts for after each word.
PRIOR = 8.0

#: Bytes of text in a batch of documents, and behind a part of the model, on average.
BATCH_BYTES = 16_000_000

#: Bytes of text whose words are found at a time.
PIECE = 1_000_000

#: Ends each text; a byte that UTF-8 never has.
END = b"\xff"

SPACE, RUN, ALONE, IDEOGRAPH = range(4)


def _byte_kinds() -> np.ndarray:
    """What each byte of lower-cased UTF-8 is to a word: see :func:`word_keys`."""
    kinds = np.full(256, RUN, np.uint8)
    kinds[:0x80] = [SPACE if b <= 0x20 else RUN if chr(b).isalnum() else ALONE for b in range(0x80)]
    kinds[0xE3:0xEA] = IDEOGRAPH
    kinds[0xFF] = ALONE
    return kinds


KINDS = _byte_kinds()
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Spread what differs in any bit over all bits, one to one."""
    for shift in (32, 29):
        keys = (keys ^ (keys >> np.uint64(shift))) * FACTOR
    return keys ^ (keys >> np.uint64(32))


def word_keys(text: bytes) -> np.ndarray:
    """A 64-bit key for each word of lower-cased UTF-8 text, in order.

    Words are runs of ASCII letters and digits and of other characters, except
    that each other visible ASCII character, and each character from U+3000 to
    U+9FFF, is a word of its own. ASCII blanks and control characters divide words.
    """
    found, at = [], 0
    while at < len(text):
        cut = text.find(b" ", at + PIECE)
        cut = len(text) if cut < 0 else cut
        found.append(_piece_keys(np.frombuffer(text, np.uint8, cut - at, at)))
        at = cut
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _piece_keys(text: np.ndarray) -> np.ndarray:
    kinds = KINDS[text]
    shown = kinds != SPACE
    starts = shown.copy()
    starts[1:] &= (kinds[1:] != RUN) | (kinds[:-1] != RUN)
    ideographs = np.flatnonzero(kinds == IDEOGRAPH)  # three bytes each
    starts[ideographs + 1] = starts[ideographs + 2] = False
    after = ideographs[ideographs + 3 < len(text)] + 3
    starts[after] = shown[after]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.uint64)
    lengths = np.diff(first, append=len(text))
    place = np.arange(first[0], len(text)) - np.repeat(first, lengths)
    powers = np.full(lengths.max(), FACTOR).cumprod(dtype=np.uint64)
    values = BYTE_VALUES[text[first[0] :]] * powers[place] * shown[first[0] :]
    return _mixed(np.add.reduceat(values, first - first[0]))


def text_keys(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, then of all pairs of a word and the one before it; and the words of each text, its end included.

    The end of a text also stands before its first word. Keys of words are even, those of pairs odd.
    """
    words = word_keys(b"".join((t or "").lower().encode() + END + b" " for t in texts.to_pylist()))
    lengths = np.diff(np.flatnonzero(words == word_keys(END)[0]), prepend=-1)
    pairs = _mixed(np.roll(words, 1) * FACTOR + words)
    return np.concatenate([words & ~np.uint64(1), pairs | np.uint64(1)]), lengths


def _grouped(rows: DataFrame, by: Column, batches: int) -> GroupedData:
    return rows.groupBy(F.pmod(F.xxhash64(by), F.lit(batches)).alias("batch"))


def _docs_grouped(docs: DataFrame, batches: int) -> GroupedData:
    """Documents by id; those without one by text."""
    return _grouped(docs, F.coalesce(F.col("doc_id").cast("string"), "text"), batches)


def count_words(docs: DataFrame, wanted: DataFrame, batches: int) -> DataFrame:
    """How often all documents, and the wanted ones, have the words and pairs of each batch.

    One row per batch and part of the model: (batch, part, n, n_target), the
    counts in the order of the batch's keys, packed. One row of each
    part also has what the part counts: (words, size, target), its different
    words, and how often they stand in all and in wanted texts.
    """

    def send(key: tuple, texts: pa.Table, marks: pa.Table) -> pa.Table:
        found, lengths = text_keys(texts["text"])
        target = pc.is_in(texts["doc_id"], marks["doc_id"].combine_chunks()).to_numpy()
        keys, at = np.unique(found, return_inverse=True)
        n = np.bincount(at, minlength=len(keys)).astype(np.uint32)
        n_target = np.bincount(at[np.tile(np.repeat(target, lengths), 2)], minlength=len(keys)).astype(np.uint32)
        parts, first = np.unique((keys >> np.uint64(32)) * np.uint64(batches) >> np.uint64(32), return_index=True)
        cuts = list(zip(first, [*first[1:], len(keys)]))
        columns = {name: pa.array([_packed(values[a:b]) for a, b in cuts], pa.binary()) for name, values in (("keys", keys), ("n", n), ("n_target", n_target))}
        return pa.table({"batch": np.full(len(parts), key[0].as_py(), np.int64), "part": parts.astype(np.int64)} | columns)

    def add(sent: pa.Table) -> pa.Table:
        each = _unpacked(sent["keys"], np.uint64)
        keys, at = np.unique(np.concatenate(each), return_inverse=True)
        ends = np.cumsum([len(own) for own in each])[:-1]
        single = keys % np.uint64(2) == 0
        out = {"batch": sent["batch"], "part": sent["part"]}
        once = {"words": single.sum()}
        for name, total in (("n", "size"), ("n_target", "target")):
            sums = np.bincount(at, np.concatenate(_unpacked(sent[name], np.uint32)), len(keys)).astype(np.int64)
            out[name] = pa.array([_packed(own) for own in np.split(sums[at], ends)], pa.binary())
            once[total] = sums[single].sum()
        return pa.table(out | {name: [int(value)] + [0] * (len(sent) - 1) for name, value in once.items()})

    sent = _docs_grouped(docs, batches).cogroup(_grouped(wanted, F.col("doc_id").cast("string"), batches))
    counts = sent.applyInArrow(send, "batch long, part long, keys binary, n binary, n_target binary").groupBy("part")
    return counts.applyInArrow(add, "batch long, part long, n binary, n_target binary, words long, size long, target long")


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.frombuffer(zstandard.decompress(b.as_py()), np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for b in column]


def score_documents(docs: DataFrame, counts: DataFrame, batches: int) -> DataFrame:
    """Words of each document and its loss per word in bits under both models.

    ``counts`` is what :func:`count_words` found for the same documents and
    number of batches, stored. The end of a text is predicted like a word.
    """
    vocabulary, size, target = (n or 0 for n in counts.agg(F.sum("words"), F.sum("size"), F.sum("target")).first())

    def score(texts: pa.Table, own: pa.Table) -> pa.Table:
        found, lengths = text_keys(texts["text"])
        word, pair = np.unique(found, return_inverse=True)[1].reshape(2, -1)
        before = np.roll(word, 1)
        own = own.sort_by("part")
        out = {"doc_id": texts["doc_id"], "n_words": lengths - 1}
        # The background counts as much text as the target has.
        for name, column, weight in (("target_loss", "n_target", 1.0), ("background_loss", "n", target / size)):
            n = np.concatenate(_unpacked(own[column], np.int64)) * weight
            alone = (n[word] + 1) / (target + vocabulary)
            losses = -np.log2((n[pair] + PRIOR * alone) / (n[before] + PRIOR))
            out[name] = np.where(lengths > 1, np.add.reduceat(losses, np.cumsum(lengths) - lengths) / lengths, 0.0)
        return pa.table(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    both = _docs_grouped(docs, batches).cogroup(counts.select("batch", "part", "n", "n_target").groupBy("batch"))
    return both.applyInArrow(score, f"doc_id {kind}, n_words long, target_loss double, background_loss double")


def cross_entropy_difference(docs: DataFrame, wanted: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Losses per word of every document (doc_id, text), and their difference as ``score``.

    ``wanted`` lists the doc_id of target documents; repeated and null ids do
    not matter. Texts without words, null ones included, score 0. Repeated
    documents all count. Without any target document all scores are 0.
    ``docs`` is read three times and has to hold the same rows each time.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    marked = wanted.where("doc_id is not null").select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).distinct()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(-(-size // batch_bytes), int(spark.conf.get("spark.sql.shuffle.partitions")))  # work for every task
    counts = write_and_read(spark, count_words(docs, marked, batches), job_dir(spark, "word_counts"))
    return score_documents(docs, counts, batches).withColumn("score", F.col("target_loss") - F.col("background_loss"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document under ``root`` against those labelled as good."""
    good = read_table(spark, root, "labels").where("quality = 1")
    return cross_entropy_difference(read_table(spark, root, "documents"), good)
