"""Find benchmark passages in documents by a prefix-filtered set join.

Each benchmark item is cut into windows of a fixed number of words; an item
with fewer words is one window of its own size. A document that holds a window
holds all its words, so it is enough to look for one of them: the one that is
rarest among all documents. Where that word stands in a document, its place in
the window gives the only possible start, bounds on the document's length rule
out starts that do not fit, and the words are then compared one for one.

Items are taken in blocks of bounded size, each broadcast and held against all
documents, so neither side needs a shuffle of texts. Word counts for the order
of rarity come from every document.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.session import job_dir
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sources.tables import read_table

WINDOW_WORDS = 13

#: Words of benchmark text held against the documents at a time.
BLOCK_WORDS = 1_000_000

#: A document is contaminated if at least one in so many of its words is hit.
ONE_IN = 20

PASSAGES = "struct<n_words:bigint,spans:array<struct<first:int,past:int>>,items:array<string>>"
ARROW_PASSAGES = pa.struct(
    {"n_words": pa.int64(), "spans": pa.list_(pa.struct({"first": pa.int32(), "past": pa.int32()})), "items": pa.list_(pa.string())}
)

#: ASCII letters in lower case, digits and all bytes of other characters are word bytes; the rest become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and any characters beyond ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


def item_blocks(items: DataFrame, size: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> Iterator[dict[tuple[bytes, ...], set[str]]]:
    """The windows of some items at a time, each with the ids of the items that hold it; one empty block without items."""
    windows, held, blocks = defaultdict(set), 0, 0
    rows = items.where("item_id is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary")).distinct()
    for item, text in rows.toLocalIterator():
        words = words_of(bytes(text or b""))
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[i : i + size])].add(item)
        held += len(words)
        if held >= block_words:
            yield dict(windows)
            windows, held, blocks = defaultdict(set), 0, blocks + 1
    if windows or not blocks:
        yield dict(windows)


def word_counts(docs: DataFrame, among: set[bytes]) -> dict[bytes, int]:
    """How often each of the given words stands in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(among)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, asked = Counter(), shared.value
        for batch in batches:
            for text in batch.column(0):
                found.update(filter(asked.__contains__, words_of(text.as_py())))
        yield pa.record_batch({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    each = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return {bytes(word): n for word, n in each.groupBy("word").agg(F.sum("n")).toLocalIterator()}


def anchors(windows: dict[tuple[bytes, ...], set[str]], counts: dict[bytes, int]) -> dict[bytes, list[tuple[int, int]]]:
    """Per word that is the rarest of some window: its places in such windows, with the windows' sizes."""
    places = defaultdict(set)
    for window in windows:
        at = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
        places[window[at]].add((at, len(window)))
    return {word: sorted(found) for word, found in places.items()}


def occurrences(words: list[bytes], windows: dict, places: dict) -> Iterator[tuple[int, int, set[str]]]:
    """Start, end and items of each occurrence of a window among the words."""
    for i in [i for i, word in enumerate(words) if word in places]:
        for at, size in places[words[i]]:
            start = i - at
            if start >= 0 and start + size <= len(words) and (items := windows.get(tuple(words[start : start + size]))):
                yield start, start + size, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to every document its number of words, the words hit and the items found.

    The new column ``passages`` has n_words, spans (from the first word hit to
    the one after the last) and items (ids sorted as text). Null texts have no
    words; items without words or id are never found; repeated items count
    once. With several blocks of items, documents are stored between them, so
    that a worker holds one block at a time.
    """
    spark, out = docs.sparkSession, docs.drop("passages").withColumn("passages", F.lit(None).cast(PASSAGES))
    for k, windows in enumerate(item_blocks(items, size, block_words)):
        if k:
            out = write_and_read(spark, out, job_dir(spark, "decontaminate"))
        places = anchors(windows, word_counts(docs, {w for window in windows for w in window}) if windows else {})
        out = out.withColumn("passages", _search(spark, windows, places)(F.col("text").cast("binary"), "passages"))
    return out


def _search(spark: SparkSession, windows: dict, places: dict):
    """A function of (text, passages so far) that adds what one block of items finds."""
    shared = spark.sparkContext.broadcast((windows, places))

    @F.arrow_udf(PASSAGES)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, old in zip(texts, before.to_pylist(), strict=True):
            words = words_of(text.as_py())
            spans = [(s["first"], s["past"]) for s in old["spans"]] if old else []
            found = set(old["items"]) if old else set()
            for start, end, items in occurrences(words, *shared.value):
                spans.append((start, end))
                found |= items
            rows.append({"n_words": len(words), "spans": [{"first": a, "past": b} for a, b in merged(spans)], "items": sorted(found)})
        return pa.array(rows, ARROW_PASSAGES)

    return search


def judged(found: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Add n_hit, the words hit, and whether a document is contaminated: one in ``one_in`` of its words at least, and any."""
    hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + (s["past"] - s["first"]))
    return found.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("passages.n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    names = {c: f"_{i}" for i, c in enumerate(docs.columns) if c != "text"}  # free the names that are added
    clean = judged(find_passages(docs.withColumnsRenamed(names), items, **options)).where("not contaminated")
    return clean.select(*(F.col(names.get(c, c)).alias(c) for c in docs.columns))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items in every document under ``root``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = judged(find_passages(docs, read_table(spark, root, "benchmark")))
    return found.select(
        "doc_id",
        "passages.n_words",
        "n_hit",
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "passages.items"), 256).alias("items_sha256"),
        "contaminated",
    )
