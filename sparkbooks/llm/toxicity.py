"""Toxicity as a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

An n-gram counts as present or absent in a text. How much more often it is
present in toxic than in other labelled texts gives its log-count ratio, and a
logistic regression is fitted on the ratios of the n-grams that a text holds.
N-grams are hashed into a fixed number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.llm.labels import labelled_sample
from sparkbooks.session import job_dir
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sources.tables import read_table

SIZES = (4, 5, 6)
BUCKET_BITS = 18

#: Labelled documents to fit on, at most.
FIT_ROWS = 20_000

#: N-gram buckets that the regression weighs: those that tell the classes apart best.
FEATURES = 4096

THRESHOLD = 0.3

#: Characters hashed at a time.
PIECE = 1 << 20


def present_buckets(text: str | None) -> np.ndarray:
    """Sorted buckets of the n-grams in a whole text, each once.

    Letters are lower-cased; runs of anything but letters and digits are one
    space. N-grams may begin or end with a space but have none inside.
    """
    cleaned = f" {' '.join(''.join(c if c.isalnum() else ' ' for c in text.lower()).split())} " if text else " "
    codes, held = np.frombuffer(cleaned.encode("utf-32-le"), np.uint32), np.zeros(1 << BUCKET_BITS, bool)
    for start in range(0, len(codes), PIECE):
        piece = codes[start : start + PIECE + max(SIZES) - 1]
        space = np.concatenate([[0], np.cumsum(piece == 32)])
        for n in SIZES:
            last = len(piece) - n + 1
            if last < 1:
                continue
            hashed = np.full(last, n, np.uint32)
            for k in range(n):
                hashed = hashed * np.uint32(0x01000193) ^ piece[k : k + last]
            inside = space[n - 1 : n - 1 + last] - space[1 : 1 + last]
            hashed = hashed[inside == 0] * np.uint32(0x9E3779B1)
            held[hashed >> np.uint32(32 - BUCKET_BITS)] = True
    return np.flatnonzero(held).astype(np.int32)


def log_count_ratios(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket's log-count ratio, and how surely it tells toxic texts (label 1) from others."""
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, size + 1), np.int64)  # the last place counts the texts
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
                seen[label, present_buckets(text.as_py())] += 1
                seen[label, size] += 1
        at = np.flatnonzero(seen.any(axis=0))
        yield pa.record_batch({"bucket": at.astype(np.int32), "other": seen[0, at], "toxic": seen[1, at]})

    table = sample.mapInArrow(count, "bucket int, other long, toxic long").groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toPandas()
    counts = np.zeros((2, size + 1))
    counts[:, table.bucket] = table[["other", "toxic"]].to_numpy().T
    texts, counts = counts[:, size:], counts[:, :size]
    rate = (counts + 0.5) / (texts + 1)
    spread = np.sqrt((rate * (1 - rate) / (texts + 1)).sum(axis=0))
    return np.log(rate[1] / rate[0]), np.abs(rate[1] - rate[0]) / spread


def logistic_fit(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, steps: int = 400, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression; row i holds the features rows[i], each with its value."""
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate([*rows, np.empty(0, np.int32)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), np.diff(ends))
    weights, offset = np.zeros(len(values)), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    slope, curve = np.zeros(len(values) + 1), np.zeros(len(values) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(owner, (weights * values)[flat], len(rows)) + offset
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        gradient = np.append(np.bincount(flat, error[owner], len(values)) * values + decay * weights, error.sum())
        slope, curve = 0.9 * slope + 0.1 * gradient, 0.999 * curve + 0.001 * gradient**2
        move = 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(curve / (1 - 0.999**step)) + 1e-9)
        weights, offset = weights - move[:-1], offset - float(move[-1])
    return weights * values, offset


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> tuple[np.ndarray, float]:
    """A weight per bucket and an offset, fitted on at most ``rows`` labelled documents.

    Without labels of both classes every text gets the share of toxic labels, or 0.
    """
    spark = docs.sparkSession
    sample = write_and_read(spark, labelled_sample(docs, labels, "toxic", rows), job_dir(spark, "toxicity"))
    ratio, sure = log_count_ratios(sample)
    chosen = np.sort(np.argsort(-sure, kind="stable")[:FEATURES])
    shared = spark.sparkContext.broadcast(chosen)

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        held = [np.flatnonzero(np.isin(shared.value, present_buckets(t.as_py()), assume_unique=True)) for t in texts]
        return pa.array(held, pa.list_(pa.int32()))

    table = sample.select("label", features("text").alias("held")).toPandas()
    weights = np.zeros(1 << BUCKET_BITS)
    if table.label.nunique() < 2:
        return weights, 30.0 if len(table) and table.label[0] == 1 else -30.0
    table["held"] = table.held.map(lambda x: np.array(x, np.int32))
    order = table.held.map(bytes).argsort(kind="stable")  # the same sum in every run
    table = table.iloc[order]
    weights[chosen], offset = logistic_fit(list(table.held), ratio[chosen], table.label.to_numpy(float))
    return weights, offset


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], name: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 for each whole text; null and empty texts get that of a text without n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, offset = shared.value
        margin = np.array([weights[present_buckets(t.as_py())].sum() + offset for t in texts])
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))), pa.float64())

    return docs.withColumn(name, score("text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document under ``root``; labels of a quarter of the ids are held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    scored = score_toxicity(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
