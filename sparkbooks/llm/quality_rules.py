"""Quality rules learned from labelled documents as an ordered decision list.

Counts are taken from every whole text. Sequential covering then learns rules
for poor documents from a bounded labelled sample: a rule grows by the
threshold condition with the best information gain on one part of the sample,
is pruned back on the other part, and the documents it covers are set aside
before the next rule. The rules read as ``share_symbols >= 0.31 and n_words >=
52`` and are applied as one ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.llm.labels import labelled_sample
from sparkbooks.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_marks", "n_lines")

#: Labelled documents that rules are learned from, at most.
FIT_ROWS = 10_000

#: A rule must be right for this share of the documents it covers in the pruning part.
LEAST_PRECISION = 0.9

MIN_WORDS = 50


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The COUNTS of one text; words end at ASCII white space, a null text has none."""
    text = text or b""
    words = text.split()
    n = len(words)
    white = sum(text.count(c) for c in (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))
    chars = len(text.decode("utf-8", "replace")) - white
    index = {w: i for i, w in enumerate(dict.fromkeys(words))}
    repeated = 0
    if n > 2:
        ids, m = np.fromiter(map(index.__getitem__, words), np.int64, n), len(index)
        pairs = ids[:-2] * m + ids[1:-1]
        if m > 2_000_000:  # three ids no longer fit 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, at, often = np.unique(pairs * m + ids[2:], return_inverse=True, return_counts=True)
        twice, hit = often[at] > 1, np.zeros(n, bool)
        for shift in range(3):
            hit[shift : n - 2 + shift] |= twice
        repeated = int(hit.sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, marks = histogram[65:91].sum(), histogram[33:48].sum() + histogram[58:65].sum() + histogram[123:127].sum()
    return (n, chars, int(histogram[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated, len(index), int(upper), int(marks), len(lines))


def with_counts(docs: DataFrame, name: str = "counts") -> DataFrame:
    """Add a struct of the COUNTS of each whole text. No shuffle."""

    @F.arrow_udf(f"struct<{','.join(f'{c}:bigint' for c in COUNTS)}>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(COUNTS))

    return docs.withColumn(name, counted(F.col("text").cast("binary")))


def features(counts: str = "counts") -> dict[str, Column]:
    """What rules may ask about: counts, and shares of a text's words, characters or lines."""
    of = lambda c: F.col(f"{counts}.{c}").cast("double")
    share = lambda a, b: of(a) / F.greatest(of(b), F.lit(1.0))
    return {
        "n_words": of("n_words"),
        "word_length": share("word_chars", "n_words"),
        "share_symbols": share("n_symbols", "n_words"),
        "share_marks": share("n_marks", "word_chars"),
        "share_upper": share("n_upper", "word_chars"),
        "share_repeated": share("n_repeat_words", "n_words"),
        "share_distinct": share("n_distinct_words", "n_words"),
        "share_dup_lines": share("n_dup_lines", "n_lines"),
        "line_words": share("n_words", "n_lines"),
    }


@dataclass(frozen=True)
class Condition:
    """One threshold: the feature is at least (or at most) the bound."""

    feature: str
    at_least: bool
    bound: float

    def holds(self, values):
        value = values[self.feature]
        return value >= self.bound if self.at_least else value <= self.bound

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<='} {self.bound:.6g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    held = np.ones(len(next(iter(values.values()))), bool)
    for condition in rule:
        held &= condition.holds(values)
    return held


def _best_condition(values: dict[str, np.ndarray], poor: np.ndarray) -> tuple[float, Condition] | None:
    """The threshold with the largest information gain for poor documents."""
    best = None
    before = np.log2(poor.mean())
    for name, column in values.items():
        order = np.argsort(column, kind="stable")
        value, hits = column[order], np.cumsum(poor[order])
        last = np.flatnonzero(np.append(value[1:] > value[:-1], False))  # where a cut separates two values
        if not len(last):
            continue
        for at_least in (False, True):
            p = hits[-1] - hits[last] if at_least else hits[last]
            n = len(value) - 1 - last if at_least else last + 1
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), -1)
            i = int(gain.argmax())
            bound = float(value[last[i] + 1] if at_least else value[last[i]])
            if gain[i] > 1e-9 and (best is None or gain[i] > best[0]):
                best = (float(gain[i]), Condition(name, at_least, bound))
    return best


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, precision: float = LEAST_PRECISION, most: int = 20) -> list[Rule]:
    """Rules for poor documents, in the order they are to be tried.

    Every third document is kept for pruning. Learning ends when a pruned rule
    is right too seldom or no poor documents are left.
    """
    left, prunes, rules = np.ones(len(poor), bool), np.arange(len(poor)) % 3 == 2, []
    while len(rules) < most and poor[left & ~prunes].any():
        rule: Rule = ()
        inside = left & ~prunes
        while not poor[inside].all() and len(rule) < 5:
            found = _best_condition({k: v[inside] for k, v in values.items()}, poor[inside])
            if found is None:
                break
            rule = (*rule, found[1])
            inside &= found[1].holds(values)
        worth = []
        for k in range(1, len(rule) + 1):
            held = _covered(rule[:k], values) & left & prunes
            p, n = int(poor[held].sum()), int(held.sum())
            worth.append(((2 * p - n) / max(n, 1), p, -k, (p + 1) / (n + 2)))
        if not worth or max(worth)[3] < precision:
            break
        rule = rule[: -max(worth)[2]]
        rules.append(rule)
        left &= ~_covered(rule, values)
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> list[Rule]:
    """Learn rules from at most ``rows`` labelled documents (label column quality, 0 poor and 1 good)."""
    own = with_counts(labelled_sample(docs, labels, "quality", rows))
    table = own.select("label", *(c.alias(n) for n, c in features().items())).toPandas()
    table = table.sort_values(list(table.columns)).sample(frac=1, random_state=0)  # the same rows in the same order each time
    return learn_rules({n: table[n].to_numpy() for n in features()}, (table.label == 0).to_numpy()) if len(table) else []


def rule_number(rules: list[Rule], counts: str = "counts") -> Column:
    """The number of the first rule that a document meets, from 1; null if it meets none."""
    values, out = features(counts), F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.holds(values)
        out = F.when(met, F.lit(i)).otherwise(out)
    return out


def base_failed(counts: str = "counts") -> Column:
    """Too short, or more than half of the words in repeated three-word windows."""
    return (F.col(f"{counts}.n_words") < MIN_WORDS) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * F.col(f"{counts}.n_words"))


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``quality``: the counts of each text, whether the base checks failed, the rule met, and whether it is kept.

    An empty or null text fails the base checks. Any column named ``quality`` is replaced.
    """
    counted = with_counts(docs, "quality")
    verdict = F.struct("quality.*", base_failed("quality").alias("base_failed"), rule_number(rules, "quality").alias("rule"))
    return counted.withColumn("quality", verdict).withColumn(
        "quality", F.col("quality").withField("kept", ~F.col("quality.base_failed") & F.col("quality.rule").isNull())
    )


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass the base checks and meet no rule, with their own columns."""
    names = {c: f"_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    kept = judge(docs.withColumnsRenamed(names), rules).where("quality.kept")
    return kept.select(*(F.col(names.get(c, c)).alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document under ``root``, by rules learned from its labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    judged = judge(docs, fit_rules(docs, read_table(spark, root, "labels")))
    return judged.select("doc_id", *(f"quality.{c}" for c in (*COUNTS[:5], "base_failed", "kept", "rule")))
