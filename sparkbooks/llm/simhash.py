"""SimHash fingerprints and groups of near-copies by generalised pigeonhole search.

Two fingerprints within ``distance`` bits of each other must agree closely on
at least one of several parts of their bits. Bits that go together are put
into one part, and each part gets its own threshold: with thresholds that sum
to ``distance - parts + 1``, a pair within the distance is within the
threshold of some part (a part with threshold -1 is not probed). The
thresholds with the fewest estimated candidates are found by dynamic
programming. Each distinct fingerprint is then stored under its value in every
probed part, and under the values around it; rows that meet under one key are
compared bit by bit.

Only distinct fingerprints take part in the search, so exact copies cost
nothing. Where many different fingerprints share a key, the rest of their bits
is parted again, which keeps every link and bounds what one task compares.
Within a key, links are reduced to those that join its groups; no pairs are
listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.llm.components import connected_components
from sparkbooks.llm.names import unused
from sparkbooks.session import job_dir
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sources.tables import read_table

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
BITS = 64

#: How many parts the bits may be divided into; the cheapest by estimate is taken.
PART_CHOICES = (2, 3)

#: Distinct fingerprints from which correlations and candidate counts are estimated.
SAMPLE = 2000

#: More distinct fingerprints than this under one key are parted again.
CROWD = 500

#: What storing one more key costs, in candidate comparisons.
KEY_COST = 20.0


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 without words.

    A to Z are lower-cased and words end at ASCII white space. A text of fewer
    words than a shingle is one shingle. A bit is 1 if it is set in over half
    of the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, digest = memoryview(b" ".join(words)), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in zip(starts, stops)), np.uint64, len(stops))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add each text's fingerprint as a signed 64-bit integer. No shuffle."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, prints(F.col(text).cast("binary")))


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bit positions into ``parts`` even groups of bits that go together.

    Each group starts with the bit left over that is most correlated with
    others and takes the bit most correlated with the group until it is full.
    """
    spread = bits.std(axis=0)
    centred = (bits - bits.mean(axis=0)) / np.where(spread > 0, spread, 1)
    linked = np.abs(centred.T @ centred) / max(1, len(bits))
    np.fill_diagonal(linked, 0)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda i: (linked[i, left].max(), -i))]
        while len(group) < size:
            group.append(max((i for i in left if i not in group), key=lambda i: (linked[i, group].mean(), -i)))
        groups.append(sorted(group))
        left = [i for i in left if i not in group]
    return groups


def allocate(costs: list[dict[int, float]], total: int) -> tuple[float, tuple[int, ...]]:
    """The cheapest thresholds, one per part, that sum to ``total``; costs[i][t] is what t costs in part i."""
    best = {0: (0.0, ())}
    for part in costs:
        step: dict[int, tuple[float, tuple[int, ...]]] = {}
        for used, (spent, chosen) in best.items():
            for t, cost in part.items():
                offer = (spent + cost, (*chosen, t))
                if used + t not in step or offer < step[used + t]:
                    step[used + t] = offer
        best = step
    return best[total]


def plan_parts(sample: np.ndarray, total: int, distance: int = DISTANCE, choices: tuple[int, ...] = PART_CHOICES) -> list[tuple[list[int], int]]:
    """Bit positions and threshold of each part to probe, for ``total`` distinct fingerprints.

    Candidate counts are estimated from how often two fingerprints of the
    sample lie within a threshold in a part; every stored key adds its cost.
    """
    bits, plans = _bits(sample if len(sample) else np.zeros(2, np.int64)), []
    for parts in choices:
        groups, costs = correlated_parts(bits, parts), []
        for group in groups:
            own = bits[:, group].astype(np.float32)
            apart = own @ (1 - own).T
            apart = (apart + apart.T)[np.triu_indices(len(own), 1)]
            cost, keys = {-1: 0.0}, 0
            for t in range(distance + 1):
                keys += math.comb(len(group), t)
                near = max((apart <= t).mean() if len(apart) else 0, keys / 2.0 ** len(group))
                cost[t] = float(total) ** 2 / 2 * near + KEY_COST * keys * total
            costs.append(cost)
        spent, chosen = allocate(costs, distance - parts + 1)
        plans.append((spent, [(g, t) for g, t in zip(groups, chosen, strict=True) if t >= 0]))
    return min(plans, key=lambda x: x[0])[1]


def _signed(positions) -> int:
    return int(np.uint64(sum(1 << i for i in positions)).astype(np.int64))


def _keys(print_: Column, plan: list[tuple[list[int], int]]) -> Column:
    """Every key a fingerprint is stored under, with the bits that the key leaves free."""

    def stored(part: int, group: list[int], threshold: int) -> Column:
        flips = [_signed(c) for k in range(threshold + 1) for c in combinations(group, k)]
        free = F.lit(_signed(set(range(BITS)) - set(group)))
        value = lambda flip: F.xxhash64(F.lit(part), print_.bitwiseXOR(flip).bitwiseAND(F.lit(_signed(group))))
        return F.transform(F.array(*map(F.lit, flips)), lambda flip: F.struct(value(flip).alias("key"), free.alias("free")))

    each = [stored(i, *part) for i, part in enumerate(plan)]
    return F.explode(F.flatten(F.array(*each)))


def _part_again(crowded: DataFrame, depth: int, distance: int) -> DataFrame:
    """Store the rows of crowded keys under parts of the bits that their key left free.

    Bit i goes to part ``i // 3**depth % 3`` (for a distance of 2), so that
    each depth divides what the ones before it left together.
    """
    n = distance + 1
    masks = [_signed(i for i in range(BITS) if i // n**depth % n == j) for j in range(n)]
    again = F.array(
        *(
            F.struct(
                F.xxhash64(F.lit(depth), F.lit(j), "key", F.col("print").bitwiseAND(F.col("free")).bitwiseAND(F.lit(mask))).alias("key"),
                F.col("free").bitwiseAND(F.lit(~mask)).alias("free"),
            )
            for j, mask in enumerate(masks)
        )
    )
    return crowded.select("print", F.explode(again).alias("k")).select("k.key", "k.free", "print")


def group_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join fingerprints within ``distance`` under one key, one fewer than each joined group has members.

    ``keys`` is sorted. Rows are compared with those one further down, two
    further down and so on, as long as some pair shares a key.
    """
    bits = prints.view(np.uint64)  # of signed numbers, the bits of the absolute value would be counted
    root, at, step = np.arange(len(keys)), np.arange(len(keys)), 0
    while len(at):
        step += 1
        at = at[at < len(keys) - step]
        at = at[keys[at] == keys[at + step]]
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while len(near) and (root != (up := root[root])).any():
            root = up
    joined = np.flatnonzero(root != np.arange(len(keys)))
    return prints[joined], prints[root[joined]]


def near_links(spark: SparkSession, prints: DataFrame, folder: str, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column print) within ``distance`` bits of each other."""
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("print"), "print").limit(SAMPLE).toPandas()["print"].to_numpy(np.int64)
    plan = plan_parts(sample, total, distance)
    rows = prints.select("print", _keys(F.col("print"), plan).alias("k")).select("k.key", "k.free", "print")
    found = []
    depth = 0
    while True:
        rows = write_and_read(spark, rows, f"{folder}/keys{depth}")
        sizes = rows.groupBy("key").count()
        if n_parts_left(depth, distance) and not (crowds := sizes.where(F.col("count") > CROWD)).isEmpty():
            found.append(rows.join(crowds, "key", "left_anti"))
            rows = _part_again(rows.join(crowds, "key", "left_semi"), depth, distance)
            depth += 1
        else:
            found.append(rows)
            break

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                keys, values = np.concatenate([keys, batch.column(0).to_numpy()]), np.concatenate([values, batch.column(1).to_numpy()])
                cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            else:
                cut = len(keys)
            if cut:
                a, b = group_links(keys[:cut], values[:cut], distance)
                yield pa.record_batch({"a": a, "b": b})
                keys, values = keys[cut:], values[cut:]

    parts = [f.select("key", "print") for f in found]
    every = reduce(DataFrame.unionByName, parts)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return every.repartition(n, "key").sortWithinPartitions("key", "print").mapInArrow(compare, "a long, b long")


def n_parts_left(depth: int, distance: int) -> bool:
    """Whether bits can be divided once more by the digits of their positions."""
    return (distance + 1) ** depth < BITS


def near_groups(spark: SparkSession, prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Per distinct fingerprint (column print) its group: (print, group), the smallest fingerprint reachable.

    Fingerprints with a link in ``distance`` bits are in one group, and so are
    those connected through others.
    """
    folder = job_dir(spark, "simhash")
    links = write_and_read(spark, near_links(spark, prints, folder, distance), f"{folder}/links")
    roots = connected_components(spark, links)
    return prints.join(roots, prints["print"] == roots.node, "left").select("print", F.coalesce("root", "print").alias("group"))


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (doc_id, text): (doc_id, text_key, fingerprint, component_id).

    ``component_id`` is the smallest doc_id in the row's group. Null texts and
    texts without words have fingerprint 0 and are linked like others. Rows
    with a null doc_id belong to groups and join them, but name none: a group
    of only such rows has a null component_id. Repeated rows are all returned.
    ``text_key`` is a hash of the text, to tell apart rows that share a doc_id.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "simhash")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    keyed = with_fingerprints(keyed, "text", "print", shingle_words).select("doc_id", "text_key", "print")
    keyed = write_and_read(spark, keyed, f"{folder}/documents")
    firsts = write_and_read(spark, keyed.groupBy("print").agg(F.min("doc_id").alias("first")), f"{folder}/prints")
    groups = near_groups(spark, firsts.select("print"), distance)
    groups = write_and_read(spark, groups.join(firsts, "print"), f"{folder}/groups")
    smallest = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "group").select("print", "component_id")
    return keyed.join(named, "print").select("doc_id", "text_key", F.col("print").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The documents left when one of each group of near-copies stays: the one with the smallest doc_id.

    Columns are those of ``docs``. Of rows equal in doc_id and text one stays;
    where different texts in one group share the smallest doc_id, one of them.
    """
    found = near_copies(docs, shingle_words, distance)
    # A group without any doc_id is told apart by its fingerprint.
    group = [F.col("component_id"), F.when(F.col("component_id").isNull(), F.col("fingerprint"))]
    stays = (
        found.where("doc_id <=> component_id")
        .groupBy(*(g.alias(f"g{i}") for i, g in enumerate(group)))
        .agg(F.min(F.struct("doc_id", "text_key")).alias("row"))
    )
    own_id, own_key, text_key = unused(docs, "kept_id", "kept_key", "text_key")
    stays = stays.select(F.col("row.doc_id").alias(own_id), F.col("row.text_key").alias(own_key))
    keyed = docs.withColumn(text_key, F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.col(text_key) == F.col(own_key))
    return keyed.join(stays, same, "left_semi").dropDuplicates(["doc_id", text_key]).drop(text_key)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint in hexadecimal and smallest near-copy of every document under ``root``."""
    found = near_copies(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
