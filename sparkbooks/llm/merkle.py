"""A Merkle manifest of a table: one hash stands for all rows, and proofs show that a row belongs to it.

Rows are hashed to leaves in Spark's own expressions. Per group (such as a
language) leaves lie in the order of their ids, and runs of them are hashed
into parents until one node, the group's root, is left; the groups' roots are
hashed into the root of all in the same way.

A parent keeps a copy of its hash state from before each child. To fold a
changed leaf, each parent on the way up resumes the copy before that child and
takes in the new value and the siblings on the right; nothing on the left is
hashed again.

Trees are built in blocks of consecutive nodes, one small task group each,
level by level, so a group with most of the rows is spread over all tasks.
Each node's position comes from a range partitioning and counts per
partition. Every level is stored in the shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkbooks.session import job_dir
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sources.tables import read_table

#: Children of a parent.
FANOUT = 2

#: Tree levels that one block covers: a block has up to FANOUT ** LEVELS nodes.
LEVELS = 12

#: monotonically_increasing_id counts rows within a partition in this many low bits.
ROW_BITS = 33

NODE = "tree bigint, place bigint, size bigint, hash string"
PATH = "lefts array<string>, rights array<string>, top string, root string"


def leaf_hash(*values: Column) -> Column:
    """Hash of a row's values: ``-`` for null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels_of(size: int, fanout: int, most: int) -> int:
    """Levels above ``size`` nodes until one is left, ``most`` at most."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // fanout), levels + 1
    return levels


class Block:
    """Parents over consecutive nodes, each with its hash states from before every child."""

    def __init__(self, nodes: Sequence[bytes], fanout: int, levels: int):
        self.fanout, self.steps = fanout, []
        for _ in range(levels):
            slots, parents = [], []
            for i in range(0, len(nodes), fanout):
                run, state = nodes[i : i + fanout], hashlib.sha256()
                for j, child in enumerate(run):
                    slots.append((state.copy(), b"".join(run[:j]), b"".join(run[j + 1 :])))
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.steps.append(slots)
            nodes = parents
        self.root = nodes[0]

    def path(self, i: int) -> Iterator[tuple]:
        """Per level above node ``i``: the state before its slot, its left and its right siblings."""
        for slots in self.steps:
            yield slots[i]
            i //= self.fanout


def fold(value: bytes, path: Sequence[tuple]) -> bytes:
    """The root that a node's value leads to, resuming each parent's state before that node."""
    for state, _, right in path:
        state = state.copy()
        state.update(value)
        state.update(right)
        value = state.hexdigest().encode()
    return value


def _placed(spark: SparkSession, rows: DataFrame, group: str, order: Sequence[str], folder: str) -> DataFrame:
    """Store ``rows`` with ``tree`` (one number per group, in their order), ``place`` within it and its ``size``.

    Rows are range-partitioned by group and order, and numbered as they lie.
    Only counts per group and partition pass through a window.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.asc_nulls_first(c) for c in (group, *order)]
    numbered = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    numbered = write_and_read(spark, numbered, f"{folder}/rows").withColumn("part", F.shiftright("at", ROW_BITS))
    spans = numbered.groupBy(F.col(group).alias("same"), F.col("part").alias("in_part")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n")
    )
    whole = Window.partitionBy("same")
    spans = spans.select(
        "same",
        "in_part",
        "first",
        F.min("first").over(whole).alias("tree"),
        F.sum("n").over(whole).alias("size"),
        (F.sum("n").over(whole.orderBy("in_part")) - F.col("n")).alias("before"),
    )
    same = (F.col("part") == F.col("in_part")) & F.col(group).eqNullSafe(F.col("same"))
    placed = numbered.join(spans, same).withColumn("place", F.col("at") - F.col("first") + F.col("before"))
    return placed.select(*rows.columns, "tree", "place", "size")


def _grow(spark: SparkSession, nodes: DataFrame, fanout: int, levels: int, folder: str) -> list[DataFrame]:
    """All stored levels above ``nodes``, block roots by block; the last has one node per tree."""
    block = fanout**levels

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table["size"][0].as_py()
        hashes = [h.encode() for h in table["hash"].to_pylist()]
        root = Block(hashes, fanout, levels_of(size, fanout, levels)).root
        values = [table["tree"][0].as_py(), table["place"][0].as_py() // block, -(-size // block), root.decode()]
        return pa.table([pa.array([v]) for v in values], names=["tree", "place", "size", "hash"])

    found = [nodes]
    while not found[-1].where("size > 1").isEmpty():
        blocks = found[-1].select("tree", "place", "size", "hash").groupBy("tree", F.floor(F.col("place") / block).alias("block"))
        found.append(write_and_read(spark, blocks.applyInArrow(top, NODE), f"{folder}/{len(found)}"))
    return found


def _above(paths: pa.Table) -> tuple[list[tuple], str, str]:
    """The path above a whole block: its states are rebuilt once, from the left siblings."""
    lefts, rights = paths["lefts"][0].as_py(), paths["rights"][0].as_py()
    steps = [(hashlib.sha256(left.encode()), left.encode(), right.encode()) for left, right in zip(lefts, rights, strict=True)]
    return steps, paths["top"][0].as_py(), paths["root"][0].as_py()


def _by_block(nodes: DataFrame, paths: DataFrame, block: int):
    """Nodes in blocks, each with the one path above it."""
    return nodes.groupBy("tree", F.floor(F.col("place") / block).alias("block")).cogroup(paths.groupBy("tree", "place"))


def _descend(
    spark: SparkSession, grown: list[DataFrame], paths: DataFrame, fanout: int, levels: int, folder: str, down_to: int = 1
) -> DataFrame:
    """Paths of the nodes of stored level ``down_to``, from those of the last level."""
    block = fanout**levels

    def inner(nodes: pa.Table, paths: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        above, top, root = _above(paths)
        tree = Block([h.encode() for h in nodes["hash"].to_pylist()], fanout, levels_of(nodes["size"][0].as_py(), fanout, levels))
        ways = [[*tree.path(i), *above] for i in range(nodes.num_rows)]
        lefts, rights = ([[step[k].decode() for step in way] for way in ways] for k in (1, 2))
        texts = pa.list_(pa.string())
        columns = [nodes["tree"], nodes["place"], pa.array(lefts, texts), pa.array(rights, texts), *([v] * nodes.num_rows for v in (top, root))]
        return pa.table(columns, names=["tree", "place", "lefts", "rights", "top", "root"])

    for i in range(len(grown) - 2, down_to - 1, -1):
        nodes = grown[i].select("tree", "place", "size", "hash")
        paths = write_and_read(spark, _by_block(nodes, paths, block).applyInArrow(inner, f"tree bigint, place bigint, {PATH}"), f"{folder}/{i}")
    return paths


def prove(
    spark: SparkSession,
    rows: DataFrame,
    group: str = "lang",
    order: str = "doc_id",
    leaf: str = "leaf",
    changed: str = "changed",
    fanout: int = FANOUT,
    levels: int = LEVELS,
) -> DataFrame:
    """Build the tree over all rows and fold every leaf, or its changed value, back to the root.

    ``leaf`` is the row's hash as hexadecimal text, ``changed`` another value
    for it or null. Returns per row: ``order``, ``leaf``, ``subroot`` (its
    group's root), ``root``, ``proof`` (digest of its siblings from the leaf up,
    left to right) and ``folded_root``. Groups follow each other in their own
    order, null first; so do the rows of a group by ``order``, ties by leaf.
    An empty table gives no rows.
    """
    folder, block = job_dir(spark, "merkle"), fanout**levels
    named = rows.select(F.col(group).alias("grp"), F.col(order).alias("id"), F.col(leaf).alias("hash"), F.col(changed).alias("changed"))
    leaves = _placed(spark, named, "grp", ["id", "hash"], f"{folder}/leaves")
    leaves = write_and_read(spark, leaves.drop("grp"), f"{folder}/placed")
    grown = _grow(spark, leaves, fanout, levels, f"{folder}/nodes")

    # The groups' roots are the leaves of one more tree.
    tops = grown[-1].select(F.col("tree").alias("of"), "hash", F.lit(0).alias("all"))
    tops = write_and_read(spark, _placed(spark, tops, "all", ["of"], f"{folder}/tops"), f"{folder}/tops/placed")
    upper = _grow(spark, tops, fanout, levels, f"{folder}/upper")
    none = F.array().cast("array<string>")
    last = upper[-1].select("tree", "place", none.alias("lefts"), none.alias("rights"), F.lit("").alias("top"), F.col("hash").alias("root"))
    over = _descend(spark, upper, last, fanout, levels, f"{folder}/upper_paths", down_to=0)
    paths = over.join(tops, ["tree", "place"]).select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights", F.col("hash").alias("top"), "root"
    )
    paths = _descend(spark, grown, paths, fanout, levels, f"{folder}/paths")
    id_type = named.schema["id"].dataType.simpleString()

    def folded(nodes: pa.Table, paths: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        above, top, root = _above(paths)
        hashes, changes = nodes["hash"].to_pylist(), nodes["changed"].to_pylist()
        tree = Block([h.encode() for h in hashes], fanout, levels_of(nodes["size"][0].as_py(), fanout, levels))
        siblings_above = b"".join(left + right for _, left, right in above)
        proofs, roots = [], []
        for i, (value, change) in enumerate(zip(hashes, changes, strict=True)):
            way = list(tree.path(i))
            proofs.append(hashlib.sha256(b"".join(left + right for _, left, right in way) + siblings_above).hexdigest())
            roots.append(fold((change or value).encode(), [*way, *above]).decode())
        columns = [nodes["id"], nodes["hash"], [top] * len(proofs), [root] * len(proofs), proofs, roots]
        return pa.table(columns, names=[order, "leaf", "subroot", "root", "proof", "folded_root"])

    # Where a tree is one block, the path above its only node is the one above the block.
    schema = f"`{order}` {id_type}, leaf string, subroot string, root string, proof string, folded_root string"
    return _by_block(leaves, paths, block).applyInArrow(folded, schema)


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document under ``root``, and show that a character count changed by one is noticed.

    The change is made to documents whose id has a checksum that 7 divides;
    a null count stays.
    """
    docs = read_table(spark, root, "documents")
    before, after = [F.col("doc_id"), F.col("source"), F.col("lang")], [F.col("text")]
    more = F.col("n_chars").cast("decimal(20,0)") + 1
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select(
        "doc_id",
        "lang",
        leaf_hash(*before, F.col("n_chars"), *after).alias("leaf"),
        F.when(tampered, leaf_hash(*before, more, *after)).alias("changed"),
    )
    proved = prove(spark, leaves)
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.col("proof").alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
