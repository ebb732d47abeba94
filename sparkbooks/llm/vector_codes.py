"""Vector compression: each part of a vector becomes the index of a learned codebook entry.

Codebooks are learned by rounds of assigning parts to their nearest entry and
moving the entries to the mean of their parts. Metric trees make the rounds
cheap. Vectors are divided into chunks, and each part position of a chunk has
a tree built middle-out: about the square root of its points become anchors,
each owning the points nearest to it; anchors are joined pairwise up to one
ball, and large ones are divided in the same way below. A ball caches the sum
and count of its points. A round passes each ball the list of entries that may
still own a point of it; the list shrinks on the way down, and a ball with one
entry left is added to it as a whole.

Arithmetic is on integers and exact: trees change the time taken, never the
result. The trees are stored once; each round reads them and sends one row per
task and entry. Codebooks are the only data that pass through the driver, and
their size is fixed by the parameters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.session import job_dir
from sparkbooks.sinks.store import write_and_read
from sparkbooks.sources.tables import read_table

#: A component x is taken as the integer floor(SCALE * x).
SCALE = 1024

#: Components from here on count as not finite: the error of longer vectors would not fit a 64-bit integer.
TOO_LARGE = 2.0**14

#: Vectors with trees of their own together.
CHUNK = 4096

#: A ball of no more points is not divided.
SMALL_BALL = 48

#: Stored chunks sent to a Python worker at once.
CHUNKS_A_BATCH = 32

#: Products of integers are exact in 64-bit floats up to here.
EXACT_FLOAT = 2.0**52

TREE = "struct<place:array<int>,points:array<int>,balls:array<int>,centres:array<double>,radii:array<double>,sums:array<bigint>>"


def _anchors(points: np.ndarray) -> np.ndarray:
    """The anchor that owns each point. Every new anchor is the farthest point of the widest one."""
    far = int(np.argmax(((points - points.mean(axis=0)) ** 2).sum(axis=1)))
    centres, owner = [points[far]], np.zeros(len(points), np.int64)
    distance = np.sqrt(((points - points[far]) ** 2).sum(axis=1))
    for new in range(1, int(np.ceil(np.sqrt(len(points))))):
        far = int(np.argmax(distance))
        if distance[far] == 0:
            break  # all points lie on anchors
        apart = np.sqrt(((np.array(centres) - points[far]) ** 2).sum(axis=1))
        # A point less than half as far from its anchor as the new one is can't be nearer to the new one.
        open_ = np.flatnonzero(distance > apart[owner] / 2)
        to_new = np.sqrt(((points[open_] - points[far]) ** 2).sum(axis=1))
        nearer = to_new < distance[open_]
        owner[open_[nearer]], distance[open_[nearer]] = new, to_new[nearer]
        centres.append(points[far])
    return np.unique(owner, return_inverse=True)[1]


def _join(centres: np.ndarray, radii: np.ndarray, counts: np.ndarray) -> list:
    """Nested pairs of anchor numbers: the two balls that fit the smallest common ball are joined first."""
    nodes, centres, radii, counts = list(range(len(radii))), centres.copy(), radii.copy(), counts.astype(float)
    width = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2)) + radii[:, None] + radii[None]
    np.fill_diagonal(width, np.inf)
    for _ in range(len(nodes) - 1):
        i, j = divmod(int(np.argmin(width)), len(nodes))
        both = counts[i] + counts[j]
        centre = (centres[i] * counts[i] + centres[j] * counts[j]) / both
        radii[i] = max(radii[k] + np.sqrt(((centres[k] - centre) ** 2).sum()) for k in (i, j))
        nodes[i], centres[i], counts[i] = [nodes[i], nodes[j]], centre, both
        row = np.sqrt(((centres - centre) ** 2).sum(axis=1)) + radii + radii[i]
        row[np.isinf(width[i])] = np.inf  # itself, and balls joined before
        row[j] = np.inf
        width[i], width[:, i], width[j], width[:, j] = row, row, np.inf, np.inf
        top = i
    return nodes[top] if len(nodes) > 1 else nodes[0]


def build_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """A metric tree over rows of integers.

    ``place`` lists the rows in the order of the tree, ``balls`` holds per ball
    its first and last place and the number of its second child (0 for none;
    the first child comes right after its parent).
    """
    floats = points.astype(np.float64)
    order, balls = [], []

    def add(rows: np.ndarray) -> None:
        number = len(balls)
        balls.append([len(order), len(order) + len(rows), 0])
        owner = _anchors(floats[rows]) if len(rows) > SMALL_BALL else np.zeros(len(rows), np.int64)
        counts = np.bincount(owner)
        if len(counts) == 1:
            order.extend(rows.tolist())
            return
        parts = [rows[owner == k] for k in range(len(counts))]
        centres = np.array([floats[part].mean(axis=0) for part in parts])
        radii = np.array([np.sqrt(((floats[p] - c) ** 2).sum(axis=1).max()) for p, c in zip(parts, centres, strict=True)])
        below(number, _join(centres, radii, counts), parts)

    def below(number: int, pair: list, parts: list[np.ndarray]) -> None:
        for child, node in enumerate(pair):
            if child:
                balls[number][2] = len(balls)
            if isinstance(node, list):
                balls.append([len(order), 0, 0])
                inner = len(balls) - 1
                below(inner, node, parts)
                balls[inner][1] = len(order)
            else:
                add(parts[node])

    add(np.arange(len(points)))
    place, spans = np.array(order), np.array(balls)
    ordered = points[place].astype(np.int64)
    upto = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(ordered, axis=0)])
    sums = upto[spans[:, 1]] - upto[spans[:, 0]]
    centres = sums / (spans[:, 1] - spans[:, 0])[:, None]
    radii = [np.sqrt(((ordered[a:b] - c) ** 2).sum(axis=1).max()) for (a, b, _), c in zip(balls, centres, strict=True)]
    return {"place": place, "points": ordered, "balls": spans, "centres": centres, "radii": np.array(radii), "sums": sums}


def nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Index of the entry nearest to each point, by exact squared distance, ties to the lower index."""
    largest = float(max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * points.shape[1] * largest**2 < EXACT_FLOAT else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    return np.argmin((entries**2).sum(axis=1) - 2 * (points @ entries.T), axis=1)


def assign(tree: dict[str, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The entry nearest to each place of the tree, and (ball, entry) for balls that belong to one entry as a whole."""
    balls, centres, radii, points = tree["balls"].tolist(), tree["centres"], tree["radii"].tolist(), tree["points"]
    floats = entries.astype(np.float64)
    apart = np.sqrt(((floats[:, None] - floats[None]) ** 2).sum(axis=2))
    codes, owned = np.empty(len(points), np.int64), []
    waiting = [(0, np.arange(len(entries)))]
    while waiting:
        ball, candidates = waiting.pop()
        first, last, second = balls[ball]
        squares = ((floats[candidates] - centres[ball]) ** 2).sum(axis=1)
        best = int(np.argmin(squares))
        # The whole ball lies on the best entry's side of the plane between it and a farther entry.
        margin = 2 * apart[candidates[best], candidates] * radii[ball]
        candidates = candidates[squares - squares[best] <= margin + 1e-9 * (squares + margin + 1)]
        if len(candidates) == 1:
            codes[first:last] = candidates[0]
            owned.append((ball, int(candidates[0])))
        elif second:
            waiting += [(ball + 1, candidates), (second, candidates)]
        else:
            codes[first:last] = candidates[nearest(points[first:last], entries[candidates])]
    return codes, owned


def entry_sums(tree: dict[str, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the points nearest to each entry; whole balls add their cached sums."""
    codes, owned = assign(tree, entries)
    sums, counts = np.zeros(entries.shape, np.int64), np.bincount(codes, minlength=len(entries))
    single = np.ones(len(codes), bool)
    for ball, entry in owned:
        first, last, _ = tree["balls"][ball]
        sums[entry] += tree["sums"][ball]
        single[first:last] = False
    np.add.at(sums, codes[single], tree["points"][single])
    return sums, counts


def _chunk_rows(batches: Iterator[pa.RecordBatch], parts: int, width: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def stored(rows: pa.Table) -> pa.RecordBatch:
        ints = rows["ints"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, parts, width)
        trees = [{k: v.ravel() for k, v in build_tree(ints[:, part]).items()} for part in range(parts)]
        columns = [pa.array([rows[name].to_pylist()], schema.field(name).type) for name in ("vec_id", "label")]
        return pa.RecordBatch.from_arrays([*columns, pa.array([trees], schema.field("trees").type)], schema=schema)

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= CHUNK:
            table = pa.Table.from_batches(waiting)
            whole = size - size % CHUNK
            for start in range(0, whole, CHUNK):
                yield stored(table.slice(start, CHUNK))
            waiting, size = table.slice(whole).to_batches(), size - whole
    if size:
        yield stored(pa.Table.from_batches(waiting))


def _trees(row: pa.Scalar, width: int) -> Iterator[dict[str, np.ndarray]]:
    """The stored trees of a chunk, one per part position."""
    shapes = {"points": (-1, width), "balls": (-1, 3), "centres": (-1, width), "sums": (-1, width)}
    for part in range(len(row.values)):
        fields = {name: row.values.field(name)[part].values.to_numpy() for name in ("place", "points", "balls", "centres", "radii", "sums")}
        yield {name: values.reshape(shapes.get(name, -1)) for name, values in fields.items()}


@contextmanager
def _few_rows_a_batch(spark: SparkSession):
    """Chunks are rows of about a megabyte, so fewer of them go to a worker at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(CHUNKS_A_BATCH))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < TOO_LARGE, F.lit(False)))


def _integers(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))


def learn_codebooks(spark: SparkSession, trees: DataFrame, start: np.ndarray, rounds: int) -> np.ndarray:
    """Move the entries of ``start`` (part, entry, position) to the floored mean of their parts, ``rounds`` times."""
    books, width = start.copy(), start.shape[2]
    names = [f"s{i}" for i in range(width)]
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(books)

        def summed(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            books = shared.value
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for row in batch.column("trees"):
                    for part, tree in enumerate(_trees(row, width)):
                        more, n = entry_sums(tree, books[part])
                        sums[part] += more
                        counts[part] += n
            part, entry = np.nonzero(counts)
            used = [part, entry, counts[part, entry], *sums[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)) for a in used], names=["part", "entry", "n", *names])

        schema = ",".join(f"{name} bigint" for name in ("part", "entry", "n", *names))
        found = trees.select("trees").mapInArrow(summed, schema).groupBy("part", "entry")
        # A sum of very many parts may pass 64 bits.
        totals = found.agg(*(F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in ("n", *names))).collect()
        for row in totals:
            books[row.part, row.entry] = [int(row[c]) // int(row.n) for c in names]
        shared.unpersist()
    return books


def compress(
    spark: SparkSession, vectors: DataFrame, vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position).

    ``vectors`` has ``vec_id``, ``label`` and the vector column; other columns
    are not read. Each row gives (vec_id, label, codes, error): one entry index
    per part, and the sum of the squared distances to these entries. Entries
    start from the vectors with the smallest ids, ties by their components.

    Left out are null vectors, those with null, non-finite or enormous
    components, and those not as long as the one with the smallest id. Rows
    that repeat an id are all coded; null ids come last. Without any vector
    there are no rows and no entries.
    """
    kept = vectors.select("vec_id", "label", F.col(vector).alias("v")).where(F.col("v").isNotNull() & _usable(F.col("v")))
    ints = kept.select("vec_id", "label", _integers(F.col("v")).alias("ints"))
    first = ints.orderBy(F.asc_nulls_last("vec_id"), "ints").limit(1).collect()
    length = len(first[0].ints) if first else 0
    if length % parts or (first and not length):
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    width = length // parts
    ints = ints.where(F.size("ints") == length)
    start = ints.orderBy(F.asc_nulls_last("vec_id"), "ints").limit(entries).collect()
    books = np.array([row.ints for row in start], np.int64).reshape(len(start), parts, width).transpose(1, 0, 2)

    types = {field.name: field.dataType.simpleString() for field in kept.schema}
    chunks = f"vec_id array<{types['vec_id']}>, label array<{types['label']}>, trees array<{TREE}>"
    arrow = spark.createDataFrame([], chunks).toArrow().schema
    folder = job_dir(spark, "vector_codes")
    built = ints.mapInArrow(lambda batches: _chunk_rows(batches, parts, width, arrow), chunks)
    trees = write_and_read(spark, built, f"{folder}/trees")
    with _few_rows_a_batch(spark):
        books = learn_codebooks(spark, trees, books, rounds)
        coded = trees.mapInArrow(_coder(spark, books), f"vec_id {types['vec_id']}, label {types['label']}, codes array<int>, error bigint")
        return write_and_read(spark, coded, f"{folder}/codes"), books


def _coder(spark: SparkSession, books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    shared = spark.sparkContext.broadcast(books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            for i, row in enumerate(batch.column("trees")):
                ids, labels = (batch.column(name)[i].values for name in ("vec_id", "label"))
                codes, error = np.empty((len(ids), len(books)), np.int32), np.zeros(len(ids), np.int64)
                for part, tree in enumerate(_trees(row, books.shape[2])):
                    found, _ = assign(tree, books[part])
                    codes[tree["place"], part] = found
                    error[tree["place"]] += ((tree["points"].astype(np.int64) - books[part][found]) ** 2).sum(axis=1)
                ends = np.arange(len(ids) + 1, dtype=np.int32) * len(books)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([ids, labels, lists, pa.array(error)], names=["vec_id", "label", "codes", "error"])

    return coded


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Compress the embeddings table under ``root``: codes as hex digits, errors per vector and label, and a digest of the codebooks."""
    coded, books = compress(spark, read_table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    hexed = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", hexed.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
