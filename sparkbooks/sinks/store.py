"""Write a DataFrame to a folder and read it back with its own schema.

Reading back a stored result cuts the lineage at a durable copy in shared
storage, so later stages and lost executors restart from the files rather
than recomputing the whole plan. Partition columns keep their types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_and_read(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    compression: str | None = None,
) -> DataFrame:
    """Store ``df`` as Parquet at a new ``path`` and return a scan of it, columns in order.

    The default mode refuses to write over an existing folder. ``compression``
    is by default the session's.
    """
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_stored(spark, df, path)


def read_stored(spark: SparkSession, like: DataFrame, path: str) -> DataFrame:
    """Scan a folder written from ``like``, with ``like``'s schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def clustered(df: DataFrame, *cols: str) -> DataFrame:
    """Range-partition and sort ``df`` by ``cols`` before a partitioned write.

    Each task then covers a contiguous range (say, a few months and the
    books within them) and writes a few large sorted files, instead of
    every task writing a small file into every partition folder. Range
    bounds are sampled, so a heavy month or book is split across tasks.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
