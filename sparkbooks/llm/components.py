"""Connected components of a graph held as rows, however large its parts are.

Each round every node takes the smallest label among itself and its
neighbours, then the label of that label, and passes a smaller label of its
neighbours on to its own label's node. Neighbours' labels are combined
before they are shuffled, and the joins can be split where one node has very
many links, so a component with a third of all rows costs no single task more
than others. Labels are stored in the shared folder after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbooks.session import job_dir
from sparkbooks.sinks.store import write_and_read


def connected_components(spark: SparkSession, links: DataFrame, job: str = "components") -> DataFrame:
    """Per node of ``links`` (columns a, b), the smallest node it is linked with: (node, root).

    Links hold in both directions; repeated links and links of a node with
    itself are harmless, rows with a null end are left out. Nodes without a
    link have no row. The number of rounds grows with the logarithm of the
    longest chain.
    """
    folder = job_dir(spark, job)
    both = links.where("a is not null and b is not null and a <> b")
    both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = write_and_read(spark, both, f"{folder}/edges")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    labels = write_and_read(spark, labels, f"{folder}/0")
    step = 0
    while True:
        step += 1
        near = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        # The label's own label: chains shrink to half their length in each round.
        up = labels.select(F.col("node").alias("root"), F.col("root").alias("above"))
        seen = labels.join(near, "node").join(up, "root")
        own = seen.select("node", F.col("root").alias("before"), F.least("root", "near", "above").alias("root"))
        # Without this a long chain in random order would take hundreds of rounds.
        passed = seen.where("near < root").select(F.col("root").alias("node"), F.lit(None).alias("before"), F.col("near").alias("root"))
        new = own.unionByName(passed).groupBy("node").agg(F.min("root").alias("root"), F.max("before").alias("before"))
        new = new.select("node", "root", (F.col("root") < F.col("before")).alias("moved"))
        new = write_and_read(spark, new, f"{folder}/{step}")
        labels = new.select("node", "root")
        if new.where("moved").isEmpty():
            return labels
