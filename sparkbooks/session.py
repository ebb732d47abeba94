"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "sparkbooks", checkpoint: str | None = None
) -> SparkSession:
    """A local session configured like the cluster default: UTC, AQE, no UI."""
    builder = SparkSession.builder
    if checkpoint is not None:
        builder = builder.config(CHECKPOINT_CONF, checkpoint)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. A local session with
    no setting gets a fresh folder of its own, which is then recorded as the
    session's checkpoint folder.
    """
    conf = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        return conf
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sparkbooks-"))
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, under the shared folder."""
    path = os.path.join(checkpoint_dir(spark), "sparkbooks", job, uuid.uuid4().hex)
    return path


def spread(df, *cols: str):
    """Hash-partition ``df`` into ``spark.sql.shuffle.partitions`` tasks.

    For inputs that are small on disk but costly per row (JSON rule files,
    whole journal files, rules about to be expanded into occurrences). An
    explicit count keeps adaptive execution from coalescing the few rows
    back into a single task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)
