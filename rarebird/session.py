"""Spark session helpers and the shared work folder.

Jobs that write intermediate tables (fitted transforms, models, checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by every executor, so written tables survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[8]",
    app_name: str = "rarebird",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    ``checkpoint_dir`` is only applied when the session does not already name
    one, so a cluster's own setting always wins.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not _configured_checkpoint_dir(spark) and checkpoint_dir:
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    sc_dir = spark.sparkContext.getCheckpointDir()
    return sc_dir or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set from ``spark.checkpoint.dir``.

    When the session names none: a local-mode session gets a fresh scratch
    folder of its own; on a cluster this is an error, because checkpoints
    must live in a folder every executor shares.
    """
    value = _configured_checkpoint_dir(spark)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "checkpoints and intermediate tables"
            )
        value = tempfile.mkdtemp(prefix="rarebird-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (see :func:`ensure_checkpoint_dir`)."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path for one run of a job, under the shared folder."""
    return "/".join([checkpoint_root(spark), "rarebird", *parts, uuid.uuid4().hex])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as a compressed table to the shared folder and read them from there."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a job's shuffle files when the job is done, for loops that shuffle much and keep little."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
