"""Session settings and the shared work folder.

The jobs write zones and checkpoints under the folder that the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors. Only when a
session has none (a local run or a test) does :func:`shared_folder` create a local
one and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the pipeline is designed for: adaptive execution re-plans joins with
# measured sizes, splits skewed partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 100


def build_session(master: str | None = None, app_name: str = "pollstar", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` (dots given as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local one is registered only when none is set."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="pollstar-checkpoints-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    return folder


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of ``purpose``."""
    return f"{checkpoint_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_own(spark: SparkSession, folder: str) -> None:
    """Removes a folder that the caller has made itself, in this run, under a new and unique name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def stored(df: DataFrame, purpose: str, rows_per_file: int = 0) -> Iterator[DataFrame]:
    """``df`` computed once and read back from compact files while the context lasts.

    Unlike a persisted table it takes no memory, and little disk. The files lie in a new folder under the
    checkpoint folder, which is removed at the end. ``rows_per_file`` is their most rows each, 0 for any number.
    """
    spark = df.sparkSession
    folder = shared_folder(spark, purpose)
    try:
        df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        remove_own(spark, folder)


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes keep one file open for each partition value a task meets, up to :data:`OPEN_FILES`.

    By default Spark sorts all rows of a task by these values first, to have one file open at a time.
    Wide rows or long texts then fill memory. A task with more values still sorts the rest of its rows.
    """
    before = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)
