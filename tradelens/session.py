"""Where jobs keep the files they write.

Jobs that persist tables (the warehouse, the lake, checkpoints, stream state) place them in
the shared folder the cluster names in ``spark.checkpoint.dir``. A job never invents a
machine-local folder on a cluster: when the setting is absent it only falls back to a fresh
temporary folder for local-mode sessions.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``, set for local sessions if absent."""
    value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        try:
            value = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            value = None
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    value = tempfile.mkdtemp(prefix="tradelens-")
    spark.conf.set(CHECKPOINT_KEY, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


@contextmanager
def setting(spark: SparkSession, key: str, value) -> Iterator[None]:
    """Jobs started inside run with this session setting."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def open_folders(spark: SparkSession, most: int = 32):
    """Writes started inside keep files of up to ``most`` partition folders open in each task.

    Rows then go to their folder as they come. Only those of further folders are sorted first, which takes
    time and memory for wide rows.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", most)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/tradelens/{purpose}-{uuid.uuid4().hex[:12]}"
