"""Partition sizing: scale the number of tasks with the input to keep task size bounded."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from settlebook.session import default_settings
from settlebook.sources.files import get_path_size_bytes

# Config key for the target bytes of Parquet input per shuffle partition.
PARTITION_BYTES_SETTING = "spark.settlebook.partitionBytes"
DEFAULT_PARTITION_BYTES = 8 << 20

# A sort needs about ten times the rows' Parquet size in memory, and one task may run several sorts.
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_MAX_PARTITIONS = 20_000

# Prevents streams that start concurrently from reading each other's partition override as the original value.
_startup_lock = Lock()


def estimate_shuffle_partitions(*dfs: DataFrame) -> int:
    """Estimate the shuffle partition count from input size, with the session's setting as the minimum."""
    conf = dfs[0].sparkSession.conf
    estimate = sum(map(_max_source_bytes, dfs)) // int(
        conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
    )
    return max(
        int(conf.get("spark.sql.shuffle.partitions")), min(estimate, _MAX_PARTITIONS)
    )


@contextmanager
def small_tasks(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily default to small tasks and this initial shuffle partition count. AQE coalesces small partitions."""
    partition_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)
    }
    with default_settings(spark, SMALL_TASK_SETTINGS | partition_settings):
        yield


@contextmanager
def stream_partitions(stream: DataFrame) -> Iterator[None]:
    """Set the shuffle partition count for a stream started in this context, based on its source file size.

    Spark records the count in a new checkpoint; a resumed stream keeps its checkpointed count.
    """
    conf = stream.sparkSession.conf
    key = "spark.sql.shuffle.partitions"
    with _startup_lock:
        original = conf.get(key)
        estimate = str(estimate_shuffle_partitions(stream))
        if estimate != original:
            conf.set(key, estimate)
        try:
            yield
        finally:
            if estimate != original:
                conf.set(key, original)


def _max_source_bytes(df: DataFrame) -> int:
    """Return the size of the largest source that `df` reads, ignoring sources of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        _get_leaf_bytes(df.sparkSession, leaves.apply(i)) for i in range(leaves.size())
    )
    return max((size for size in sizes if size < 1 << 50), default=0)


def _get_leaf_bytes(spark: SparkSession, leaf: JavaObject) -> int:
    if not leaf.isStreaming():
        return int(str(leaf.stats().sizeInBytes()))
    # Spark has no statistics for streaming sources, but a file source can be sized from its files.
    if leaf.nodeName() != "StreamingRelation":
        return 0
    path = leaf.dataSource().options().get("path")
    return get_path_size_bytes(spark, path.get()) if path.isDefined() else 0
