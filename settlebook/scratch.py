"""Scratch space on storage shared by all executors.

Intermediate results are written under `spark.checkpoint.dir`, so they survive executor loss.
Nothing is deleted here because lazily evaluated DataFrames may still reference the files.
Configure a retention policy on that directory.
"""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from settlebook.sizing import estimate_shuffle_partitions, small_tasks


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/settlebook/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_in_small_tasks(df: DataFrame) -> DataFrame:
    """Materialize a full-table sort or aggregation, keeping task size bounded as the input grows."""
    with small_tasks(df.sparkSession, estimate_shuffle_partitions(df)):
        return materialize(df)


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="settlebook-")
