"""Read corpus tables from a folder containing one `<name>.parquet` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of `documents`, `labels`, `benchmark`, `embeddings`, `pages` or `conversations`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    The split is reproducible outside Spark. A document with a null ID belongs to every fold, so it
    is excluded from training whichever fold is held out.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(True),
    )


def aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return the mean `label` (between 0 and 1) per `doc_id`, dropping null IDs and labels."""
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
