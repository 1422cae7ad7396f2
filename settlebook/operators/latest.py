"""Top-N per group, deduplication by version, and change data capture (CDC) merges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlebook.operators.membership import bloom_anti_join


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit within each input partition before the shuffle, so a skewed
    group sends at most `n` rows per partition to its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by `version_columns`, treating null as the oldest."""
    newest_first = [F.desc_nulls_last(column) for column in version_columns]
    return top_per_group(df, keys, newest_first, 1, "_rank").drop("_rank")


def apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a change feed to `target`.

    For each changed key, the change with the highest `change_id` replaces all rows with that key,
    or removes them if it is a delete. Replayed and out-of-order changes do not affect the result.
    """
    latest_changes = latest_per_key(changes, [key], ["change_id"])
    return bloom_anti_join(target, changes, key).unionByName(
        latest_changes.filter(~F.col("deleted")).select(*target.columns)
    )
