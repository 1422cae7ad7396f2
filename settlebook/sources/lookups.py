"""Key lookups that use predicate pushdown to avoid a full table scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.sources.tables import Table

# Each key can cause a Bloom filter false positive. Beyond a few thousand keys, too few row groups are skipped.
MAX_PUSHDOWN_KEYS = 2000


def lookup_by_keys(table: Table, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` appears in `keys_df`, using predicate pushdown or falling back to a semi join."""
    if (matched_df := try_pushdown_lookup(table, keys_df, key)) is not None:
        return matched_df
    return (
        table.read()
        .join(keys_df.select(key), key, "left_semi")
        .select(*table.read().columns)
    )


def try_pushdown_lookup(table: Table, keys_df: DataFrame, key: str) -> DataFrame | None:
    """Look up rows with a pushed-down IN filter, so that Bloom filters can skip non-matching row groups.

    Return None if `key` is not the table's lookup key or there are more than `MAX_PUSHDOWN_KEYS` values.
    """
    if key != table.layout.lookup_key:
        return None
    key_values = [
        value for (value,) in keys_df.select(key).dropna().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    return (
        table.read().filter(F.col(key).isin(key_values))
        if len(key_values) <= MAX_PUSHDOWN_KEYS
        else None
    )
