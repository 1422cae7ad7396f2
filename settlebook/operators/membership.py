"""Bloom filter joins that prefilter a large table by key before it is shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.operators.frames import (
    prepare_skew_join_lookup,
    join_null_safe,
    unique_column_name,
)
from settlebook.scratch import materialize, materialize_in_small_tasks

# Session config for the maximum filter size in 64-bit words. For n keys, n / 4 words give a 1% false positive rate.
FILTER_WORDS_SETTING = "spark.settlebook.filterWords"
DEFAULT_FILTER_WORDS = 1 << 20

# `bloom_semi_join` also accepts keys already hashed with `xxhash64`, in a column of this name.
KEY_HASH = "_key_hash"


def bloom_semi_join(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return the rows of `df` whose `column` occurs in `keys`, plus all rows of any false positive keys.

    The keys are broadcast as a Bloom filter of bounded size. Overfilling it raises the false positive rate,
    which costs time but never drops a match. Unlike Spark's own runtime join filters, this one does not
    depend on optimiser estimates, and it also applies to the elements of an exploded array.
    """
    return df.join(*_build_bloom_filter(df, keys, column), "left_semi")


def split_by_duplicate_keys(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a unique `column` value and possible duplicates, including false positives.

    Only hashes of that column are shuffled. All rows with the same value, including null, stay together.
    """
    key_counts = df.groupBy(F.xxhash64(column).alias(KEY_HASH)).agg(
        F.count("*").alias("copies")
    )
    duplicate_hashes = materialize_in_small_tasks(
        key_counts.filter(F.col("copies") > 1).select(KEY_HASH)
    )
    bloom_filter, might_contain = _build_bloom_filter(df, duplicate_hashes, column)
    return df.join(bloom_filter, might_contain, "left_anti"), df.join(
        bloom_filter, might_contain, "left_semi"
    )


def bloom_anti_join(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return exactly the rows of `df` whose `column` does not occur in `keys`.

    A plain anti-join shuffles all of `df` once `keys` is too large to broadcast. This scans `df`
    twice instead, and only the rows that match the Bloom filter go through the exact anti-join.
    """
    definite_misses, false_positives = split_anti_join(df, keys, column)
    return definite_misses.unionByName(false_positives)


def split_anti_join(
    df: DataFrame, keys: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the `bloom_anti_join` result in two parts: unshuffled rows, and rows from the exact anti-join."""
    lookup = prepare_skew_join_lookup(keys.select(column).distinct())
    if df.schema[column].dataType != keys.schema[column].dataType:
        # Equal values of different types may have different hashes.
        return df.limit(0), df.join(lookup, column, "left_anti").select(*df.columns)
    bloom_filter, might_contain = _build_bloom_filter(df, keys, column)
    false_positives = df.join(bloom_filter, might_contain, "left_semi").join(
        lookup, column, "left_anti"
    )
    return df.join(bloom_filter, might_contain, "left_anti"), false_positives


def selective_anti_join(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Anti-join `df` when `keys` covers most of it, first finding the unmatched keys from `column` alone."""
    unmatched_keys = materialize(
        df.select(column).join(keys.select(column), column, "left_anti")
    )
    return join_null_safe(
        bloom_semi_join(df, unmatched_keys, column),
        unmatched_keys,
        [column],
        "left_semi",
    )


def _build_bloom_filter(
    df: DataFrame, keys: DataFrame, column: str
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of `keys` and the join condition that tests rows of `df` against it."""
    num_words = int(
        df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(DEFAULT_FILTER_WORDS))
    )
    index_column = unique_column_name(df, "word")
    bits_column = unique_column_name(df, "bits")
    if KEY_HASH not in keys.columns:
        keys = keys.select(
            F.xxhash64(F.col(column).try_cast(df.schema[column].dataType)).alias(
                KEY_HASH
            )
        )
    word_index, mask = _word_and_mask(F.col(KEY_HASH), num_words)
    words = keys.groupBy(word_index.alias(index_column)).agg(
        F.bit_or(mask).alias(bits_column)
    )
    word_index, mask = _word_and_mask(F.xxhash64(column), num_words)
    return F.broadcast(words), (word_index == F.col(index_column)) & (
        F.col(bits_column).bitwiseAND(mask) == mask
    )


def _word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    first, second, third = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, offset).bitwiseAND(63).cast("int"),
        )
        for offset in (0, 6, 12)
    )
    return F.pmod(
        F.shiftrightunsigned(key_hash, 18), F.lit(num_words)
    ), first.bitwiseOR(second).bitwiseOR(third)
