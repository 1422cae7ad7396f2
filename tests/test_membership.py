"""Tests for removing keys from a large table with a Bloom filter anti join."""

import pytest
from pyspark.sql import functions as F

from settlebook.metering import measure_actions
from settlebook.operators.latest import apply_changes
from settlebook.operators.membership import (
    DEFAULT_FILTER_WORDS,
    FILTER_WORDS_SETTING,
    bloom_anti_join,
)
from tests.builders import make_dataframe


def test_apply_changes_avoids_full_table_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    target = session.range(10_000)
    changes = session.range(100).select(
        "id", F.col("id").alias("change_id"), (F.col("id") < 40).alias("deleted")
    )
    [(actual, usage)] = measure_actions(
        session, [apply_changes(target, changes, "id").collect]
    )
    assert (
        sorted(row.id for row in actual) == list(range(40, 10_000))
        and usage.rows_shuffled < 1000
    )


@pytest.mark.parametrize("filter_words", [DEFAULT_FILTER_WORDS, 1])
def test_bloom_anti_join_keeps_null_and_unmatched_duplicate_keys_at_any_filter_size(
    spark, filter_words
):
    session = spark.newSession()
    session.conf.set(FILTER_WORDS_SETTING, str(filter_words))
    df = make_dataframe(
        session,
        [(n, key) for n, key in enumerate([None, None, 5, 5, 900, 900])],
        "n int, id int",
    )
    keys = make_dataframe(
        session, [(None,), (5,), *[(n,) for n in range(200)]], "id int"
    )
    assert sorted(map(tuple, bloom_anti_join(df, keys, "id").collect())) == [
        (0, None),
        (1, None),
        (4, 900),
        (5, 900),
    ]
