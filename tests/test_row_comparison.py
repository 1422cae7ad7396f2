"""Tests for counting row differences between two tables."""

from settlebook.metering import measure_actions
from settlebook.operators.merge import count_differences
from tests.test_shuffle_volume import ROW_COUNT, make_wide_rows


def test_count_differences_shuffles_only_row_fingerprints(spark):
    before_df = make_wide_rows(spark)
    after_df = before_df.filter("id >= 3").unionByName(before_df.filter("id IN (5, 6)"))
    [(counts, usage)] = measure_actions(
        spark, [count_differences(before_df, after_df).first]
    )
    assert tuple(counts) == (2, 3) and usage.bytes_shuffled < 30 * 2 * ROW_COUNT
