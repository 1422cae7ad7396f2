"""Rewriting a date partition with many files compacts the small files without shuffling the large ones."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from settlebook.metering import measure_actions
from settlebook.sources.tables import Table
from settlebook.sources.upserts import merge_into
from tests.comparing import rows
from tests.test_shuffle_volume import TEXT_BYTES, make_wide_rows


@pytest.mark.parametrize("day", [date(2026, 5, 1), None])
def test_partition_with_many_large_files_is_rewritten_without_shuffle(
    spark, tmp_path, day
):
    table = Table(spark, str(tmp_path), "day")
    initial_df = make_wide_rows(spark).withColumn("day", F.lit(day).cast("date"))
    table.replace(initial_df.filter("id >= 10").repartition(6), is_copy=True)
    table.append(initial_df.filter("id < 10"))
    assert not table.roomy_partitions({day})
    updates_df = initial_df.filter("id IN (0, 100)").withColumn(
        "text", F.lit("changed")
    )
    [(merge_result, usage)] = measure_actions(
        spark, [lambda: merge_into(table, updates_df, "id")]
    )
    assert merge_result.updated == 2 and usage.bytes_shuffled < TEXT_BYTES / 10
    assert rows(table.read()) == rows(
        initial_df.filter("id NOT IN (0, 100)").unionByName(updates_df)
    )
