"""Tests that deduplicating transactions to their latest version shuffles only rows with duplicate IDs."""

import pytest
from pyspark.sql import functions as F

from settlebook.metering import measure_actions
from settlebook.models.settled import latest_versions
from settlebook.operators.membership import DEFAULT_FILTER_WORDS, FILTER_WORDS_SETTING
from settlebook.sources.queries import merge_upsert
from tests.builders import extract, make_dataframe, transaction, write_tables
from tests.comparing import rows
from tests.test_shuffle_volume import ROW_COUNT, TEXT_BYTES, make_wide_rows


def test_upsert_shuffles_full_target_only_once(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    transaction_df = extract(spark, [transaction("t")]).transactions
    wide_df = make_wide_rows(spark).crossJoin(F.broadcast(transaction_df))
    wide_df = wide_df.withColumns(
        {"transaction_id": F.col("id").cast("string"), "metadata": F.col("text")}
    )
    wide_df.select(*transaction_df.columns).write.mode("append").parquet(
        f"{data_dir}/raw_transactions.parquet"
    )
    [(merged_df, usage)] = measure_actions(
        spark, [lambda: merge_upsert(spark, data_dir)]
    )
    # The shuffle codec does not compress the hex digits, so one full shuffle is twice `TEXT_BYTES`.
    assert merged_df.count() == ROW_COUNT and usage.bytes_shuffled < 3 * TEXT_BYTES


@pytest.mark.parametrize("filter_words", [DEFAULT_FILTER_WORDS, 1])
def test_deduplicates_versions_exact_duplicates_and_null_ids_regardless_of_filter_saturation(
    spark, filter_words
):
    session = spark.newSession()
    session.conf.set(FILTER_WORDS_SETTING, str(filter_words))
    latest_rows = [
        (None, 2),
        ("copy", None),
        ("versions", 3),
        *[(f"t{n}", n) for n in range(200)],
    ]
    older_rows = [
        (None, 1),
        ("copy", None),
        ("versions", None),
        ("versions", 2),
        *[(f"t{n}", -1) for n in range(50)],
    ]
    schema = "transaction_id string, updated_at int"
    deduplicated_df = latest_versions(
        make_dataframe(session, older_rows + latest_rows, schema), in_place=True
    )
    assert rows(deduplicated_df) == rows(make_dataframe(session, latest_rows, schema))
