"""Tests that table diffs, copies and merges keep shuffle volume low."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.metering import measure_actions
from settlebook.operators.merge import diff_tables
from settlebook.plans.catalog import profile_columns
from settlebook.plans.runs import run_models
from settlebook.sources.extracts import Extract
from settlebook.sources.patches import get_file_key_ranges
from settlebook.sources.tables import Table
from settlebook.sources.upserts import MergeKeyError, merge_into
from settlebook.sources.warehouse import Warehouse
from tests.builders import (
    make_settlement,
    day,
    extract,
    make_dataframe,
    make_merchant,
    transaction,
)
from tests.comparing import rows

ROW_COUNT = 20_000

# Lower bound on the compressed size of the text column (256 random hex digits per row) for any codec.
TEXT_BYTES = 128 * ROW_COUNT


@pytest.fixture
def session(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_wide_rows(session: SparkSession) -> DataFrame:
    text_col = F.concat(
        *[
            F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), 512)
            for salt in "ab"
        ]
    )
    day_col = F.date_add(F.lit(date(2026, 5, 1)), (F.col("id") % 2).cast("int"))
    return session.range(ROW_COUNT).select(
        "id", day_col.alias("day"), text_col.alias("text")
    )


def test_diff_tables_shuffles_only_changed_rows(session):
    before_df = make_wide_rows(session)
    after_df = before_df.filter("id > 0").withColumn(
        "text", F.when(F.col("id") != 7, F.col("text"))
    )
    [(diff_rows, usage)] = measure_actions(
        session, [lambda: rows(diff_tables(before_df, after_df, "id"), "id", "new.id")]
    )
    assert diff_rows == [(0, None), (7, 7)] and usage.bytes_shuffled < TEXT_BYTES


def test_diff_tables_preserves_null_and_duplicate_keys(session):
    df = make_dataframe(
        session,
        [(None, 1), ("twice", 1), ("twice", 2), ("copy", 3), ("copy", 3)],
        "id string, value int",
    )
    diff_rows = set(rows(diff_tables(df, df, "id"), "id", "old.value", "new.value"))
    assert diff_rows == {
        (None, 1, None),
        (None, None, 1),
        ("twice", 1, 2),
        ("twice", 2, 1),
    }


def test_table_copy_preserves_clustering_without_shuffle(session, tmp_path):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    source, target = (
        Table(session, str(tmp_path / name), "day", cluster_by=["id"])
        for name in ("source", "copy")
    )
    source.replace(make_wide_rows(session))
    [(_, usage)] = measure_actions(
        session, [lambda: target.replace(source.read(), is_copy=True)]
    )
    assert usage.bytes_shuffled == 0 and rows(target.read()) == rows(source.read())
    assert rows(get_file_key_ranges(target).drop("file")) == rows(
        get_file_key_ranges(source).drop("file")
    )


def make_sales_extract(
    session: SparkSession, refunded: int = 0, merchants: int = 1
) -> Extract:
    """Build an extract of old transactions with long IDs, plus one settled transaction.

    The first `refunded` transactions are marked as refunded, and the merchant row appears `merchants` times.
    """
    base_extract = extract(
        session,
        [transaction("t")],
        [make_settlement("s", "2026-05-02", ["t"])],
        [make_merchant("m")] * merchants,
    )
    wide_df = make_wide_rows(session).crossJoin(F.broadcast(base_extract.transactions))
    status_col = F.when(F.col("id") < refunded, "refunded").otherwise("captured")
    wide_df = wide_df.withColumns(
        {
            "transaction_id": F.col("text"),
            "status": status_col,
            "merchant_id": F.lit("m"),
        }
    )
    transactions_df = wide_df.select(*base_extract.transactions.columns).unionByName(
        base_extract.transactions
    )
    return Extract.of(
        transactions=transactions_df,
        settlements=base_extract.settlements,
        merchants=base_extract.merchants,
    )


def test_incremental_run_does_not_shuffle_full_rows_of_unchanged_payments(
    session, tmp_path
):
    warehouse = Warehouse(session, str(tmp_path))
    selected_models = ["transactions_settled"]
    run_models(
        warehouse,
        make_sales_extract(session),
        day("2026-05-15"),
        select=selected_models,
    )
    next_extract = make_sales_extract(session)
    [(result, usage)] = measure_actions(
        session,
        [
            lambda: run_models(
                warehouse, next_extract, day("2026-05-22"), select=selected_models
            )
        ],
    )
    assert (
        not result.merges["transactions_settled"].days
        and usage.bytes_shuffled < TEXT_BYTES
    )
    result = run_models(
        warehouse,
        make_sales_extract(session, refunded=3),
        day("2026-05-22"),
        select=selected_models,
    )
    assert result.merges["transactions_settled"].updated == 3


def test_partition_rewrite_avoids_shuffling_unchanged_rows_and_compacts_small_files(
    session, tmp_path
):
    table = Table(session, str(tmp_path), "day")
    table.replace(make_wide_rows(session))
    updates_df = (
        make_wide_rows(session).filter("id < 2").withColumn("text", F.lit("changed"))
    )
    [(_, usage)] = measure_actions(
        session, [lambda: merge_into(table, updates_df, "id")]
    )
    assert usage.bytes_shuffled < TEXT_BYTES / 10
    assert rows(table.read()) == rows(
        make_wide_rows(session).filter("id >= 2").unionByName(updates_df)
    )
    for _ in range(4):
        table.append(updates_df.filter("id = 0"))
    assert table.roomy_partitions(table.partitions()) == {date(2026, 5, 2)}


def test_settled_payments_are_stored_sorted_by_merchant_with_int64_timestamps(
    spark, warehouse
):
    payments = [transaction(f"t{n}", merchant_id=f"m{n % 5}") for n in range(40)]
    run_models(
        warehouse,
        extract(spark, payments),
        day("2026-05-15"),
        select=["transactions_settled"],
    )
    [parquet_file] = map(pq.ParquetFile, Path(warehouse.root).rglob("*.parquet"))
    merchant_ids = parquet_file.read()["merchant_id"].to_pylist()
    assert merchant_ids == sorted(merchant_ids)
    assert {
        column.physical_type
        for column in parquet_file.schema
        if column.name.endswith("_at")
    } == {"INT64"}


def test_unbounded_lookback_avoids_shuffling_unchanged_report_rows_and_rejects_duplicate_keys(
    spark, warehouse
):
    def refresh_report(merchants: int):
        data = make_sales_extract(spark, merchants=merchants)
        return run_models(
            warehouse,
            data,
            day("2026-05-22"),
            lookback_days=None,
            select=["revenue_report"],
        )

    run_models(
        warehouse,
        make_sales_extract(spark),
        day("2026-05-15"),
        select=["transactions_settled", "revenue_report"],
    )
    [(result, usage)] = measure_actions(spark, [lambda: refresh_report(1)])
    assert (
        not result.merges["revenue_report"].days and usage.bytes_shuffled < TEXT_BYTES
    )
    with pytest.raises(MergeKeyError, match="repeated"):
        refresh_report(2)


def test_merge_updating_most_rows_does_not_shuffle_target_rows(session, tmp_path):
    table = Table(session, str(tmp_path), "day")
    null_key_df = make_wide_rows(session).filter("id = 0")
    null_key_df = null_key_df.withColumn("id", F.lit(None).cast("long"))
    table.replace(make_wide_rows(session).unionByName(null_key_df))
    updates_df = (
        make_wide_rows(session).filter("id >= 100").withColumn("text", F.lit("changed"))
    )
    [(merge_result, usage)] = measure_actions(
        session, [lambda: merge_into(table, updates_df, "id", restates_table=True)]
    )
    assert merge_result.updated == ROW_COUNT - 100 and usage.bytes_shuffled < TEXT_BYTES
    assert rows(table.read()) == rows(
        make_wide_rows(session)
        .filter("id < 100")
        .unionByName(null_key_df)
        .unionByName(updates_df)
    )


def test_profile_columns_shuffles_each_numeric_value_once(session):
    numbers_df = session.range(ROW_COUNT).select(F.xxhash64("id").alias("number"))
    [(profile, usage)] = measure_actions(session, [profile_columns(numbers_df).first])
    min_value, max_value = numbers_df.agg(F.min("number"), F.max("number")).first()
    assert (profile.distinct_count, profile.min_number, profile.max_number) == (
        ROW_COUNT,
        float(min_value),
        float(max_value),
    )
    assert usage.bytes_shuffled < 20 * ROW_COUNT
