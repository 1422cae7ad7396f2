"""Tests that task size stays bounded for full-table sorts and aggregations as tables grow."""

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from settlebook.models.staging import stage_transactions
from settlebook.plans import incremental
from settlebook.plans.runs import run_models
from settlebook.sources.tables import Table
from tests.builders import day, extract, transaction

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def session(spark: SparkSession) -> SparkSession:
    return spark.newSession()


def test_write_task_input_is_limited_to_sortable_size(session, tmp_path):
    source_path = str(tmp_path / "source")
    table = Table(session, str(tmp_path / "table"))
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    incompressible_df = session.range(3_000_000, numPartitions=1).select(
        F.xxhash64("id").alias("number")
    )
    incompressible_df.write.option("parquet.block.size", 1 << 20).parquet(source_path)
    table.replace(
        session.read.parquet(source_path).select(F.spark_partition_id().alias("task"))
    )
    assert table.read().distinct().count() == 2


def test_incremental_run_sets_initial_shuffle_partitions_when_comparing_all_payments(
    spark, warehouse, monkeypatch
):
    data = extract(spark, [transaction("t")])
    selected_models = ["transactions_settled"]
    partition_settings = []
    run_models(warehouse, data, day("2026-05-15"), select=selected_models)
    writer_cls = type(data.transactions.write)
    original_parquet = writer_cls.parquet

    def parquet_spy(*args, **kwargs):
        partition_settings.append(spark.conf.get(INITIAL_PARTITIONS_SETTING, None))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", parquet_spy)
    incremental.refresh_settled(
        warehouse.settled, stage_transactions(data.transactions), data.settlements, None
    )
    assert partition_settings and all(partition_settings)
