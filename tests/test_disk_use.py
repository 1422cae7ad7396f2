"""Tests for the disk usage of model runs."""

from pathlib import Path
from time import monotonic, sleep

import pyarrow.parquet as pq

from settlebook.plans.runs import run_models
from tests.builders import make_settlement, day, extract, transaction


def test_run_cleans_up_shuffle_files_and_writes_zstd_parquet(spark, warehouse):
    block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    local_dirs = [
        Path(local_dir)
        for local_dir in block_manager.diskBlockManager().localDirsString()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    data = extract(
        spark,
        [transaction(f"t{n}") for n in range(50)],
        [make_settlement("s1", "2026-05-12", ["t1"])],
    )
    run_models(warehouse, data, day("2026-05-15"), select=["transactions_settled"])
    # Spark removes shuffle files asynchronously.
    deadline = monotonic() + 5
    while list_shuffle_files() - files_before and monotonic() < deadline:
        sleep(0.1)
    assert not list_shuffle_files() - files_before
    parquet_files = Path(warehouse.root).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in parquet_files
    } == {"ZSTD"}
