from pathlib import Path

from settlebook.sources.extracts import TRANSACTIONS, stream_table
from settlebook.streaming import duckdb_sql
from settlebook.streaming.metrics import HourlyMetrics
from tests.builders import append_table_file, write_tables
from tests.comparing import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables


def test_stateful_stream_writes_backlog_as_one_file_per_partition(
    spark, generated_folder, tmp_path
):
    job = HourlyMetrics(spark, str(tmp_path / "hourly"))
    totals_df = job.catch_up(
        stream_table(spark, generated_folder, TRANSACTIONS.raw_table)
    )
    for table in (job.ledger, job.totals):
        assert len(table.read().inputFiles()) == len(table.partitions()) > 1
    assert_matches_sql(totals_df, generated_folder, duckdb_sql.HOURLY_METRICS)


def test_state_persists_across_micro_batches_within_one_run(spark, tmp_path):
    tables = generate_edge_case_tables()
    transaction_versions = tables.pop(TRANSACTIONS.raw_table)
    data_dir = write_tables(tmp_path / "data", **tables)
    for chunk_index in range(2):
        append_table_file(
            Path(data_dir), TRANSACTIONS.raw_table, transaction_versions[chunk_index::2]
        )
    job = HourlyMetrics(spark, str(tmp_path / "hourly"))
    totals_df = job.catch_up(
        stream_table(spark, data_dir, TRANSACTIONS.raw_table, files_per_batch=1)
    )
    assert job.totals.version().notes["batch_id"] >= 1
    assert_matches_sql(totals_df, data_dir, duckdb_sql.HOURLY_METRICS)
