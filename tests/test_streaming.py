"""Test streaming jobs with chunked input and post-write crashes against reference SQL over the full input."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from settlebook.sources.extracts import stream_table
from settlebook.sources.tables import Table
from settlebook.streaming import duckdb_sql
from settlebook.streaming.ingest import CsvIngest, SettlementMatches, TransactionMirror
from settlebook.streaming.metrics import ChargebackAlerts, HourlyMetrics, MerchantKpis
from settlebook.streaming.monitors import FeedGaps, RetrySessions
from tests.builders import append_table_file, write_tables
from tests.comparing import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables

NUM_CHUNKS = 3

JOBS = [
    (CsvIngest, ["transaction_csv"], duckdb_sql.INGESTED_FILES),
    (
        TransactionMirror,
        ["raw_transactions", "transaction_changes"],
        duckdb_sql.CURRENT_TRANSACTIONS,
    ),
    (
        SettlementMatches,
        ["raw_transactions", "raw_settlements"],
        duckdb_sql.SETTLEMENT_MATCHES,
    ),
    (HourlyMetrics, ["raw_transactions"], duckdb_sql.HOURLY_METRICS),
    (
        MerchantKpis,
        ["raw_transactions", "transaction_changes"],
        duckdb_sql.MERCHANT_KPIS,
    ),
    (ChargebackAlerts, ["raw_transactions"], duckdb_sql.CHARGEBACK_ALERTS),
    (RetrySessions, ["raw_transactions"], duckdb_sql.RETRY_SESSIONS),
    (
        FeedGaps,
        ["transaction_changes", "settlement_changes", "merchant_changes"],
        duckdb_sql.FEED_GAPS,
    ),
]


def run_job_in_chunks(spark, root: Path, job_type, sources, sql) -> None:
    """Restart the job for each input chunk. On the second chunk, crash once after each table's write."""
    tables = generate_edge_case_tables()
    data_dir = write_tables(
        root / "data",
        **{name: rows for name, rows in tables.items() if name not in sources}
    )
    crashed_table_paths = set()

    def publish_then_crash(table, *args):
        Table._publish(table, *args)
        if chunk_index == 1 and table.path not in crashed_table_paths:
            crashed_table_paths.add(table.path)
            raise RuntimeError("killed")

    def run_with_restarts():
        job = job_type(spark, str(root / "job"))
        for table in job.tables:
            table._publish = partial(publish_then_crash, table)
        try:
            return job.catch_up(
                *[stream_table(spark, data_dir, name) for name in sources]
            )
        except StreamingQueryException as exc:
            assert "killed" in str(exc)
            return run_with_restarts()

    for chunk_index in range(NUM_CHUNKS):
        for name in sources:
            append_table_file(
                Path(data_dir), name, tables[name][chunk_index::NUM_CHUNKS]
            )
        result_df = run_with_restarts()

    assert crashed_table_paths
    assert_matches_sql(result_df, data_dir, sql)


@pytest.fixture(scope="module")
def streams(spark, start_all_cases, tmp_path_factory):
    job_dirs = {
        job_type: tmp_path_factory.mktemp(job_type.__name__) for job_type, *_ in JOBS
    }
    return start_all_cases(
        lambda **case: run_job_in_chunks(
            spark.newSession(), job_dirs[case["job_type"]], **case
        )
    )


@pytest.mark.parametrize(
    ("job_type", "sources", "sql"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_stream_processes_rows_exactly_once(request, streams, job_type, sources, sql):
    streams[request.node.callspec.id].result()
