"""Tests for streaming jobs that process a backlog in many micro-batches or append a small batch to a long history."""

from datetime import timedelta
from pathlib import Path

import pytest

from settlebook.sources.extracts import stream_table
from settlebook.sources.tables import Table
from settlebook.streaming.duckdb_sql import HOURLY_METRICS, RETRY_SESSIONS
from settlebook.streaming.ingest import SettlementMatches, TransactionMirror
from settlebook.streaming.metrics import ChargebackAlerts, HourlyMetrics, MerchantKpis
from settlebook.streaming.monitors import RetrySessions
from tests.builders import utc_timestamp, transaction, append_table_file, write_tables
from tests.comparing import assert_matches_sql


def test_corrections_replace_previous_versions_and_stale_partitions_are_removed(
    spark, tmp_path: Path
):
    folder = write_tables(tmp_path / "data")
    for hour, status in enumerate(["captured", "refunded", "captured", "chargeback"]):
        version = transaction(
            "a",
            500 + hour,
            status,
            f"2026-05-01 0{hour}:30",
            updated=f"2026-05-02 0{hour}:00",
        )
        append_table_file(Path(folder), "raw_transactions", [version])

    job = HourlyMetrics(spark, str(tmp_path / "job"))
    result = job.catch_up(
        stream_table(spark, folder, "raw_transactions", files_per_batch=1)
    )
    assert_matches_sql(result, folder, HOURLY_METRICS)
    assert job.totals.version().number > 2
    assert len(list(Path(job.totals.data.path).glob("write=*/week=*"))) == 2
    assert len(list(Path(job.ledger.data.path).glob("write=*/transaction_date=*"))) == 2


@pytest.mark.parametrize(
    ("job_type", "second_source"),
    [
        (TransactionMirror, ["transaction_changes"]),
        (SettlementMatches, ["raw_settlements"]),
        (HourlyMetrics, []),
        (MerchantKpis, ["transaction_changes"]),
        (ChargebackAlerts, []),
        (RetrySessions, []),
    ],
)
def test_micro_batch_with_many_merchants_prunes_unaffected_partitions(
    spark, tmp_path, monkeypatch, job_type, second_source
):
    start = utc_timestamp("2026-01-01 12:00")
    history = [
        transaction(
            f"t{n}-{attempt}",
            100,
            "chargeback",
            start + timedelta(days=n),
            merchant_id=f"m{n}",
        )
        for n in range(150)
        for attempt in range(3)
    ]
    folder = write_tables(tmp_path / "data", raw_transactions=history)

    def run_job() -> list[Table]:
        job = job_type(spark, str(tmp_path / "job"))
        streams = [
            stream_table(spark, folder, name)
            for name in ["raw_transactions", *second_source]
        ]
        job.start(*streams).awaitTermination()
        return job.tables

    initial_partitions = {
        table.path: set(table.version().folders) for table in run_job()
    }
    partitions_read = {path: set() for path in initial_partitions}
    read_folders = Table.read_folders
    monkeypatch.setattr(
        Table,
        "read_folders",
        lambda t, names: partitions_read[t.path].update(names)
        or read_folders(t, names),
    )
    recent = [
        transaction(f"r{n}", created=history[-1]["created_at"], merchant_id=f"m{n}")
        for n in range(1000)
    ]
    corrected = {**history[0], "status": "captured", "updated_at": start}
    append_table_file(Path(folder), "raw_transactions", [corrected, *recent])
    tables = run_job()

    assert any(
        set(table.version().folders) != initial_partitions[table.path]
        for table in tables
    )
    for table in tables:
        read_or_replaced = partitions_read[table.path] | (
            initial_partitions[table.path] - set(table.version().folders)
        )
        assert len(read_or_replaced) <= len(initial_partitions[table.path]) / 10


def test_state_store_excludes_transaction_payload(spark, tmp_path):
    folder = write_tables(
        tmp_path / "data",
        raw_transactions=[transaction("a", metadata='{"channel":"web"}')],
    )
    job = TransactionMirror(spark, str(tmp_path / "job"))
    job.catch_up(
        *[
            stream_table(spark, folder, name)
            for name in ("raw_transactions", "transaction_changes")
        ]
    )
    state = spark.read.format("statestore").load(f"{job.folder}/checkpoint")
    assert [field.dataType.typeName() for field in state.schema["value"].dataType] == [
        "binary",
        "boolean",
    ]
    assert "channel" not in str(state.collect())


def test_late_arriving_attempt_merges_multi_day_sessions(spark, tmp_path):
    start = utc_timestamp("2026-05-01 23:55")
    long_session = [
        transaction(f"t{n % 400}", created=start + timedelta(minutes=10 * n))
        for n in range(900)
    ]
    short_session = [
        transaction(f"p{n}", created=start + timedelta(minutes=8 * n), customer_id="c2")
        for n in range(3)
    ]
    folder = write_tables(
        tmp_path / "data",
        raw_transactions=long_session[:450] + long_session[451:899] + short_session[:2],
    )
    for late_rows in ([], [long_session[450], short_session[2]], [long_session[899]]):
        append_table_file(Path(folder), "raw_transactions", late_rows)
        result = RetrySessions(spark, str(tmp_path / "job")).catch_up(
            stream_table(spark, folder, "raw_transactions")
        )
        assert_matches_sql(result, folder, RETRY_SESSIONS)
