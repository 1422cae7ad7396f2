"""Tests for full, incremental, quality-gated and interrupted runs. The default lookback gives a May 12 cutoff."""

import shutil

import pytest
from pyspark.sql import functions as F

from settlebook.metrics.answers import QUESTIONS, QuestionParams, answer_questions
from settlebook.models.facts import (
    build_revenue_report,
    build_transactions_settled,
    build_merchant_summary,
)
from settlebook.plans import runs
from settlebook.plans.incremental import LOOKBACK_DAYS, lookback_cutoff, report_drift
from settlebook.quality.suite import DataQualityError
from settlebook.sources.extracts import Extract
from settlebook.sources.tables import Table
from settlebook.sources.warehouse import Warehouse
from tests.builders import (
    make_settlement,
    brl,
    day,
    extract,
    make_merchant,
    transaction,
)
from tests.comparing import rows
from tests.odd_tables import generate_edge_case_tables

FIRST_DAY = day("2026-05-15")
NEXT_DAY = day("2026-05-22")
OLD_CREATED_AT = "2026-03-02 10:00"

SALES = [
    transaction(name, created=OLD_CREATED_AT)
    for name in ("disputed", "gone", "late", "missed", "old")
]
SETTLEMENT_BATCHES = [
    make_settlement("march", "2026-03-04", ["disputed", "gone", "old"])
]

NEXT_SALES = [
    transaction(
        "disputed",
        status="chargeback",
        created=OLD_CREATED_AT,
        updated="2026-05-20 00:00",
    ),
    *SALES[2:],
    transaction("on_cutoff", created="2026-05-12 00:00"),
    transaction("too_early", created="2026-05-11 23:59:59"),
]
NEXT_SETTLEMENT_BATCHES = [
    *SETTLEMENT_BATCHES,
    make_settlement("on_cutoff", "2026-05-12", ["late"]),
    make_settlement("backdated", "2026-05-11", ["missed"]),
]

EXPECTED_REFRESHED_ROWS = [
    ("disputed", "captured", "march", "Antes"),
    ("gone", "captured", "march", "Antes"),
    ("late", "captured", "on_cutoff", "Depois"),
    ("missed", "captured", None, "Antes"),
    ("old", "captured", "march", "Antes"),
    ("on_cutoff", "captured", None, "Depois"),
]


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first-build")))
    runs.run_models(
        warehouse,
        extract(spark, SALES, SETTLEMENT_BATCHES, [make_merchant("m1", "Antes")]),
        FIRST_DAY,
    )
    return warehouse


@pytest.fixture
def built(first_build, warehouse):
    shutil.copytree(first_build.root, warehouse.root)
    return warehouse


@pytest.fixture
def later(spark):
    return extract(
        spark, NEXT_SALES, NEXT_SETTLEMENT_BATCHES, [make_merchant("m1", "Depois")]
    )


def report(warehouse):
    return rows(
        warehouse.report.read(),
        "transaction_id",
        "status",
        "settlement_id",
        "merchant_name",
    )


def crash_once_before_publishing(monkeypatch, table):
    """Make the next write to `table` crash after writing its files but before publishing them."""
    original_publish = Table._publish

    def publish_or_crash(self, *args):
        if self.path == table.path:
            monkeypatch.undo()
            raise SimulatedCrash
        original_publish(self, *args)

    monkeypatch.setattr(Table, "_publish", publish_or_crash)


def test_incremental_run_applies_only_changes_in_lookback_window(built, later):
    runs.run_models(built, later, NEXT_DAY)
    assert report(built) == EXPECTED_REFRESHED_ROWS
    assert rows(built.summary.read(), "merchant_name", "total_transactions") == [
        ("Antes", 4),
        ("Depois", 2),
    ]
    assert rows(built.spine.read())[-1] == (NEXT_DAY,)
    assert rows(
        report_drift(built.report.read(), build_revenue_report(later)),
        "transaction_id",
        "drift",
        "revenue_gap",
    ) == [
        ("disputed", "stale", brl("-20.00")),
        ("gone", "leftover", brl("-10.00")),
        ("missed", "stale", brl("0.00")),
        ("old", "stale", brl("0.00")),
        ("too_early", "missing", brl("10.00")),
    ]

    rerun_result = runs.run_models(built, later, NEXT_DAY)
    assert [merge.days for merge in rerun_result.merges.values()] == [
        frozenset(),
        frozenset(),
    ]


@pytest.mark.parametrize(
    ("keep", "batch_of_old_sale"), [(True, "march"), (False, None)]
)
def test_keep_old_settlements_controls_retention_outside_lookback_window(
    built, later, keep, batch_of_old_sale
):
    runs.run_models(
        built, later, NEXT_DAY, select=["intermediate"], keep_old_settlements=keep
    )
    settlement_ids = dict(rows(built.settled.read(), "transaction_id", "settlement_id"))
    assert (settlement_ids["old"], settlement_ids["gone"], settlement_ids["late"]) == (
        batch_of_old_sale,
        "march",
        "on_cutoff",
    )


def test_incremental_run_matches_full_refresh_when_all_changes_are_in_lookback_window(
    spark, warehouse
):
    tables = generate_edge_case_tables(seed=21)
    transactions = tables["raw_transactions"]
    settlements = tables["raw_settlements"]
    cutoff = lookback_cutoff(NEXT_DAY, LOOKBACK_DAYS)
    old_ids = {
        txn["transaction_id"]
        for txn in transactions
        if txn["created_at"].date() < cutoff
    }
    old_transactions = [txn for txn in transactions if txn["transaction_id"] in old_ids]
    old_settlements = [row for row in settlements if row["settlement_date"] < cutoff]
    # A settlement dated before the cutoff cannot reference a transaction created after it.
    old_settlements = [
        {**row, "transaction_ids": sorted(old_ids & set(row["transaction_ids"]))}
        for row in old_settlements
    ]
    full_extract = extract(
        spark,
        transactions,
        old_settlements
        + [row for row in settlements if row["settlement_date"] >= cutoff],
    )

    runs.run_models(
        warehouse, extract(spark, old_transactions, old_settlements), FIRST_DAY
    )
    result = runs.run_models(warehouse, full_extract, NEXT_DAY)
    assert all(merge.inserted and merge.updated for merge in result.merges.values())
    assert rows(warehouse.report.read()) == rows(build_revenue_report(full_extract))


def test_follow_updates_applies_late_arriving_chargeback(built, later):
    runs.run_models(built, later, NEXT_DAY, follow_updates=True)
    assert report(built) == [
        ("disputed", "chargeback", "march", "Depois"),
        *EXPECTED_REFRESHED_ROWS[1:],
    ]


def test_only_full_refresh_removes_rows_deleted_from_source(built, later):
    expected_rows = rows(build_revenue_report(later))
    runs.run_models(built, later, NEXT_DAY, lookback_days=None)
    assert [
        row for row in rows(built.report.read()) if row[0] != "gone"
    ] == expected_rows
    assert ("gone", "captured", "march", "Depois") in report(built)

    runs.run_models(built, later, NEXT_DAY, full_refresh=True)
    assert rows(built.report.read()) == expected_rows


def test_marts_only_run_requires_only_merchants_source(spark, built):
    settled_version = built.settled.version()
    merchants_extract = Extract.of(
        merchants=extract(spark, merchants=[make_merchant("m1", "Depois")]).merchants
    )
    runs.run_models(
        built, merchants_extract, NEXT_DAY, lookback_days=365, select=["marts"]
    )
    assert rows(built.summary.read(), "merchant_name", "total_transactions") == [
        ("Depois", 5)
    ]
    assert built.settled.version() == settled_version


@pytest.mark.parametrize(
    "model", ["transactions_settled", "revenue_report", "merchant_summary"]
)
def test_rerun_completes_interrupted_run(spark, built, later, monkeypatch, model):
    crash_once_before_publishing(monkeypatch, built.models[model])
    with pytest.raises(SimulatedCrash):
        runs.run_models(built, later, NEXT_DAY)

    reopened_warehouse = Warehouse(spark, built.root)
    runs.run_models(reopened_warehouse, later, NEXT_DAY)
    assert report(reopened_warehouse) == EXPECTED_REFRESHED_ROWS
    assert rows(reopened_warehouse.summary.read(), "total_transactions") == [(2,), (4,)]


def test_catch_up_interrupted_before_logging_counts_each_day_once(
    spark, built, later, monkeypatch
):
    crash_once_before_publishing(monkeypatch, built.run_log)
    run_dates = (NEXT_DAY, day("2026-05-23"))
    with pytest.raises(SimulatedCrash):
        runs.catch_up(built, lambda as_of: later, *run_dates)

    for _ in range(2):
        run_log_df = runs.catch_up(
            Warehouse(spark, built.root), lambda as_of: later, *run_dates
        )
        assert rows(run_log_df, "as_of", "row_count", "inserted", "updated") == [
            (run_dates[0], 6, 1, 1),
            (run_dates[1], 6, 0, 0),
        ]


def test_catch_up_on_empty_warehouse_runs_full_build_and_updates_all_models(
    warehouse, later
):
    end_date = day("2026-05-23")
    run_log_df = runs.catch_up(warehouse, lambda as_of: later, NEXT_DAY, end_date)
    assert rows(run_log_df, "as_of", "row_count", "inserted", "updated") == [
        (NEXT_DAY, 6, 6, 0),
        (end_date, 6, 0, 0),
    ]
    assert rows(warehouse.settled.read()) == rows(build_transactions_settled(later))
    assert rows(warehouse.report.read()) == rows(build_revenue_report(later))
    assert rows(warehouse.summary.read()) == rows(build_merchant_summary(later))
    assert rows(warehouse.spine.read().agg(F.max("date_day"))) == [(end_date,)]


@pytest.mark.parametrize("question", QUESTIONS)
def test_answer_questions_reads_materialized_marts_with_partition_pruning(
    built, question
):
    answers_df = answer_questions(
        built, QuestionParams(FIRST_DAY, start=day("2026-03-01")), [question]
    )
    plan = answers_df._jdf.queryExecution().executedPlan().toString()
    assert all("/models/" in file for file in answers_df.inputFiles())
    assert ("PartitionFilters: []" in plan) == (question == "chargebacks_all_time")
    assert rows(answers_df, "amount") == (
        [(brl("50.00"),)] if question == "net_revenue_since" else []
    )


def test_failed_quality_check_skips_downstream_models(spark, built):
    summary_version = built.summary.version()
    data = extract(spark, [transaction("free", 0)], merchants=[make_merchant("m1")])
    result = runs.run_models(built, data, NEXT_DAY, full_refresh=True, test=True)
    assert [outcome.outcome for outcome in result.outcomes.values()] == [
        *["passed"] * 3,
        "failed",
        "skipped",
        "passed",
    ]
    assert result.outcomes["revenue_report"] == runs.ModelOutcome(
        "revenue_report", "failed", 1, 2, 2
    )
    assert built.summary.version() == summary_version
    with pytest.raises(DataQualityError, match="revenue_report"):
        result.raise_for_failure()


def test_rejects_invalid_run_arguments():
    with pytest.raises(ValueError, match="unknown layers"):
        runs.resolve_model_selection(["mart"])
    with pytest.raises(ValueError, match="negative"):
        lookback_cutoff(NEXT_DAY, -1)
