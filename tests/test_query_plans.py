"""Tests for the physical plan properties that determine whether a job scales."""

import contextlib
import io
import re
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import DataFrame

from settlebook.analytics import queries as analytics
from settlebook.metering import measure_actions
from settlebook.metrics import queries as metrics
from settlebook.models import queries as models
from settlebook.models.facts import (
    build_payment_facts,
    build_revenue_report,
    build_transactions_settled,
)
from settlebook.models.settled import BATCH_COLUMNS
from settlebook.operators.membership import DEFAULT_FILTER_WORDS, FILTER_WORDS_SETTING
from settlebook.operators.merge import changed_rows
from settlebook.plans import queries as plans
from settlebook.plans.incremental import filter_dual_window
from settlebook.plans.runs import read_model
from settlebook.quality import queries as quality
from settlebook.quality.checks import find_duplicate_keys
from settlebook.quality.suite import Inspection, evaluate_checks, declared_checks
from settlebook.sources import queries as sources
from settlebook.sources.extracts import read_extract
from settlebook.sources.warehouse import Warehouse
from tests.builders import (
    utc_timestamp,
    make_settlement,
    day,
    extract,
    make_dataframe,
    transaction,
)
from tests.comparing import rows


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        models.join_settlements,
        metrics.metrics_by_dimension,
        metrics.metrics_on_spine,
        metrics.distinct_transactions,
        quality.check_not_null,
        quality.orphan_references,
        sources.safe_cast_settlements,
        analytics.fee_allocation,
        analytics.settlement_reconciliation,
        analytics.metadata_breakdown,
        analytics.duplicate_charges,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_cross_joins_or_forced_broadcasts(
    large, odd_folder, query
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast",
        explain_plan(query(large, odd_folder)),
    )


def test_settlement_join_shuffles_each_side_once_after_partial_window_group_limit(
    large, odd_folder
):
    plan = explain_plan(build_transactions_settled(read_extract(large, odd_folder)))
    assert (
        plan.count("Exchange hashpartitioning")
        == len(re.findall(r"WindowGroupLimit .* Partial", plan))
        == 2
    )


def test_merchant_join_uses_aqe_skew_handling(large, odd_folder):
    large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1")
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    report_df = build_revenue_report(read_extract(large, odd_folder))
    report_df.collect()
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[merchant_id", explain_plan(report_df)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(large, odd_folder):
    revenue_plan = explain_plan(metrics.net_revenue_since(large, odd_folder))
    assert (
        "PushedFilters: [IsNotNull(status)" in revenue_plan
        and "In(status" in revenue_plan
    )
    assert "metadata" not in revenue_plan and "raw_settlements" not in revenue_plan
    assert "GreaterThanOrEqual(settlement_date,2026-05-05)" in explain_plan(
        plans.settlement_lookback(large, odd_folder)
    )


def test_dual_window_filter_prunes_old_partitions(large, odd_folder):
    plan = explain_plan(
        filter_dual_window(
            models.transactions_settled(large, odd_folder), day("2026-05-12")
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*settlement_date#\d+ >= 2026-05-12", plan
    )
    assert "GreaterThanOrEqual(transaction_date,2026-05-12)" in plan


def test_merchant_statement_scans_one_month_for_one_merchant(large, odd_folder):
    plan = explain_plan(analytics.merchant_statement(large, odd_folder))
    assert re.search(
        r"PartitionFilters: \[transaction_date#\d+ INSET 2026-04-01, [^]]*, 2026-04-30\]",
        plan,
    )
    assert "EqualTo(merchant_id,m0)" in plan


@pytest.mark.parametrize(
    "query",
    [
        metrics.method_volume_last_month,
        metrics.merchant_fees_last_week,
        metrics.high_chargeback_this_quarter,
        metrics.relative_period_metrics,
        metrics.payments_in_relative_periods,
        metrics.payments_of_local_today,
    ],
    ids=lambda query: query.__name__,
)
def test_period_filter_is_pushed_down(large, odd_folder, query):
    assert re.search(
        r"PushedFilters: [^\n]*GreaterThanOrEqual\(created_at,",
        explain_plan(query(large, odd_folder)),
    )


def test_newer_version_moves_payment_into_or_out_of_period(spark):
    in_period = "2026-04-30 23:59:59"
    out_of_period = "2026-05-01 00:00"
    updated_at = "2026-05-10 00:00"
    transactions = [
        *[
            transaction("moved_in", created=out_of_period),
            transaction("moved_in", created=in_period, updated=updated_at),
        ],
        *[
            transaction("moved_out", created=in_period),
            transaction("moved_out", created=out_of_period, updated=updated_at),
        ],
        *[
            transaction("stays", created=in_period),
            transaction(
                "stays", status="failed", created=out_of_period, updated=updated_at
            ),
        ],
    ]
    data = extract(
        spark,
        transactions,
        [make_settlement("s1", "2026-05-12", ["moved_in", "moved_out"])],
    )
    april_df = build_payment_facts(
        data, batches=True, period=(day("2026-04-01"), day("2026-04-30"))
    )
    assert rows(april_df, "transaction_id", "settlement_id") == [
        ("moved_in", "s1"),
        ("stays", None),
    ]


def test_merge_shuffles_target_row_hashes_without_reshuffling_source(large, odd_folder):
    target_df = models.transactions_settled(large, odd_folder)
    source_df = build_transactions_settled(read_extract(large, odd_folder))
    plan = explain_plan(
        changed_rows(target_df, source_df, "transaction_id", old_columns=BATCH_COLUMNS)
    )
    projection = re.search(
        r"Exchange hashpartitioning[^\n]*\n[^\n]*Project \[([^\n]*old_digest)", plan
    )[1]
    assert (
        "metadata" in projection.partition("xxhash64")[2]
        and "metadata" not in projection.partition("xxhash64")[0]
    )
    assert plan.count("Exchange hashpartitioning") == 3 and "Aggregate" not in plan


def test_period_filter_limits_shuffle_and_saturated_membership_filter_drops_no_rows(
    large,
):
    start = utc_timestamp("2026-01-01 12:00")
    transactions = [
        transaction(f"t{n}", created=start + timedelta(days=n % 100))
        for n in range(10_000)
    ]
    data = extract(
        large,
        transactions,
        [
            make_settlement(
                "s1", "2026-05-12", [txn["transaction_id"] for txn in transactions]
            )
        ],
    )

    def collect_period_rows() -> list[tuple]:
        return rows(
            build_payment_facts(
                data, batches=True, period=(day("2026-02-01"), day("2026-02-02"))
            )
        )

    [(period_rows, usage)] = measure_actions(large, [collect_period_rows])
    assert len(period_rows) == 200 and usage.rows_shuffled <= 4 * 200
    large.conf.set(FILTER_WORDS_SETTING, "1")
    assert collect_period_rows() == period_rows


@pytest.mark.parametrize("filter_words", [DEFAULT_FILTER_WORDS, 1])
def test_find_duplicate_keys_does_not_shuffle_full_rows(large, filter_words):
    large.conf.set(FILTER_WORDS_SETTING, str(filter_words))
    rng = Random(0)
    wide_rows = [(n, rng.randbytes(2000)) for n in range(2000)]
    df = make_dataframe(
        large, [*wide_rows, wide_rows[0], (1, b"")], "id int, payload binary"
    )
    [(duplicates, usage)] = measure_actions(
        large, [lambda: rows(find_duplicate_keys(df, "id"))]
    )
    assert duplicates == [(0, 2, 1), (1, 2, 2)] and usage.bytes_shuffled < 100 * len(
        wide_rows
    )


def test_declared_checks_scan_each_model_once(large, odd_folder):
    warehouse = plans.first_build(large, odd_folder, ["all"])
    data = read_extract(large, odd_folder)
    model_dfs = {
        model: read_model(warehouse, data, model)
        for model, checks in declared_checks().items()
        if checks
    }
    assert (
        explain_plan(evaluate_checks(model_dfs)).count("FileScan")
        == len(model_dfs)
        == 5
    )


def test_checks_observed_during_write_read_back_only_key_column(large, odd_folder):
    table = Warehouse.temporary(large).report
    evaluator = Inspection(declared_checks()["revenue_report"])
    table.replace(
        build_revenue_report(read_extract(large, odd_folder)), watch=evaluator.watch
    )
    model_dfs = {"revenue_report": table.read()}
    results_df = evaluate_checks(model_dfs, {"revenue_report": evaluator})
    assert re.findall("ReadSchema: (.*)", explain_plan(results_df)) == [
        "struct<transaction_id:string>"
    ]
    assert (
        rows(results_df) == rows(evaluate_checks(model_dfs))
        and not results_df.where("NOT passed").isEmpty()
    )
