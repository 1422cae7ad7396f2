"""Predefined pipeline runs. Each builds a temporary warehouse from a data folder.

Incremental runs first build from the initial extract, then refresh from the next extract:
the raw tables with their change feeds applied.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import astuple
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.analytics.merchants import find_busiest_merchant
from settlebook.functions.dates import in_dates
from settlebook.metrics.answers import QuestionParams, answer_questions
from settlebook.metrics.definitions import aggregate_exprs
from settlebook.models.facts import (
    read_facts,
    build_revenue_report,
    build_merchant_summary,
)
from settlebook.models.graph import ModelDefinition, ModelInputs
from settlebook.models.staging import stage_merchants, stage_transactions
from settlebook.operators.frames import create_literal_df
from settlebook.operators.merge import diff_tables
from settlebook.plans import incremental, runs
from settlebook.plans.catalog import store_catalog
from settlebook.plans.clustering import (
    REPORT_SORT_ORDERS,
    compare_sort_orders,
    report_filters,
)
from settlebook.plans.incremental import LOOKBACK_DAYS, lookback_cutoff
from settlebook.reporting_dates import EXTRACT_DAY, NEXT_EXTRACT_DAY
from settlebook.scratch import materialize, materialize_in_small_tasks
from settlebook.sizing import estimate_shuffle_partitions
from settlebook.sources.extracts import (
    SETTLEMENTS,
    TRANSACTIONS,
    Extract,
    read_deliveries,
    read_extract,
    read_next_extract,
    read_table,
)
from settlebook.sources.loading import store_extract
from settlebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FIRST_NIGHT = EXTRACT_DAY + timedelta(days=1)
SETTLED = ("transactions_settled",)
SETTLED_AND_REPORT = (*SETTLED, "revenue_report")
STORED_LAYERS = ("intermediate", "marts")
BACKFILL_DAYS = 30
CANDIDATE_LOOKBACKS = (1, 3, 7, 10, 30, 60, 90)


def load_and_build(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Load the CSV deliveries, rebuild and test every model, and return the merchant summary.

    Returns an empty DataFrame if the summary was skipped because of a failed check.
    """
    warehouse = Warehouse.temporary(spark)
    result = runs.load_and_build(warehouse, read_deliveries(spark, folder), as_of)
    if result.outcomes["merchant_summary"].outcome == "skipped":
        return build_merchant_summary(warehouse.extract()).limit(0)
    return warehouse.summary.read()


def gated_build(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Build and test the models in order, and report which passed, failed or were skipped."""
    warehouse = Warehouse.temporary(spark)
    extract = read_extract(spark, folder)
    result = runs.run_models(warehouse, extract, as_of, full_refresh=True, test=True)
    schema = "model string, outcome string, row_count long, failed_checks long, failures long"
    return create_literal_df(spark, map(astuple, result.outcomes.values()), schema)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the raw tables with the next extract, rebuild every model and return the report."""
    warehouse = first_build(spark, folder, STORED_LAYERS)
    store_extract(warehouse, read_next_extract(spark, folder))
    runs.run_models(warehouse, warehouse.extract(), NEXT_EXTRACT_DAY, full_refresh=True)
    return warehouse.report.read()


def incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental refresh with the default lookback and return the rebuilt merchant summary."""
    return _build_and_refresh(spark, folder, ("all",)).summary.read()


def incremental_settled(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the settled transactions from recent batches, keeping older settlements."""
    return _build_and_refresh(spark, folder, SETTLED).settled.read()


def incremental_settled_window_only(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the settled transactions from recent batches only, setting older settlements to null."""
    return _build_and_refresh(
        spark, folder, SETTLED, keep_old_settlements=False
    ).settled.read()


def bucketed_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load each extract into buckets, then build and refresh the settled transactions without shuffling history."""
    warehouse = Warehouse.temporary(
        spark,
        buckets=estimate_shuffle_partitions(read_extract(spark, folder).transactions),
    )
    for read, as_of in (
        (read_extract, EXTRACT_DAY),
        (read_next_extract, NEXT_EXTRACT_DAY),
    ):
        store_extract(warehouse, read(spark, folder))
        runs.run_models(warehouse, warehouse.extract(), as_of, select=SETTLED)
    return warehouse.settled.read()


def incremental_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the report with the payments created or settled within the lookback."""
    return _build_and_refresh(spark, folder, SETTLED_AND_REPORT).report.read()


def incremental_revenue_with_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the report, including rows updated within the lookback, such as late chargebacks on old sales."""
    return _build_and_refresh(
        spark, folder, SETTLED_AND_REPORT, follow_updates=True
    ).report.read()


def lookback_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill with a longer lookback after an incremental run and return the inserted or updated report rows."""
    warehouse = _build_and_refresh(spark, folder, SETTLED_AND_REPORT)
    before = warehouse.report.read()
    extract = read_next_extract(spark, folder)
    result = runs.run_models(
        warehouse,
        extract,
        NEXT_EXTRACT_DAY,
        lookback_days=BACKFILL_DAYS,
        select=STORED_LAYERS,
    )
    changed_dates = result.merges["revenue_report"].days
    date_filter = in_dates("transaction_date", changed_dates)
    backfilled = diff_tables(
        before.filter(date_filter),
        warehouse.report.read(changed_dates),
        "transaction_id",
    )
    action = F.when(F.col("old").isNull(), "inserted").otherwise("updated")
    return backfilled.select(action.alias("action"), "new.*")


def reprocess_all(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all history without dropping the tables, retaining rows deleted from the source."""
    warehouse = first_build(spark, folder, SETTLED_AND_REPORT)
    next_extract = read_next_extract(spark, folder)
    runs.run_models(
        warehouse,
        next_extract,
        NEXT_EXTRACT_DAY,
        lookback_days=None,
        select=STORED_LAYERS,
    )
    return warehouse.report.read()


def marts_only_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh only the marts, which picks up merchant changes without rereading transactions."""
    warehouse = first_build(spark, folder, STORED_LAYERS)
    runs.run_models(
        warehouse, read_next_extract(spark, folder), NEXT_EXTRACT_DAY, select=("marts",)
    )
    return warehouse.summary.read()


def daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up on the change feeds one day at a time and return a summary of each run's changes to the report."""
    return _run_catch_up(first_build(spark, folder, SETTLED_AND_REPORT), folder)


def clustering_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare report rows scanned with and without clustering, filtering on the busiest merchant and chargebacks.

    Logs the bytes read and elapsed time of each query.
    """
    report = materialize(build_revenue_report(read_extract(spark, folder)))
    filters = report_filters(find_busiest_merchant(report), "chargeback")
    results = compare_sort_orders(
        report,
        "transaction_date",
        REPORT_SORT_ORDERS,
        filters,
        aggregate_exprs(["net_revenue"]),
    )
    return results.drop("bytes_read", "seconds")


def with_tidy_statuses(inputs: ModelInputs) -> DataFrame:
    """Build a proposed `stg_transactions` that trims and lowercases statuses such as "TEST" and "Captured "."""
    status = F.translate(F.trim("status"), ascii_uppercase, ascii_lowercase)
    return stage_transactions(inputs.extract.transactions.withColumn("status", status))


def with_tidy_names(inputs: ModelInputs) -> DataFrame:
    """Build a proposed `stg_merchants` that trims spaces from trade names."""
    return stage_merchants(inputs.extract.merchants).withColumn(
        "trade_name", F.trim("trade_name")
    )


def answers_from_stored_marts(
    spark: SparkSession,
    folder: str,
    params: QuestionParams = QuestionParams(NEXT_EXTRACT_DAY),
) -> DataFrame:
    """Answer Finance's five questions from the stored report and summary after an incremental run."""
    return answer_questions(_build_and_refresh(spark, folder, ("all",)), params)


def model_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build every model, and store and return the catalogue of their columns."""
    return store_catalog(
        first_build(spark, folder, ("all",)), read_extract(spark, folder)
    )


def incremental_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows where the incremental report differs from a full rebuild."""
    incremental_df = incremental_revenue(spark, folder)
    rebuilt_df = build_revenue_report(read_next_extract(spark, folder))
    return materialize_in_small_tasks(
        incremental.report_drift(incremental_df, rebuilt_df)
    )


def settlement_lookback(
    spark: SparkSession,
    folder: str,
    as_of: date = EXTRACT_DAY,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the settlement batches that an incremental run reads."""
    return incremental.recent_batches(
        read_extract(spark, folder).settlements, lookback_cutoff(as_of, lookback_days)
    )


def dual_window_delta(
    spark: SparkSession,
    folder: str,
    as_of: date = EXTRACT_DAY,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the payments that an incremental run reprocesses, as new sales or as late settlements."""
    settled = read_facts(spark, folder, batches=True)
    return incremental.explain_dual_window(
        settled, lookback_cutoff(as_of, lookback_days)
    )


def lookback_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of incoming changes that each candidate lookback would capture."""
    feeds = [
        read_table(spark, folder, feed.changes_table)
        for feed in (TRANSACTIONS, SETTLEMENTS)
    ]
    return incremental.lookback_coverage(*feeds, CANDIDATE_LOOKBACKS)


def first_build(spark: SparkSession, folder: str, select: Collection[str]) -> Warehouse:
    """Create a temporary warehouse and build the selected models from the initial extract."""
    warehouse = Warehouse.temporary(spark)
    runs.run_models(warehouse, read_extract(spark, folder), EXTRACT_DAY, select=select)
    return warehouse


def _run_catch_up(warehouse: Warehouse, folder: str) -> DataFrame:
    def read_extract_as_of(day: date) -> Extract:
        return read_next_extract(warehouse.spark, folder, until=day)

    return runs.catch_up(warehouse, read_extract_as_of, FIRST_NIGHT, NEXT_EXTRACT_DAY)


def _build_and_refresh(
    spark: SparkSession, folder: str, select: Collection[str], **run_options: bool
) -> Warehouse:
    warehouse = first_build(spark, folder, select)
    runs.run_models(
        warehouse,
        read_next_extract(spark, folder),
        NEXT_EXTRACT_DAY,
        select=select,
        **run_options
    )
    return warehouse
