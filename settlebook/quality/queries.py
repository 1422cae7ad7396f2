"""Predefined data quality checks and audits over a data folder."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.models import marts
from settlebook.models.facts import (
    read_facts,
    build_revenue_report,
    build_transactions_settled,
)
from settlebook.models.staging import (
    exclude_test_rows,
    stage_merchants,
    stage_transactions,
)
from settlebook.operators.frames import union_all
from settlebook.quality import audits, checks, suite
from settlebook.reporting_dates import EXTRACT_DAY, NIGHTLY_RUN
from settlebook.schemas import KNOWN_STATUSES, PAYMENT_METHODS
from settlebook.scratch import materialize
from settlebook.sources.extracts import Extract, read_extract

log = logging.getLogger(__name__)

# The first day with four full weeks of history in the extract.
FIRST_COMPARABLE_DAY = date(2025, 10, 29)

# Freshness check times: the nightly run, noon UTC that day and noon UTC the next day.
FRESHNESS_CHECKS = tuple(NIGHTLY_RUN + timedelta(hours=hours) for hours in (0, 11, 35))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every declared check on the five models, and log a warning if any fails."""
    _, results_df = _build_and_check_models(read_extract(spark, folder))
    try:
        suite.require_passed(results_df)
    except suite.DataQualityError as error:
        log.warning("%s", error)
    return results_df


def quality_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys and values that caused each failure in `quality_report`, for remediation."""
    return suite.list_violations(*_build_and_check_models(read_extract(spark, folder)))


def source_freshness(
    spark: SparkSession, folder: str, checked_at: Sequence[datetime] = FRESHNESS_CHECKS
) -> DataFrame:
    """Return the freshness status of the raw transactions at each `checked_at` timestamp."""
    return checks.check_freshness(
        read_extract(spark, folder).transactions, "updated_at", checked_at
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate transaction and settlement IDs, and whether their rows are identical or distinct versions."""
    extract = read_extract(spark, folder)
    keyed_tables = {
        "stg_transactions": (exclude_test_rows(extract.transactions), "transaction_id"),
        "raw_settlements": (extract.settlements, "settlement_id"),
    }
    return union_all(
        checks.find_duplicate_keys(df, key).select(F.lit(model).alias("model"), "*")
        for model, (df, key) in keyed_tables.items()
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find report rows with a null merchant name, category code, settlement ID or payout time."""
    columns = ["merchant_name", "mcc_code", "settlement_id", "paid_at"]
    nulls_df = checks.find_null_cells(
        build_revenue_report(read_extract(spark, folder)),
        columns,
        ["transaction_id", "merchant_id"],
    )
    return nulls_df.select("transaction_id", "column_name", "merchant_id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return statuses and payment methods that are not among the documented values."""
    staged_df = stage_transactions(read_extract(spark, folder).transactions)
    return union_all(
        checks.find_unexpected_values(staged_df, column, accepted).select(
            F.lit(column).alias("column_name"), "*"
        )
        for column, accepted in (
            ("status", KNOWN_STATUSES),
            ("payment_method", PAYMENT_METHODS),
        )
    )


def check_value_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments of less than one cent."""
    invalid_df = checks.find_out_of_range_rows(
        read_facts(spark, folder), "amount_brl", minimum=suite.MINIMUM_AMOUNT
    )
    return invalid_df.select("transaction_id", "merchant_id", "status", "amount_brl")


def check_revenue_sign(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments whose revenue sign contradicts their status."""
    return checks.find_wrong_revenue_signs(read_facts(spark, folder))


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report's row count and whether the report is non-empty."""
    return checks.row_count_verdict(read_facts(spark, folder), minimum=1)


def check_daily_row_count(
    spark: SparkSession,
    folder: str,
    first: date = FIRST_COMPARABLE_DAY,
    last: date = EXTRACT_DAY,
) -> DataFrame:
    """Flag days with no payments, or with unusually low or high volume for their weekday."""
    return checks.check_daily_row_counts(
        read_facts(spark, folder), "transaction_date", first, last
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return unknown merchant IDs in transactions, and unknown or unreportable transaction IDs in settlements."""
    return audits.find_orphan_references(read_extract(spark, folder))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw row counts and amounts to the report by month."""
    return audits.reconcile_layers(read_extract(spark, folder).transactions)


def _build_and_check_models(extract: Extract) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build the five models from an extract and return them with their quality report."""
    merchants_df = stage_merchants(extract.merchants)
    # Three models depend on the settlement join, so materialize it once with only the columns the report needs.
    settled_df, evaluator = build_transactions_settled(extract), suite.Inspection(
        suite.declared_checks()["transactions_settled"]
    )
    settled_df = settled_df.select(
        [name for name in settled_df.columns if name in marts.REPORT_COLUMNS]
    )
    settled_df = materialize(evaluator.watch(settled_df))
    models = {
        "stg_transactions": stage_transactions(extract.transactions),
        "stg_merchants": merchants_df,
        "transactions_settled": settled_df,
        "revenue_report": marts.revenue_report(settled_df, merchants_df),
        "merchant_summary": marts.summarize_then_enrich(
            marts.with_revenue_impact(settled_df), merchants_df
        ),
    }
    return models, suite.quality_report(models, {"transactions_settled": evaluator})
