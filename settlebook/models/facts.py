"""Build models directly from an extract, for ad hoc queries before any tables are written."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.functions.dates import in_utc_date_range
from settlebook.models.marts import (
    enrich_merchants,
    revenue_report,
    summarize_then_enrich,
    with_revenue_impact,
)
from settlebook.models.settled import (
    latest_reportable_payments,
    filter_reportable,
    transactions_settled,
    with_latest_batch,
)
from settlebook.models.staging import stage_merchants, stage_transactions
from settlebook.operators.membership import bloom_semi_join
from settlebook.sources.extracts import Extract, read_extract

# Inclusive (start date, end date). The end date is None for an open-ended range.
Period = tuple[Column | date, Column | date | None]


def build_payment_facts(
    extract: Extract,
    *,
    batches: bool = False,
    merchants: bool = False,
    period: Period | None = None
) -> DataFrame:
    """Return one row per payment with signed revenue and optional batch and merchant columns.

    The joins are opt-in because Spark cannot eliminate them even when their columns are unused.

    If `period` is set, return only payments dated within it. A later version can move a payment into
    or out of the period, so the date filter must run after deduplication. To reduce the shuffle,
    transactions and batch entries are prefiltered with a Bloom filter of IDs with any version in the period.
    """
    staged_df = stage_transactions(extract.transactions)
    candidate_ids_df = None
    if period is None:
        payments_df = latest_reportable_payments(staged_df)
    else:
        is_in_period = in_utc_date_range(F.col("created_at"), *period)
        candidate_ids_df = (
            filter_reportable(staged_df).filter(is_in_period).select("transaction_id")
        )
        payments_df = latest_reportable_payments(
            bloom_semi_join(staged_df, candidate_ids_df, "transaction_id")
        ).filter(is_in_period)
    facts_df = with_revenue_impact(payments_df)
    if batches:
        facts_df = with_latest_batch(facts_df, extract.settlements, candidate_ids_df)
    if merchants:
        facts_df = enrich_merchants(facts_df, stage_merchants(extract.merchants))
    return facts_df


def read_facts(
    spark: SparkSession,
    folder: str,
    *,
    batches: bool = False,
    merchants: bool = False,
    period: Period | None = None
) -> DataFrame:
    """Read the extract in `folder` and apply `build_payment_facts`."""
    return build_payment_facts(
        read_extract(spark, folder), batches=batches, merchants=merchants, period=period
    )


def build_transactions_settled(extract: Extract) -> DataFrame:
    """Build the `transactions_settled` model without writing a table."""
    return transactions_settled(
        stage_transactions(extract.transactions), extract.settlements
    )


def build_revenue_report(extract: Extract) -> DataFrame:
    """Build the `revenue_report` model without writing a table."""
    return revenue_report(
        build_transactions_settled(extract), stage_merchants(extract.merchants)
    )


def build_merchant_summary(extract: Extract) -> DataFrame:
    """Build the `merchant_summary` model without writing a table."""
    return summarize_then_enrich(
        build_payment_facts(extract, batches=True), stage_merchants(extract.merchants)
    )
