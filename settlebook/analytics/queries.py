"""Predefined analytical queries over a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from settlebook.analytics import (
    estimates,
    merchant_history,
    merchants,
    payments,
    restatement,
    settlements,
)
from settlebook.functions.dates import previous_month_bounds
from settlebook.models.facts import build_payment_facts, read_facts
from settlebook.models.queries import store_report
from settlebook.models.staging import stage_merchants, stage_transactions
from settlebook.plans.incremental import LOOKBACK_DAYS
from settlebook.reporting_dates import EXTRACT_DAY
from settlebook.sources.extracts import (
    MERCHANTS,
    read_extract,
    read_next_extract,
    read_table,
)
from settlebook.sources.warehouse import Warehouse

# The range of complete months in the extract that are preceded by a complete month.
CHURN_MONTHS = (date(2025, 11, 1), date(2026, 4, 1))


def settlement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all settlement batches for each payment, ranked latest first."""
    return settlements.build_settlement_history(
        *_load_payments_and_settlements(spark, folder)
    )


def settlement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each batch's net amount plus fee against its payments."""
    return settlements.reconcile_batches(*_load_payments_and_settlements(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly revenue and fee changes between the loaded and next extracts by cause."""
    extracts = read_extract(spark, folder), read_next_extract(spark, folder)
    return restatement.explain_restatement(
        *[build_payment_facts(extract, batches=True) for extract in extracts]
    )


def fee_overcount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much reported fee income exceeds the batch fees, by month."""
    return settlements.compute_fee_overcount(
        *_load_payments_and_settlements(spark, folder)
    )


def fee_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each batch's fee across its payments, exact to the cent."""
    return settlements.allocate_fees(*_load_payments_and_settlements(spark, folder))


def allocated_fees_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each merchant's actual share of batch fees, which the summary's `total_fees` overstates."""
    return settlements.aggregate_fees_by_merchant(fee_allocation(spark, folder))


def unsettled_aging(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Compute the outstanding amount owed to each merchant, by aging bucket."""
    return settlements.compute_unsettled_aging(
        read_facts(spark, folder, batches=True), as_of
    )


def settlement_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lag from sale to settlement per month and payment method."""
    return settlements.compute_settlement_lag(
        *_load_payments_and_settlements(spark, folder), LOOKBACK_DAYS
    )


def settlement_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Find families of batches linked by corrections."""
    return settlements.find_settlement_families(read_extract(spark, folder).settlements)


def merchant_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each merchant's daily revenue, running totals and trailing chargeback rate."""
    return merchants.compute_revenue_trend(read_facts(spark, folder))


def merchant_statement(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Build last month's statement for the busiest merchant from the stored report."""
    report = store_report(spark, folder)
    return merchants.build_merchant_statement(
        report,
        merchants.find_busiest_merchant(report.read()),
        *previous_month_bounds(as_of)
    )


def top_merchants_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten merchants by revenue for each month and merchant category code (MCC)."""
    return merchants.rank_top_merchants_by_month(
        *_load_payments_and_merchants(spark, folder)
    )


def category_chargebacks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank business categories by their chargebacks."""
    categories = read_table(spark, folder, "mcc_categories")
    return merchants.compute_category_chargebacks(
        read_facts(spark, folder, merchants=True), categories
    )


def merchant_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and revenue for merchant cohorts, grouped by month of first sale."""
    return merchants.compute_cohort_retention(read_facts(spark, folder))


def merchant_churn(
    spark: SparkSession, folder: str, months: tuple[date, date] = CHURN_MONTHS
) -> DataFrame:
    """Count new, retained, returning and churned merchants per month in the (first, last) range `months`."""
    return merchants.compute_merchant_churn(read_facts(spark, folder), *months)


def merchant_ltv_by_mcc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute merchant lifetime value to date for each MCC."""
    return merchants.compute_lifetime_value_by_mcc(
        *_load_payments_and_merchants(spark, folder)
    )


def merchant_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the version history of each merchant's name and MCC."""
    table = Warehouse.temporary(spark).table("models/merchant_history")
    table.replace(
        merchant_history.build_merchant_versions(
            *_load_registry_and_changes(spark, folder)
        )
    )
    return table.read()


def revenue_by_code_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue by the merchant's MCC at the time of sale, alongside its current MCC."""
    current_payments = build_payment_facts(read_next_extract(spark, folder))
    return merchant_history.compute_revenue_by_mcc_at_sale(
        current_payments, *_load_registry_and_changes(spark, folder)
    )


def revenue_in_foreign_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly net revenue in USD and EUR using each day's last known exchange rate."""
    return payments.compute_revenue_in_currencies(
        read_facts(spark, folder), read_table(spark, folder, "fx_rates")
    )


def approval_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly outcome distribution of all payment attempts per payment method."""
    return payments.compute_approval_rates(
        stage_transactions(read_extract(spark, folder).transactions)
    )


def metadata_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate volume and chargebacks by sales channel and number of installments."""
    return payments.compute_metadata_breakdown(read_facts(spark, folder))


def duplicate_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers charged the same amount twice by one merchant within five minutes."""
    extract = read_extract(spark, folder)
    return payments.find_duplicate_charges(
        build_payment_facts(extract), sized_by=extract.transactions
    )


def linked_customer_chargebacks(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of customers that share devices, with their chargebacks."""
    return payments.find_linked_customers(read_facts(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store a customer sketch per merchant and month, then estimate distinct customers for every scope."""
    table = Warehouse.temporary(spark).table("models/customer_sketches")
    table.replace(estimates.build_customer_sketches(read_facts(spark, folder)))
    return estimates.estimate_distinct_customers(table.read())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate payment amount quantiles per MCC and payment method."""
    return estimates.estimate_amount_quantiles(
        read_facts(spark, folder, merchants=True), ["mcc_code", "payment_method"]
    )


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent merchants and customers in the transactions, including duplicate rows."""
    transactions = stage_transactions(read_extract(spark, folder).transactions)
    return estimates.find_heavy_hitters(
        transactions, {"merchant": "merchant_id", "customer": "customer_id"}
    )


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible random sample of payments, stratified by month and status."""
    return estimates.draw_audit_sample(read_facts(spark, folder))


def _load_payments_and_settlements(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    extract = read_extract(spark, folder)
    return build_payment_facts(extract), extract.settlements


def _load_payments_and_merchants(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    extract = read_extract(spark, folder)
    return build_payment_facts(extract), stage_merchants(extract.merchants)


def _load_registry_and_changes(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, MERCHANTS.raw_table), read_table(
        spark, folder, MERCHANTS.changes_table
    )
