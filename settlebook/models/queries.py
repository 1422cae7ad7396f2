"""Entry points for running the models and their individual transformations on a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.functions.dates import utc_day
from settlebook.models import marts, settled, staging
from settlebook.models.facts import (
    build_payment_facts,
    read_facts,
    build_revenue_report,
    build_transactions_settled,
    build_merchant_summary,
)
from settlebook.operators.latest import latest_per_key
from settlebook.sources.extracts import TRANSACTIONS, read_extract, read_table
from settlebook.sources.lookups import lookup_by_keys
from settlebook.sources.tables import Table
from settlebook.sources.warehouse import Warehouse


def stg_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging view of typed transactions with BRL amounts and UTC dates, excluding test rows."""
    staged_df = staging.stage_transactions(read_extract(spark, folder).transactions)
    return staging.publish_view(staged_df, "stg_transactions")


def stg_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging view of merchants."""
    return staging.publish_view(
        staging.stage_merchants(read_extract(spark, folder).merchants), "stg_merchants"
    )


def amounts_in_brl(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw transaction's amount in cents and its exact value in BRL."""
    transactions_df = staging.with_amount_and_day(
        read_extract(spark, folder).transactions
    )
    return transactions_df.select("transaction_id", "amount_cents", "amount_brl")


def rows_without_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw transactions, excluding the gateway's test rows."""
    return staging.exclude_test_rows(read_extract(spark, folder).transactions)


def reportable_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged rows that are captured, refunded or charged back, including older versions."""
    return settled.filter_reportable(
        staging.stage_transactions(read_extract(spark, folder).transactions)
    )


def signed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged row's revenue impact, which is null for non-reportable statuses."""
    revenue_df = marts.with_revenue_impact(
        staging.stage_transactions(read_extract(spark, folder).transactions)
    )
    return revenue_df.select("transaction_id", "status", "amount_brl", "revenue_impact")


def explode_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per batch entry, with the batch-level amounts repeated on each row."""
    return settled.explode_settlements(read_extract(spark, folder).settlements)


def join_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Join each payment to all matching batch entries, retaining unsettled payments."""
    extract = read_extract(spark, folder)
    payments_df = build_payment_facts(extract).select(
        "transaction_id", "merchant_id", "amount_brl"
    )
    return settled.join_settlements(payments_df, extract.settlements)


def latest_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest batch for each transaction ID in the settlements."""
    return settled.latest_batches(read_extract(spark, folder).settlements)


def enrich_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment's merchant name and category code, with nulls for unregistered merchants."""
    return read_facts(spark, folder, merchants=True).select(
        "transaction_id", *marts.MERCHANT_COLUMNS
    )


def transactions_settled(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the payments with their latest batch, partitioned by settlement date."""
    table = Warehouse.temporary(spark).settled
    table.replace(build_transactions_settled(read_extract(spark, folder)))
    return table.read()


def revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the revenue report, partitioned by date and clustered by merchant and status."""
    return store_report(spark, folder).read()


def merchant_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the all-time KPIs for each merchant."""
    table = Warehouse.temporary(spark).summary
    table.replace(build_merchant_summary(read_extract(spark, folder)))
    return table.read()


def time_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the time spine through the UTC date of the latest transaction update."""
    as_of = (
        read_extract(spark, folder)
        .transactions.agg(utc_day(F.max("updated_at")))
        .first()[0]
    )
    table = Warehouse.temporary(spark).spine
    table.replace(marts.time_spine(spark, as_of))
    return table.read()


def staged_sales_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both staging views and join them in SQL to count rows per category code and status."""
    stg_transactions(spark, folder)
    stg_merchants(spark, folder)
    return spark.sql("""
        SELECT m.mcc_code, t.status, count(*) AS row_count
        FROM stg_transactions t LEFT JOIN stg_merchants m USING (merchant_id)
        GROUP BY m.mcc_code, t.status
        """)


def stored_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Write the payments to a plain table as a full refresh and return its contents."""
    table = Warehouse.temporary(spark).table("payments")
    table.replace(
        settled.latest_reportable_payments(
            staging.stage_transactions(read_extract(spark, folder).transactions)
        )
    )
    return table.read()


def rows_per_settlement_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write the settled transactions and count rows per date partition, including the null partition."""
    return (
        transactions_settled(spark, folder)
        .groupBy("settlement_date")
        .agg(F.count("*").alias("row_count"))
    )


def rows_per_report_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Write the revenue report and count rows per cluster (date, merchant and status)."""
    clusters = revenue_report(spark, folder).groupBy(
        "transaction_date", "merchant_id", "status"
    )
    return clusters.agg(F.count("*").alias("row_count"))


def disputed_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return captured payments in the stored report that were later charged back, looked up by ID."""
    latest_changes_df = latest_per_key(
        read_table(spark, folder, TRANSACTIONS.changes_table),
        ["transaction_id"],
        ["change_id"],
    )
    chargebacks_df = latest_changes_df.filter(marts.is_chargeback() & ~F.col("deleted"))
    return lookup_by_keys(
        store_report(spark, folder), chargebacks_df, "transaction_id"
    ).filter(F.col("status") == "captured")


def store_report(spark: SparkSession, folder: str) -> Table:
    """Write the revenue report for `folder` to a temporary warehouse and return the table."""
    table = Warehouse.temporary(spark).report
    table.replace(build_revenue_report(read_extract(spark, folder)))
    return table
