"""Analyst-facing data marts: the revenue report, merchant summary and time spine."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.functions.money import sum_money, revenue_impact
from settlebook.models.settled import BATCH_COLUMNS
from settlebook.operators.frames import calendar_days

REPORT_COLUMNS = (
    "transaction_id",
    "merchant_id",
    "merchant_name",
    "mcc_code",
    "amount_brl",
    "status",
    "payment_method",
    "transaction_date",
    "created_at",
    *BATCH_COLUMNS,
    "revenue_impact",
)
MERCHANT_COLUMNS = ("merchant_id", "merchant_name", "mcc_code")

SPINE_START = date(2020, 1, 1)


def is_chargeback() -> Column:
    return F.col("status") == "chargeback"


def with_revenue_impact(payments_df: DataFrame) -> DataFrame:
    """Add `revenue_impact`, the amount signed according to the payment status."""
    return payments_df.withColumn(
        "revenue_impact", revenue_impact(F.col("status"), F.col("amount_brl"))
    )


def enrich_merchants(facts_df: DataFrame, merchants_df: DataFrame) -> DataFrame:
    """Add `merchant_name` and `mcc_code` from the staged merchants, with nulls for unmatched rows.

    There is no broadcast hint because the merchant table grows over time. Spark broadcasts it while
    it is small, then falls back to a shuffle join and splits the skewed partitions.
    """
    lookup_df = merchants_df.select(
        "merchant_id", F.col("trade_name").alias("merchant_name"), "mcc_code"
    )
    return facts_df.join(lookup_df, "merchant_id", "left")


def revenue_report(settled_df: DataFrame, merchants_df: DataFrame) -> DataFrame:
    """Build the fact table: one row per payment with its merchant, latest batch and signed revenue."""
    return with_revenue_impact(enrich_merchants(settled_df, merchants_df)).select(
        *REPORT_COLUMNS
    )


def merchant_summary(
    report_df: DataFrame, by: Sequence[str] = MERCHANT_COLUMNS
) -> DataFrame:
    """Compute all-time KPIs per merchant.

    `total_fees` counts the full batch fee once per payment, because the report repeats it on each
    row. Use `analytics.settlements.allocate_fees` for per-payment allocations. A merchant renamed
    between incremental runs has one row per name.
    """
    chargeback_count = F.count_if(is_chargeback())
    payment_count = F.count("*")
    return report_df.groupBy(*by).agg(
        payment_count.alias("total_transactions"),
        sum_money("revenue_impact").alias("total_revenue"),
        sum_money("fee_amount").alias("total_fees"),
        chargeback_count.alias("chargebacks"),
        F.try_divide(chargeback_count, payment_count).alias("chargeback_rate"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
    )


def summarize_then_enrich(facts_df: DataFrame, merchants_df: DataFrame) -> DataFrame:
    """Build the merchant summary without a stored report, aggregating per merchant before the join."""
    kpis_df = merchant_summary(facts_df, by=["merchant_id"])
    return enrich_merchants(kpis_df, merchants_df).select(
        *MERCHANT_COLUMNS, *kpis_df.columns[1:]
    )


def time_spine(
    spark: SparkSession, as_of: date | None, start: date = SPINE_START
) -> DataFrame:
    """Return one `date_day` per day from `start` through `as_of`, or no rows if `as_of` is None."""
    return calendar_days(spark, start, as_of or date.min, "date_day")
