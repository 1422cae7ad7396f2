"""Common finance queries over the report or the merchant summary."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.dates import in_period, local_day, month_of, utc_day
from settlebook.functions.money import sum_money, coalesce_zero
from settlebook.metrics.definitions import metric_expr
from settlebook.metrics.requests import query_metrics
from settlebook.operators.frames import create_literal_df

CHARGEBACK_THRESHOLD = 0.02

# Brasília has used this UTC offset year-round since 2019.
BRASILIA_OFFSET = "-03:00"


def method_volume_last_month(
    report: DataFrame, as_of: date, method: str = "pix", merchant_id: str | None = None
) -> DataFrame:
    """Return last month's gross volume per merchant for one payment method, optionally for a single merchant."""
    condition = in_period(F.col("transaction_date"), "last_month", as_of) & (
        F.col("payment_method") == method
    )
    if merchant_id is not None:
        condition &= F.col("merchant_id") == merchant_id
    return query_metrics(report, ["gross_volume"], by=["merchant_id"], where=condition)


def net_revenue_since(report: DataFrame, start: date) -> DataFrame:
    """Return one row with the net revenue of payments dated on or after `start`."""
    revenue = query_metrics(
        report, ["net_revenue"], where=F.col("transaction_date") >= start
    )
    return revenue.select(F.lit(start).alias("start_date"), "net_revenue")


def merchant_fees_last_week(
    report: DataFrame, as_of: date, merchant_name: str | None = None
) -> DataFrame:
    """Return fees on last week's sales, regardless of settlement date, for each merchant name or a given one."""
    name_col = F.col("merchant_name")
    name_filter = (
        name_col.isNotNull() if merchant_name is None else name_col == merchant_name
    )
    condition = in_period(F.col("transaction_date"), "last_week", as_of) & name_filter
    return query_metrics(report, ["fee_income"], by=["merchant_name"], where=condition)


def high_chargeback_merchants(
    rates: DataFrame, threshold: float = CHARGEBACK_THRESHOLD
) -> DataFrame:
    """Filter `rates`, such as the summary, to merchants with a chargeback rate strictly above `threshold`."""
    return rates.filter(F.col("chargeback_rate") > threshold).select(
        "merchant_id", "merchant_name", "chargeback_rate"
    )


def chargeback_rates_this_quarter(
    report: DataFrame, as_of: date, by: Sequence[str] = ("merchant_id", "merchant_name")
) -> DataFrame:
    """Recompute chargeback rates using only this quarter's payments."""
    this_quarter = in_period(F.col("transaction_date"), "this_quarter", as_of)
    return query_metrics(report, ["chargeback_rate"], by=by, where=this_quarter)


def reaggregate_summary(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up merchant KPIs by the given columns, recomputing the chargeback rate from the summed counts.

    The result can be rolled up further by passing it in again.
    """
    if "merchants" not in summary.columns:
        summary = summary.withColumn("merchants", F.lit(1))

    def sum_or_zero(col_name: str) -> Column:
        return F.coalesce(F.sum(col_name), F.lit(0))

    return summary.groupBy(*by).agg(
        sum_or_zero("merchants").alias("merchants"),
        sum_or_zero("total_transactions").alias("total_transactions"),
        sum_money("total_revenue").alias("total_revenue"),
        sum_money("total_fees").alias("total_fees"),
        sum_or_zero("chargebacks").alias("chargebacks"),
        F.try_divide(
            sum_or_zero("chargebacks"), sum_or_zero("total_transactions")
        ).alias("chargeback_rate"),
        F.min("first_transaction").alias("first_transaction"),
        F.max("last_transaction").alias("last_transaction"),
    )


def distinct_counts_by_month(payments: DataFrame) -> DataFrame:
    """Return exact distinct counts of transactions, customers and merchants, per month and overall.

    Distinct counts are not additive across months, so each ID is first aggregated to a small array
    of its active months. Both the monthly and overall counts are derived from those arrays.
    """
    with_month = payments.select(
        month_of("transaction_date").alias("month"), "customer_id", "merchant_id"
    )
    ids = with_month.unpivot("month", ["customer_id", "merchant_id"], "kind", "id")
    monthly = ids.groupBy("kind", "id", "month").agg(F.count("*").alias("payments"))
    per_id = monthly.groupBy("kind", "id").agg(
        F.collect_list(F.struct("month", "payments")).alias("months"),
        F.sum("payments").alias("payments"),
    )
    overall = F.struct(F.lit(None).cast("date").alias("month"), "payments")
    exploded = per_id.select("kind", "id", F.inline(F.array_append("months", overall)))
    # Add a placeholder so that the overall row exists even when there are no payments.
    exploded = exploded.unionByName(
        create_literal_df(payments.sparkSession, [[None]], "month date"),
        allowMissingColumns=True,
    )

    is_customer = F.col("kind") == "customer_id"
    is_merchant = F.col("kind") == "merchant_id"

    def count_payments_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("payments"))), F.lit(0))

    counts = exploded.groupBy("month").agg(
        count_payments_where(is_merchant).alias("transactions"),
        F.count(F.when(is_customer, F.col("id"))).alias("customers"),
        F.count(F.when(is_merchant, F.col("id"))).alias("merchants"),
        count_payments_where(is_customer & F.col("id").isNull()).alias("anonymous"),
    )
    return counts.select(
        F.when(F.col("month").isNull(), "all").otherwise("month").alias("scope"), "*"
    )


def local_day_revenue(report: DataFrame, timezone: str = BRASILIA_OFFSET) -> DataFrame:
    """Return payment counts and net revenue per `calendar_day`, with separate columns for UTC and local time."""
    created_at = F.col("created_at")
    subtotals = report.groupBy(
        utc_day(created_at).alias("utc"), local_day(created_at, timezone).alias("local")
    ).agg(
        metric_expr("total_transactions").alias("transactions"),
        metric_expr("net_revenue").alias("revenue"),
    )
    unpivoted = subtotals.unpivot(
        ["transactions", "revenue"], ["utc", "local"], "side", "calendar_day"
    )

    def build_aggregates(date_basis: str) -> list[Column]:
        matches_basis = F.col("side") == date_basis
        return [
            F.sum(F.when(matches_basis, F.col("transactions")).otherwise(0)).alias(
                f"{date_basis}_transactions"
            ),
            coalesce_zero(F.sum(F.when(matches_basis, F.col("revenue")))).alias(
                f"{date_basis}_revenue"
            ),
        ]

    return unpivoted.groupBy("calendar_day").agg(
        *build_aggregates("utc"), *build_aggregates("local")
    )
