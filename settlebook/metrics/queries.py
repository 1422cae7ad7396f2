"""Predefined metric and business queries over a data folder."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.functions.dates import (
    RELATIVE_PERIODS,
    in_period,
    timestamp_literal,
    is_local_today,
    local_day,
    month_of,
    period_bounds,
)
from settlebook.metrics import questions, requests
from settlebook.metrics.answers import REVENUE_START
from settlebook.metrics.requests import query_metrics
from settlebook.models.facts import read_facts, build_merchant_summary
from settlebook.models.marts import enrich_merchants, time_spine
from settlebook.models.staging import stage_merchants
from settlebook.reporting_dates import EXTRACT_DAY, NIGHTLY_RUN
from settlebook.scratch import materialize
from settlebook.sources.extracts import read_extract
from settlebook.sources.warehouse import Warehouse

CARD_METHODS = ("credit_card", "debit_card")


def metrics_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return all six metrics over the full history."""
    return query_metrics(read_facts(spark, folder, batches=True))


def monthly_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly net revenue: sales minus refunds and chargebacks."""
    return query_metrics(read_facts(spark, folder), ["net_revenue"], grain="month")


def monthly_gross_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly gross volume, including refunds and chargebacks."""
    return query_metrics(read_facts(spark, folder), ["gross_volume"], grain="month")


def monthly_fee_income(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total batch fees on each month's payments."""
    return query_metrics(
        read_facts(spark, folder, batches=True), ["fee_income"], grain="month"
    )


def monthly_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of payments per month."""
    return query_metrics(
        read_facts(spark, folder), ["total_transactions"], grain="month"
    )


def monthly_chargebacks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of chargebacks per month."""
    return query_metrics(
        read_facts(spark, folder), ["chargeback_volume"], grain="month"
    )


def monthly_chargeback_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio of chargebacks to payments per month."""
    return query_metrics(read_facts(spark, folder), ["chargeback_rate"], grain="month")


def metrics_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return all six metrics grouped separately by status, payment method, MCC and merchant."""
    fact_dimensions = ["status", "payment_method", "merchant_id"]
    totals = requests.compute_subtotals(
        read_facts(spark, folder, batches=True), fact_dimensions
    )
    return requests.metrics_by_each(
        _with_merchants(totals, folder), [*fact_dimensions, "mcc_code"]
    )


def metrics_by_time_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return all six metrics per day, week, month, quarter and year."""
    return requests.metrics_by_grains(read_facts(spark, folder, batches=True))


def metrics_on_spine(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return daily and monthly metrics over the full time spine, including periods without sales."""
    facts = read_facts(spark, folder, batches=True)
    return requests.metrics_on_spine(facts, time_spine(spark, as_of), ["day", "month"])


def net_revenue_by_name_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue by merchant name and month."""
    facts = read_facts(spark, folder, merchants=True)
    return query_metrics(facts, ["net_revenue"], by=["merchant_name"], grain="month")


def metrics_filtered(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return metrics for this year's card payments by MCC, payment method and week."""
    this_year = F.col("transaction_date") >= as_of.replace(month=1, day=1)
    return query_metrics(
        read_facts(spark, folder, batches=True, merchants=True),
        by=["mcc_code", "payment_method"],
        where=this_year & F.col("payment_method").isin(*CARD_METHODS),
        grain="week",
    )


def metrics_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a cube of all six metrics by month, payment method and MCC, including subtotals."""
    dimensions = {
        "month": month_of("transaction_date"),
        "payment_method": F.col("payment_method"),
        "mcc_code": F.col("mcc_code"),
    }
    table = Warehouse.temporary(spark).table("models/metrics_cube")
    table.replace(
        requests.metrics_cube(
            read_facts(spark, folder, batches=True, merchants=True), dimensions
        )
    )
    return table.read()


def summary_reaggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up merchant KPIs to MCC and company level."""
    summary = build_merchant_summary(read_extract(spark, folder))
    by_mcc = materialize(questions.reaggregate_summary(summary, by=["mcc_code"]))
    overall = questions.reaggregate_summary(by_mcc).select(
        F.lit("all").alias("scope"), "*"
    )
    return by_mcc.select(F.lit("mcc").alias("scope"), "*").unionByName(
        overall, allowMissingColumns=True
    )


def distinct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact distinct counts of transactions, customers and merchants, per month and overall."""
    return questions.distinct_counts_by_month(read_facts(spark, folder))


def method_volume_last_month(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY, method: str = "pix"
) -> DataFrame:
    """Return each merchant's gross volume for one payment method in the previous calendar month."""
    payments = read_facts(spark, folder, period=period_bounds("last_month", as_of))
    return questions.method_volume_last_month(payments, as_of, method)


def net_revenue_since(
    spark: SparkSession, folder: str, start: date = REVENUE_START
) -> DataFrame:
    """Return company-wide net revenue for payments dated on or after `start`."""
    return questions.net_revenue_since(read_facts(spark, folder), start)


def merchant_fees_last_week(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return the fees on last week's sales by merchant name."""
    payments = read_facts(
        spark,
        folder,
        batches=True,
        merchants=True,
        period=period_bounds("last_week", as_of),
    )
    return questions.merchant_fees_last_week(payments, as_of)


def high_chargeback_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Return merchants whose all-time chargeback rate is above 2%."""
    rates = query_metrics(
        read_facts(spark, folder), ["chargeback_rate"], by=["merchant_id"]
    )
    return questions.high_chargeback_merchants(_with_merchants(rates, folder))


def high_chargeback_this_quarter(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return merchants whose chargeback rate in the current quarter is above 2%."""
    payments = read_facts(spark, folder, period=period_bounds("this_quarter", as_of))
    rates = questions.chargeback_rates_this_quarter(payments, as_of, by=["merchant_id"])
    return questions.high_chargeback_merchants(_with_merchants(rates, folder))


def relative_period_metrics(
    spark: SparkSession,
    folder: str,
    as_of: date = EXTRACT_DAY,
    now: datetime = NIGHTLY_RUN,
) -> DataFrame:
    """Return all six metrics for last month, this quarter, last week and today in São Paulo."""
    periods = {
        **_relative_period_filters(as_of),
        "today_local": is_local_today(F.col("transaction_date"), now),
    }
    start_date = F.least(
        F.lit(_start_of_relative_periods(as_of)), local_day(timestamp_literal(now))
    )
    return requests.metrics_for_periods(
        read_facts(spark, folder, batches=True, period=(start_date, None)), periods
    )


def payments_in_relative_periods(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_DAY
) -> DataFrame:
    """Return payments from last month, this quarter or last week, with a boolean flag for each period."""
    periods = _relative_period_filters(as_of)
    payments = read_facts(
        spark, folder, period=(_start_of_relative_periods(as_of), None)
    )
    return (
        payments.select("transaction_id", "transaction_date")
        .withColumns(periods)
        .filter(F.greatest(*periods))
    )


def payments_of_local_today(
    spark: SparkSession, folder: str, now: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Return payments whose transaction date equals the local date in São Paulo at `now`."""
    today = local_day(timestamp_literal(now))
    payments = read_facts(spark, folder, period=(today, today))
    return payments.select(
        "transaction_id", "merchant_id", "created_at", "revenue_impact"
    )


def local_day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily revenue by Brasília date and by UTC date."""
    return questions.local_day_revenue(read_facts(spark, folder))


def _relative_period_filters(as_of: date) -> dict[str, Column]:
    return {
        period: in_period(F.col("transaction_date"), period, as_of)
        for period in RELATIVE_PERIODS
    }


def _start_of_relative_periods(as_of: date) -> date:
    return min(period_bounds(period, as_of)[0] for period in RELATIVE_PERIODS)


def _with_merchants(totals: DataFrame, folder: str) -> DataFrame:
    """Join merchant attributes after aggregation, so that high-volume merchants do not skew the join."""
    return enrich_merchants(
        totals, stage_merchants(read_extract(totals.sparkSession, folder).merchants)
    )
