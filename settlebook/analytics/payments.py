"""Payment analytics: approval rates, sales channels, currency conversion and fraud signals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlebook.functions.dates import (
    MICROS_PER_SECOND,
    micros_between,
    month_of,
    period_start,
    micros_to_seconds,
)
from settlebook.functions.metadata import with_metadata_fields
from settlebook.functions.money import cents_to_brl, sum_money
from settlebook.metrics.definitions import metric_expr
from settlebook.models.settled import is_reportable, latest_versions
from settlebook.operators.components import connected_components, build_star_edges
from settlebook.operators.groups import WindowGroups, apply_per_group
from settlebook.schemas import KNOWN_STATUSES, REPORTABLE_STATUSES
from settlebook.scratch import materialize

CURRENCIES = ("USD", "EUR")
DUPLICATE_CHARGE_WINDOW_SECONDS = 300


def compute_approval_rates(staged: DataFrame) -> DataFrame:
    """Compute weekly status counts and approval rates per payment method, including non-revenue attempts."""
    status = F.col("status")
    approved = F.count_if(is_reportable(status))
    failed = F.count_if(status == "failed")
    non_reportable_statuses = [
        name for name in KNOWN_STATUSES if name not in REPORTABLE_STATUSES
    ]
    week_start = period_start(F.col("transaction_date"), "week").alias("week_start")
    return (
        latest_versions(staged)
        .groupBy(week_start, "payment_method")
        .agg(
            F.count("*").alias("attempts"),
            approved.alias("approved"),
            *[
                F.count_if(status == name).alias(name)
                for name in non_reportable_statuses
            ],
            F.count_if(~status.isin(*KNOWN_STATUSES)).alias("unrecognized"),
            F.try_divide(approved, approved + failed).alias("approval_rate"),
        )
    )


def compute_metadata_breakdown(payments: DataFrame) -> DataFrame:
    """Aggregate volume and chargebacks by sales channel and number of installments."""
    return (
        with_metadata_fields(payments, "channel", "installments")
        .groupBy("channel", "installments")
        .agg(
            metric_expr("total_transactions").alias("transactions"),
            metric_expr("gross_volume").alias("gross_volume"),
            metric_expr("chargeback_volume").alias("chargebacks"),
            metric_expr("chargeback_rate").alias("chargeback_rate"),
        )
    )


def compute_revenue_in_currencies(
    payments: DataFrame, rates: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Compute monthly net revenue in other currencies, using the latest FX rate as of each sale's date.

    Each sale is rounded to cents before aggregation. Sales that predate a currency's first rate are
    counted as `unconverted`.
    """
    valid_rates = rates.filter(
        F.col("currency").isin(*currencies) & (F.col("brl_per_unit") > 0)
    )
    max_rate_date = valid_rates.agg(F.max("rate_date")).scalar()
    # Safe to broadcast: at most one row per calendar day, regardless of payment volume.
    daily_rates = F.broadcast(_build_daily_rates(valid_rates, currencies))
    with_rates = payments.withColumn(
        "rate_day", F.least("transaction_date", max_rate_date)
    ).join(daily_rates, "rate_day", "left")

    def build_currency_totals(currency: str) -> Column:
        return F.struct(
            F.lit(currency).alias("currency"),
            F.count("*").alias("transactions"),
            F.count_if(F.col(currency).isNull()).alias("unconverted"),
            metric_expr("net_revenue").alias("revenue_brl"),
            sum_money(F.round(F.col("revenue_impact") / F.col(currency), 2)).alias(
                "revenue_converted"
            ),
        )

    monthly = with_rates.groupBy(month_of("transaction_date").alias("month")).agg(
        F.array(*[build_currency_totals(currency) for currency in currencies]).alias(
            "totals"
        )
    )
    return monthly.select("month", F.inline("totals")).select(
        "currency",
        "month",
        "transactions",
        "unconverted",
        "revenue_brl",
        "revenue_converted",
    )


def find_duplicate_charges(
    payments: DataFrame,
    within_seconds: int = DUPLICATE_CHARGE_WINDOW_SECONDS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Find captured payments at most `within_seconds` after another with the same merchant, customer and amount.

    Optionally pass the raw transactions as `sized_by`, since they are cheaper to scan for skewed keys.
    """
    charge_keys = ["merchant_id", "customer_id", "amount_cents"]
    order_cols = ["created_at", "transaction_id"]
    is_charge = (F.col("status") == "captured") & F.col("customer_id").isNotNull()

    def find_duplicates(df: DataFrame, groups: WindowGroups) -> DataFrame:
        with_previous = groups.running(
            df, order_cols, previous={"before": F.struct(*order_cols)}
        )
        gap_micros = micros_between(F.col("before.created_at"), F.col("created_at"))
        return with_previous.filter(
            gap_micros <= within_seconds * MICROS_PER_SECOND
        ).select(
            "transaction_id",
            F.col("before.transaction_id").alias("previous_id"),
            "merchant_id",
            "customer_id",
            cents_to_brl(F.col("amount_cents")).alias("amount_brl"),
            micros_to_seconds(gap_micros).alias("gap_seconds"),
        )

    charges = payments.filter(is_charge).select(*charge_keys, *order_cols)
    return apply_per_group(
        charges,
        charge_keys,
        find_duplicates,
        sized_by=None if sized_by is None else sized_by.filter(is_charge),
    )


def find_linked_customers(payments: DataFrame) -> DataFrame:
    """Find connected components of customers linked by shared devices, with chargeback totals per component.

    `group_id` is the smallest customer id in the component. Customers with no shared device are excluded.
    """
    customer_payments = with_metadata_fields(
        payments.filter(F.col("customer_id").isNotNull()), "device"
    )
    device_usage = materialize(
        customer_payments.groupBy(
            "customer_id", F.nullif("device", F.lit("")).alias("device")
        ).agg(
            metric_expr("total_transactions").alias("payments"),
            metric_expr("chargeback_volume").alias("chargebacks"),
        )
    )
    edges = build_star_edges(
        device_usage.filter(F.col("device").isNotNull()), "customer_id", "device"
    )
    components = connected_components(edges, "customer_id")
    linked_customers = (
        device_usage.groupBy("customer_id")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("chargebacks").alias("chargebacks"),
        )
        .join(components, "customer_id")
    )

    def add_group_stats(df: DataFrame, groups: WindowGroups) -> DataFrame:
        return groups.totals(
            df,
            group_id=F.min("customer_id"),
            group_size=F.count("*"),
            group_transactions=F.sum("payments"),
            group_chargebacks=F.sum("chargebacks"),
        )

    return apply_per_group(
        linked_customers, ["component"], add_group_stats, sized_by=components
    ).drop("component", "payments", "chargebacks")


def _build_daily_rates(rates: DataFrame, currencies: Sequence[str]) -> DataFrame:
    """Forward-fill rates to one row per `rate_day` from the first rate date to the last, with a column per currency."""
    pivoted = (
        rates.groupBy("rate_date")
        .pivot("currency", list(currencies))
        .agg(F.max("brl_per_unit"))
    )
    date_window = Window.orderBy("rate_date")
    days_valid = F.coalesce(
        F.datediff(F.lead("rate_date").over(date_window), "rate_date"), F.lit(1)
    )
    forward_filled = pivoted.select(
        "rate_date",
        days_valid.alias("days_valid"),
        *[
            F.last(currency, True).over(date_window).alias(currency)
            for currency in currencies
        ],
    )
    daily_rates = forward_filled.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("days_valid") - 1))
    )
    return daily_rates.select(
        F.date_add("rate_date", F.col("offset")).alias("rate_day"), *currencies
    )
