"""Merchant performance: trends, statements, rankings, retention and lifetime value.

Every analysis except the statement pre-aggregates payments to one row per merchant and period.
Windows therefore process at most one row per calendar day, regardless of a merchant's payment volume.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlebook.functions.dates import month_of, months_apart
from settlebook.functions.money import sum_money, coalesce_zero
from settlebook.metrics.definitions import metric_expr
from settlebook.metrics.requests import query_metrics
from settlebook.models.marts import enrich_merchants, is_chargeback
from settlebook.operators.frames import calendar_days
from settlebook.operators.groups import WindowGroups, apply_per_group
from settlebook.operators.latest import top_per_group
from settlebook.schemas import MONEY_TOTAL
from settlebook.scratch import materialize
from settlebook.sources.tables import Table

TRAILING_DAYS = 30


def compute_revenue_trend(report: DataFrame) -> DataFrame:
    """Compute net revenue, its running totals and the trailing chargeback rate per merchant and day."""
    metrics = ["net_revenue", "total_transactions", "chargeback_volume"]
    daily = query_metrics(report, metrics, by=["merchant_id", "transaction_date"])
    epoch_day = F.unix_date("transaction_date")
    merchant_window = Window.partitionBy("merchant_id").orderBy(epoch_day)
    month_window = Window.partitionBy(
        "merchant_id", month_of("transaction_date")
    ).orderBy(epoch_day)
    trailing_window = merchant_window.rangeBetween(1 - TRAILING_DAYS, 0)
    return daily.select(
        "merchant_id",
        "transaction_date",
        "net_revenue",
        F.sum("net_revenue")
        .over(merchant_window)
        .cast(MONEY_TOTAL)
        .alias("running_revenue"),
        F.sum("net_revenue")
        .over(month_window)
        .cast(MONEY_TOTAL)
        .alias("month_to_date"),
        F.sum("total_transactions").over(trailing_window).alias("transactions_30d"),
        F.sum("chargeback_volume").over(trailing_window).alias("chargebacks_30d"),
    ).withColumn(
        "chargeback_rate_30d", F.col("chargebacks_30d") / F.col("transactions_30d")
    )


def find_busiest_merchant(report: DataFrame) -> str | None:
    """Return the id of the merchant with the most payments, breaking ties by smallest id."""
    counts = query_metrics(report, ["total_transactions"], by=["merchant_id"])
    top_merchant = counts.orderBy(F.desc("total_transactions"), "merchant_id").first()
    return top_merchant.merchant_id if top_merchant else None


def build_merchant_statement(
    report: Table, merchant_id: str | None, start_date: date, end_date: date
) -> DataFrame:
    """Number a merchant's payments in a date range chronologically, with a running balance starting at zero.

    Only the partitions for those dates are read, and their clustering lets the scan skip other merchants.
    """
    partition_dates = {
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    }
    detail_cols = [
        "created_at",
        "status",
        "payment_method",
        "settlement_id",
        "revenue_impact",
    ]
    payments = report.read(partition_dates).filter(F.col("merchant_id") == merchant_id)

    def build_lines(df: DataFrame, groups: WindowGroups) -> DataFrame:
        running_sums = {"line_no": F.lit(1), "balance": F.col("revenue_impact")}
        numbered = groups.running(
            df, ["created_at", "transaction_id"], sums=running_sums
        )
        balance = F.col("balance").cast(MONEY_TOTAL).alias("balance")
        return numbered.select(
            "transaction_id", "merchant_id", "line_no", *detail_cols, balance
        )

    return apply_per_group(
        payments.select("transaction_id", "merchant_id", *detail_cols),
        ["merchant_id"],
        build_lines,
    )


def rank_top_merchants_by_month(
    payments: DataFrame, merchants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top merchants by net revenue per month and MCC, with month-over-month growth."""
    merchant_window = Window.partitionBy("merchant_id").orderBy("month")
    is_consecutive_month = (
        months_apart(F.lag("month").over(merchant_window), F.col("month")) == 1
    )
    monthly = _compute_monthly_revenue(payments).withColumn(
        "previous_revenue",
        F.when(is_consecutive_month, F.lag("net_revenue").over(merchant_window)),
    )
    order_cols = [F.desc("net_revenue"), "merchant_id"]
    ranked = top_per_group(
        enrich_merchants(monthly, merchants),
        ["month", "mcc_code"],
        order_cols,
        top_n,
        "position",
    )
    prev_revenue = F.col("previous_revenue")
    growth = F.when(
        prev_revenue > 0,
        (F.col("net_revenue") - prev_revenue).cast("double")
        / prev_revenue.cast("double"),
    )
    return ranked.select(
        "month",
        "mcc_code",
        "position",
        "merchant_id",
        "net_revenue",
        "previous_revenue",
        growth.alias("growth"),
    )


def compute_category_chargebacks(report: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank business categories by chargeback count. MCCs missing from the lookup table get a null category."""
    by_mcc = report.groupBy("mcc_code").agg(
        metric_expr("total_transactions").alias("payments"),
        metric_expr("chargeback_volume").alias("disputes"),
        F.sum(F.when(is_chargeback(), F.col("amount_brl"))).alias("disputed"),
    )
    by_category = (
        by_mcc.join(categories, "mcc_code", "left")
        .groupBy("category")
        .agg(
            F.sum("payments").alias("total_transactions"),
            F.sum("disputes").alias("chargebacks"),
            coalesce_zero(F.sum("disputed")).alias("chargeback_amount"),
        )
    )
    # The unpartitioned window is safe here because its input has only one row per category.
    return by_category.withColumns(
        {
            "chargeback_rate": F.col("chargebacks") / F.col("total_transactions"),
            "position": F.rank().over(Window.orderBy(F.desc("chargebacks"))),
        }
    )


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute merchant retention and revenue by cohort (month of first sale) and months elapsed."""
    cohort_month = F.min("month").over(Window.partitionBy("merchant_id"))
    cohort_activity = (
        _compute_monthly_revenue(payments)
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            months_apart(F.col("cohort_month"), F.col("month")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_merchants"),
            sum_money("net_revenue").alias("net_revenue"),
        )
    )
    # Every merchant is active in its first month, so that month's count is the cohort size.
    cohort_size = F.first("active_merchants").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_merchants",
        (F.col("active_merchants") / cohort_size).alias("retention"),
        "net_revenue",
    )


def compute_merchant_churn(
    payments: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute monthly churn and active merchant counts, split into retained, new and reactivated."""
    month = F.col("month")
    prev_active_month = F.lag(month).over(
        Window.partitionBy("merchant_id").orderBy(month)
    )
    activity = _compute_monthly_revenue(payments).select(
        month, months_apart(prev_active_month, month).alias("gap")
    )
    # Emit each merchant-month twice: as activity in its own month and as the churn baseline for the next.
    exploded_activity = activity.select(
        "gap",
        F.posexplode(F.array(month, F.add_months(month, 1))).alias(
            "months_later", "month"
        ),
    )
    month_spine = calendar_days(
        payments.sparkSession, first_month, last_month, "month"
    ).filter(F.day(month) == 1)

    gap = F.col("gap")
    is_active = F.col("months_later") == 0
    was_active = F.col("months_later") == 1
    retained = F.count_if(is_active & (gap == 1))
    churned = F.count_if(was_active) - retained
    return (
        exploded_activity.filter(month.between(first_month, last_month))
        .unionByName(month_spine, allowMissingColumns=True)
        .groupBy(month)
        .agg(
            F.count_if(is_active).alias("active"),
            retained.alias("retained"),
            F.count_if(is_active & gap.isNull()).alias("new_merchants"),
            F.count_if(is_active & (gap > 1)).alias("returned"),
            churned.alias("churned"),
            F.try_divide(churned, F.count_if(was_active)).alias("churn_rate"),
        )
    )


def compute_lifetime_value_by_mcc(
    payments: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Compute the total, mean and exact lower median of merchant net revenue to date per MCC."""
    lifetime_days = F.datediff(F.max("transaction_date"), F.min("transaction_date")) + 1
    per_merchant = payments.groupBy("merchant_id").agg(
        metric_expr("net_revenue").alias("value"), lifetime_days.alias("lifetime")
    )
    lifetime_values = materialize(
        enrich_merchants(per_merchant, merchants).drop("merchant_name")
    )

    def summarize(df: DataFrame, groups: WindowGroups) -> DataFrame:
        ranked = groups.running(df, ["value", "merchant_id"], sums={"place": F.lit(1)})
        is_median = F.col("place") == F.ceil(F.col("members") / 2)
        return (
            groups.totals(ranked, members=F.count("*"))
            .groupBy("mcc_code")
            .agg(
                F.count("*").alias("merchants"),
                sum_money("value").alias("total_value"),
                (F.sum("value").cast("double") / F.count("*")).alias("mean_value"),
                F.max(F.when(is_median, F.col("value"))).alias("median_value"),
                F.avg("lifetime").alias("mean_lifetime_days"),
            )
        )

    return apply_per_group(lifetime_values, ["mcc_code"], summarize)


def _compute_monthly_revenue(payments: DataFrame) -> DataFrame:
    monthly = query_metrics(
        payments, ["net_revenue"], by=["merchant_id"], grain="month"
    )
    return monthly.withColumnRenamed("metric_time", "month")
