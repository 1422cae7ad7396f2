"""Forecast daily transaction counts and gross volume per payment method.

Payments are aggregated to one row per method and day. The count forecast is a linear trend times
a weekday seasonality factor, and volume is that count times the median daily average ticket.
The fit uses the full history, with exponentially decaying weights that favour recent weeks.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from settlebook.functions.money import coalesce_zero
from settlebook.metrics.requests import query_metrics
from settlebook.operators.frames import calendar_days
from settlebook.schemas import PAYMENT_METHODS
from settlebook.scratch import materialize

# Number of days over which an observation's weight halves.
HALF_LIFE_DAYS = 90


def forecast_volume(
    payments: DataFrame,
    cutoff_date: date,
    horizon_days: int = 14,
    methods: Sequence[str] = PAYMENT_METHODS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return forecasts and actuals for the days after `cutoff_date`, fitting on payments up to that date."""
    daily = query_metrics(
        payments,
        ["total_transactions", "gross_volume"],
        by=["payment_method", "transaction_date"],
    )
    daily = materialize(daily.withColumnRenamed("transaction_date", "calendar_day"))
    day = F.col("calendar_day")
    # Exclude days with no payments from training: they are outages or predate the data.
    training_days = (
        daily.filter((day <= cutoff_date) & F.col("payment_method").isin(*methods))
        .select(day)
        .distinct()
    )
    start_date = cutoff_date + timedelta(days=1)
    end_date = cutoff_date + timedelta(days=horizon_days)
    series = (
        training_days.union(
            calendar_days(payments.sparkSession, start_date, end_date, "calendar_day")
        )
        .withColumn("payment_method", F.explode(F.lit(list(methods))))
        .join(daily, ["payment_method", "calendar_day"], "left")
        .select(
            "payment_method",
            day,
            F.coalesce("total_transactions", F.lit(0)).alias("actual_transactions"),
            coalesce_zero(F.col("gross_volume")).alias("actual_volume"),
        )
    )

    method_window = Window.partitionBy("payment_method")
    weekday_window = Window.partitionBy("payment_method", F.weekday(day))
    observed = F.col("known")
    day_index = F.datediff(day, F.lit(cutoff_date)).cast("double")
    level = F.col("level")

    def weighted_mean(
        value: Column, null_mask: Column, window: WindowSpec = method_window
    ) -> Column:
        """Return the exponentially weighted mean of `value` over days where `null_mask` is not null."""
        weight = F.when(null_mask.isNotNull(), F.pow(2, day_index / half_life_days))
        return F.try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    offset = day_index - F.col("centre")
    slope = F.try_divide(
        weighted_mean(offset * level, level),
        F.nullif(F.round(weighted_mean(offset * offset, level), 6), F.lit(0)),
    )
    expected = (
        weighted_mean(level, level) + F.coalesce(slope, F.lit(0)) * offset
    ) * F.coalesce("factor", F.lit(1.0))
    # The median across days is robust to a single outlier payment.
    median_ticket = F.median(
        F.try_divide(F.col("actual_volume").cast("double"), observed)
    ).over(method_window)
    return (
        series.withColumn(
            "known", F.when(day <= cutoff_date, F.col("actual_transactions"))
        )
        .withColumn(
            "factor",
            F.try_divide(
                weighted_mean(observed, observed, weekday_window),
                weighted_mean(observed, observed),
            ),
        )
        .withColumn("level", F.try_divide(observed, F.col("factor")))
        .withColumn("centre", weighted_mean(day_index, level))
        .withColumn("forecast_transactions", F.greatest(expected, F.lit(0.0)))
        .withColumn(
            "forecast_volume",
            F.col("forecast_transactions") * F.greatest(median_ticket, F.lit(0.0)),
        )
        .filter(day > cutoff_date)
        .drop("known", "factor", "level", "centre")
    )
