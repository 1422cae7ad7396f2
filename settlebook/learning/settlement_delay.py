"""Predict the number of days a payment takes to settle.

Delays depend on the payment method and, for some methods, on each merchant's terms. The
prediction is the median historical delay, which minimises absolute error, at the finest granularity
with enough history.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.operators.frames import prepare_skew_join_lookup
from settlebook.scratch import materialize

# The merchant-level median is always used once it has at least this many observations.
MIN_MERCHANT_DELAYS = 5

# If the interquartile range of a method's delays exceeds this, terms vary by merchant, and even
# a single merchant-level observation is a better predictor than the method's median.
MAX_UNIFORM_SPREAD_DAYS = 2


@dataclass(frozen=True)
class SettlementDelayModel:
    """Median delays in days: overall, per payment method, and per merchant and method."""

    overall_days: float
    by_method: DataFrame
    by_merchant: DataFrame

    @classmethod
    def fit(cls, payments: DataFrame) -> "SettlementDelayModel":
        """Fit the model on payments with a non-null `delay_days`."""
        grouped = payments.filter(F.col("delay_days").isNotNull()).groupBy(
            "merchant_id", "payment_method", "delay_days"
        )
        histogram = materialize(grouped.agg(F.count("*").alias("payments")))
        by_method = histogram.groupBy("payment_method").agg(
            _delay_quantile(0.5).alias("method_days"),
            (_delay_quantile(0.75) - _delay_quantile(0.25)).alias("spread_days"),
        )
        by_merchant = histogram.groupBy("merchant_id", "payment_method").agg(
            _delay_quantile(0.5).alias("merchant_days"),
            F.sum("payments").alias("merchant_delays"),
        )
        return cls(
            histogram.agg(_delay_quantile(0.5)).first()[0] or 0.0,
            by_method,
            by_merchant,
        )

    def predict(self, payments: DataFrame) -> DataFrame:
        """Add `predicted_days`, falling back to coarser medians for unseen merchants and methods."""
        terms_differ = F.col("spread_days") > MAX_UNIFORM_SPREAD_DAYS
        use_merchant_median = terms_differ | (
            F.col("merchant_delays") >= MIN_MERCHANT_DELAYS
        )
        days = F.coalesce(
            F.when(use_merchant_median, F.col("merchant_days")),
            "method_days",
            F.lit(self.overall_days),
        )
        return (
            payments.join(
                prepare_skew_join_lookup(self.by_merchant),
                ["merchant_id", "payment_method"],
                "left",
            )
            .join(prepare_skew_join_lookup(self.by_method), "payment_method", "left")
            .select(*payments.columns, days.alias("predicted_days"))
        )


def _delay_quantile(quantile: float) -> Column:
    return F.percentile("delay_days", F.lit(quantile), F.col("payments"))
