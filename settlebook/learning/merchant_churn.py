"""Predict churn for active merchants.

The model trains on every historical daily snapshot whose outcome is already known. It uses a
merchant's sales rate and days since the last sale to predict inactivity over the following weeks.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlebook.scratch import materialize

HORIZON_DAYS = 45

# The sales rate uses the full history with exponential decay: a sale this many days older has 1/e the weight.
_SALES_RATE_WINDOW_DAYS = 60


def predict_churn(
    payments: DataFrame, as_of: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """For merchants active in the last `horizon_days`, predict the risk of no sales in the next `horizon_days`.

    `churned` is the outcome observed in payments after `as_of`; those payments do not affect `churn_risk`.
    """
    features = _build_features(horizon_days)
    snapshot_date = F.col("as_of")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    snapshots = materialize(_build_snapshots(payments, as_of, horizon_days))
    current = assembler.transform(
        snapshots.filter(snapshot_date == as_of).withColumns(features)
    )
    # Use every merchant and date without sampling. Identical examples are aggregated into one weighted row.
    examples = (
        snapshots.filter(snapshot_date <= as_of - timedelta(days=horizon_days))
        .groupBy("days_idle", "pace", "churned")
        .count()
    )
    training = assembler.transform(materialize(examples).withColumns(features))
    training = training.withColumn("label", F.col("churned").cast("double"))

    class_counts = dict(training.groupBy("churned").sum("count").collect())
    total = sum(class_counts.values())
    churned = class_counts.get(True, 0)
    if 0 < churned < total:
        model = LogisticRegression(
            weightCol="count", regParam=horizon_days / total, tol=1e-5
        ).fit(training)
        scored = model.transform(current).withColumn(
            "churn_risk", vector_to_array("probability")[1]
        )
    else:
        scored = current.withColumn("churn_risk", F.lit((churned + 1) / (total + 2)))
    return scored.select("merchant_id", "days_idle", "churned", "churn_risk")


def _build_snapshots(
    payments: DataFrame, end_date: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and a churn label for each active merchant and date up to `end_date`."""
    day = F.col("transaction_date")
    daily_counts = payments.groupBy("merchant_id", day).agg(
        F.count("*").alias("payments")
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy(day)
    # Clamp the exponent so that extremely old dates do not underflow a double.
    weight = F.exp(
        F.greatest(
            F.datediff(day, F.lit(end_date)) / _SALES_RATE_WINDOW_DAYS, F.lit(-600.0)
        )
    )
    decayed_count = (
        F.sum(F.when(day <= end_date, F.col("payments") * weight)).over(merchant_window)
        / weight
    )
    effective_days = _SALES_RATE_WINDOW_DAYS * (
        1
        - F.exp(
            -(F.datediff(day, F.min(day).over(merchant_window)) + 1)
            / _SALES_RATE_WINDOW_DAYS
        )
    )
    # Sales per day, bucketed in 5% steps. The added days stop a single first sale from inflating the rate.
    sales_rate = F.exp(
        F.round(
            F.log(F.when(day <= end_date, decayed_count / (effective_days + 15))) * 20
        )
        / 20
    )
    sales = daily_counts.select(
        "merchant_id",
        day,
        sales_rate.alias("pace"),
        F.lead(day).over(merchant_window).alias("next_sale"),
    )

    valid_until = F.least(
        F.date_sub("next_sale", 1), F.date_add(day, horizon_days - 1), F.lit(end_date)
    )
    snapshots = sales.filter(day <= end_date).withColumn(
        "as_of", F.explode(F.sequence(day, valid_until))
    )
    churned = F.coalesce(F.datediff("next_sale", "as_of") > horizon_days, F.lit(True))
    return snapshots.select(
        "merchant_id",
        "as_of",
        "pace",
        F.datediff("as_of", day).alias("days_idle"),
        churned.alias("churned"),
    )


def _build_features(horizon_days: int) -> dict[str, Column]:
    days_idle = F.col("days_idle")
    sales_rate = F.col("pace")
    missed_sales = sales_rate * days_idle
    return {
        "log_idle": F.log1p(days_idle),
        "log_pace": F.log(sales_rate),
        "sales_missed": F.least(missed_sales, F.lit(10.0)),
        "log_sales_missed": F.log1p(missed_sales),
        "chance_of_lull": F.exp(-sales_rate * horizon_days),
    }
