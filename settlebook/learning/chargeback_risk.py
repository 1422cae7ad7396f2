"""Estimate the probability that a payment results in a chargeback.

A logistic regression on payment features gives a base risk. Its odds are then scaled by the merchant's
ratio of observed to expected chargebacks, shrunk toward 1 for merchants with little history.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.functions.dates import HOUR_SECONDS, time_bucket
from settlebook.functions.metadata import with_metadata_fields
from settlebook.models.marts import is_chargeback
from settlebook.operators.frames import create_literal_df
from settlebook.scratch import materialize

# All features have low cardinality, so payments are aggregated into weighted examples before fitting.
FEATURE_COLUMNS = (
    "payment_method",
    "channel",
    "time_of_day",
    "is_anonymous",
    "mcc_code",
    "size",
)

# Prior strength: the number of expected chargebacks at which a merchant's own history gets 50% weight.
MERCHANT_PRIOR = 3.0

# Total L2 penalty. It is divided by the payment count, so its effect shrinks as the dataset grows.
_REGULARIZATION = 4.0


@dataclass(frozen=True)
class ChargebackRiskModel:
    """Chargeback classifier. If training saw only one class, `regression` is None and the base rate is used."""

    base_rate: float
    regression: PipelineModel | None
    merchant_factors: DataFrame

    @classmethod
    def fit(cls, payments: DataFrame) -> "ChargebackRiskModel":
        """Fit the model on payments that include their merchant's `mcc_code`."""
        labelled = _with_features(payments).withColumn(
            "label", is_chargeback().cast("double")
        )
        counts = materialize(
            labelled.groupBy("merchant_id", *FEATURE_COLUMNS, "label").agg(
                F.count("*").alias("payments")
            )
        )
        total, chargebacks = counts.agg(
            F.sum("payments"), F.sum(F.col("label") * F.col("payments"))
        ).first()
        if not chargebacks or chargebacks == total:
            empty_factors = create_literal_df(
                payments.sparkSession, [], "merchant_id string, factor double"
            )
            return cls(1.0 if chargebacks else 0.0, None, empty_factors)

        stages = [
            FeatureHasher(
                inputCols=list(FEATURE_COLUMNS),
                outputCol="features",
                numFeatures=1 << 12,
            ),
            LogisticRegression(
                weightCol="payments",
                regParam=_REGULARIZATION / total,
                standardization=False,
                tol=1e-3,
            ),
        ]
        examples = counts.groupBy(*FEATURE_COLUMNS, "label").agg(
            F.sum("payments").alias("payments")
        )
        regression = Pipeline(stages=stages).fit(examples)
        observed = F.sum(F.col("label") * F.col("payments"))
        expected = F.sum(_base_risk() * F.col("payments"))
        factor = (observed + MERCHANT_PRIOR) / (expected + MERCHANT_PRIOR)
        factors = (
            regression.transform(counts)
            .groupBy("merchant_id")
            .agg(factor.alias("factor"))
        )
        return cls(chargebacks / total, regression, factors)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add `risk`. Payment status and update time are never used as features."""
        if self.regression is None:
            return payments.withColumn("risk", F.lit(self.base_rate))
        scored = self.regression.transform(_with_features(payments)).withColumn(
            "base_risk", _base_risk()
        )
        scaled = F.col("base_risk") * F.coalesce("factor", F.lit(1.0))
        risk = scaled / (scaled + 1 - F.col("base_risk"))
        return scored.join(self.merchant_factors, "merchant_id", "left").select(
            *payments.columns, risk.alias("risk")
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory at `path`."""
        spark = self.merchant_factors.sparkSession
        self.merchant_factors.write.parquet(f"{path}/merchant_factors")
        if self.regression is not None:
            self.regression.save(f"{path}/regression")
        summary = [[self.base_rate, self.regression is not None]]
        create_literal_df(
            spark, summary, "base_rate double, has_regression boolean"
        ).write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChargebackRiskModel":
        base_rate, has_regression = spark.read.parquet(f"{path}/summary").first()
        regression = (
            PipelineModel.load(f"{path}/regression") if has_regression else None
        )
        return cls(
            base_rate, regression, spark.read.parquet(f"{path}/merchant_factors")
        )


def _with_features(payments: DataFrame) -> DataFrame:
    # Log amount rounded to the nearest 0.5 and shifted so that a typical ticket is near zero.
    amount_bucket = (
        F.round(F.log1p(F.abs(F.col("amount_cents").cast("double"))) * 2) / 2 - 9
    )
    return with_metadata_fields(payments, "channel").withColumns(
        {
            "time_of_day": F.pmod(
                time_bucket(F.col("created_at"), 3 * HOUR_SECONDS), F.lit(8)
            ).cast("string"),
            "is_anonymous": F.col("customer_id").isNull(),
            "size": F.greatest(F.lit(-4.0), F.least(amount_bucket, F.lit(5.0))),
        }
    )


def _base_risk() -> Column:
    return vector_to_array("probability")[1]
