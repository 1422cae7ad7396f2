"""Segment merchants by behaviour using k-means clustering."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.metrics.definitions import metric_expr
from settlebook.scratch import materialize


def build_merchant_profiles(payments: DataFrame) -> DataFrame:
    """Compute transaction count, average ticket and payment mix features for each merchant."""
    count = F.count("*")
    return payments.groupBy("merchant_id").agg(
        F.log(count).alias("log_transactions"),
        F.log1p(F.avg(F.abs(F.col("amount_cents").cast("double")))).alias("log_ticket"),
        (F.count_if(F.col("payment_method") == "pix") / count).alias("pix_share"),
        (F.count_if(F.col("status") == "refunded") / count).alias("refund_rate"),
        metric_expr("chargeback_rate").alias("chargeback_rate"),
    )


def segment_merchants(
    payments: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return merchant profiles with a zero-based `segment`. All five features are standardized for equal weight."""
    profiles = materialize(build_merchant_profiles(payments))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=profiles.columns[1:], outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct profiles than segments.
        KMeans(
            k=num_segments,
            seed=seed,
            predictionCol="segment",
            solver="row",
            maxIter=50,
            tol=0.01,
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(profiles)
        .transform(profiles)
        .select(*profiles.columns, "segment")
    )
