"""Approximate analytics using bounded-size sketches and samples, for when exact results are too expensive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.functions.dates import month_of
from settlebook.functions.money import cents_to_brl
from settlebook.operators.frames import union_all
from settlebook.operators.latest import top_per_group
from settlebook.scratch import materialize

# 2^14 HyperLogLog registers: a standard error below 1%, in at most 16 KB.
CUSTOMER_SKETCH_BITS = 14

# A KLL sketch of this size has a rank error below 0.07% at 99% confidence.
QUANTILE_SKETCH_SIZE = 4096

# Number of intermediate tasks that merge the per-partition sketches before the final merge.
_SKETCH_MERGE_TASKS = 64


def build_customer_sketches(payments: DataFrame) -> DataFrame:
    """Count payments and build an HLL sketch of customer ids per merchant and month, excluding null customers."""
    return (
        payments.filter(F.col("customer_id").isNotNull())
        .groupBy("merchant_id", month_of("transaction_date").alias("month"))
        .agg(
            F.count("*").alias("transactions"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), CUSTOMER_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per `scope` using only the output of `build_customer_sketches`.

    The scopes are "merchant_month", "merchant", "month" and "all". Rollups merge sketches instead
    of summing estimates, so a customer seen across several months or merchants is counted once.
    """

    def merge_sketches(df: DataFrame, *keys: str) -> DataFrame:
        merged = df.groupBy(*keys).agg(
            F.sum("transactions").alias("transactions"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        return merged.filter(F.col("transactions").isNotNull())

    monthly_sketches = merge_sketches(sketches, "month")
    sketches_by_scope = {
        "merchant_month": sketches,
        "merchant": merge_sketches(sketches, "merchant_id"),
        "month": monthly_sketches,
        "all": merge_sketches(monthly_sketches),
    }
    all_scopes = union_all(
        (
            df.withColumn("scope", F.lit(scope))
            for scope, df in sketches_by_scope.items()
        ),
        pad=True,
    )
    customer_count = F.hll_sketch_estimate("sketch").alias("customers")
    return all_scopes.select(
        "scope", "merchant_id", "month", "transactions", customer_count
    )


def estimate_amount_quantiles(
    report: DataFrame, by: Sequence[str], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the exact count, min and max of the amounts per group, plus approximate quantiles.

    The KLL sketch stores integer cents, so every quantile is an amount present in the data.
    """
    cents = (F.col("amount_brl") * 100).cast("long")
    group_stats = report.groupBy(*by).agg(
        F.count("*").alias("transactions"),
        F.min(cents).alias("least"),
        F.max(cents).alias("most"),
        F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    return group_stats.select(
        *by,
        "transactions",
        cents_to_brl(F.col("least")).alias("min_amount"),
        cents_to_brl(F.col("most")).alias("max_amount"),
        *[
            cents_to_brl(
                F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
            ).alias(f"p{percentile}")
            for percentile in percentiles
        ],
    )


def find_heavy_hitters(
    df: DataFrame, entity_columns: Mapping[str, str], min_share: float = 0.002
) -> DataFrame:
    """Find the ids that account for at least `min_share` of the rows, for each entity and its id column.

    There are no false negatives, no id below half the threshold is returned, and the count error is
    under a quarter of the threshold. Memory usage depends only on `min_share`, not on id cardinality.
    """
    # The frequent-items sketch's error is at most 3.5 / max_items_tracked of the row count.
    max_items_tracked = F.lit(int(16 / min_share))
    ids = df.select(
        *[F.col(column).alias(entity) for entity, column in entity_columns.items()]
    )
    unpivoted = ids.unpivot([], None, "entity", "id").filter(F.col("id").isNotNull())
    salted = unpivoted.withColumn("task", F.spark_partition_id() % _SKETCH_MERGE_TASKS)
    partial_sketches = salted.groupBy("entity", "task").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("id"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    merged_sketches = partial_sketches.groupBy("entity").agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_share))
    )
    return (
        merged_sketches.select("entity", F.inline(top_items), "total_rows")
        .filter(F.col("count") >= F.col("total_rows") * min_share * 0.75)
        .select(
            "entity",
            F.col("item").alias("entity_id"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def draw_audit_sample(
    payments: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to `sample_size` payments per month and status.

    Each row has a sampling weight for estimating totals. Payments are ranked by a seeded hash of
    their id, so the sample is deterministic for the same data and seed.
    """
    stratum_keys = ["month", "status"]
    with_month = payments.withColumn("month", month_of("transaction_date"))
    population = materialize(
        with_month.select(*stratum_keys, "transaction_id", "amount_brl")
    )
    hash_order = [F.xxhash64(F.lit(seed), "transaction_id"), "transaction_id"]
    sample = top_per_group(population, stratum_keys, hash_order, sample_size, "draw_no")
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return sample.join(stratum_sizes, stratum_keys).select(
        *stratum_keys,
        "draw_no",
        "transaction_id",
        "amount_brl",
        "stratum_size",
        weight.alias("weight"),
    )
