"""Point-in-time history of merchant names and merchant category codes (MCCs)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import sum_money
from settlebook.metrics.definitions import aggregate_exprs
from settlebook.operators.groups import WindowGroups, as_of_join, apply_per_group
from settlebook.operators.latest import latest_per_key
from settlebook.scratch import materialize


def build_merchant_states(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each merchant's state as of every upsert or delete timestamp.

    The initial registry row has a null `changed_at`, which sorts first. Changes with the same
    timestamp are deduplicated to the last one in the log. Deleted merchants have a null name and MCC.
    """
    is_present = ~F.col("deleted")
    change_states = latest_per_key(changes, ["id", "changed_at"], ["change_id"]).select(
        "id",
        "changed_at",
        is_present.alias("present"),
        F.when(is_present, F.col("trade_name")).alias("trade_name"),
        F.when(is_present, F.col("mcc_code")).alias("mcc_code"),
    )
    initial_states = registry.select(
        "id", F.lit(True).alias("present"), "trade_name", "mcc_code"
    )
    return change_states.unionByName(
        initial_states, allowMissingColumns=True
    ).withColumnRenamed("id", "merchant_id")


def build_merchant_versions(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per contiguous period of unchanged merchant name and MCC.

    `valid_from` is inclusive and null for the initial registry state. `valid_to` is exclusive and
    null for the current version. Replayed changes and no-op updates do not create a new version.
    """
    state = F.struct("present", "trade_name", "mcc_code")
    changed_at = F.col("changed_at")

    def build_versions(df: DataFrame, groups: WindowGroups) -> DataFrame:
        with_previous = groups.running(df, [changed_at], previous={"before": state})
        transitions = with_previous.filter(~state.eqNullSafe(F.col("before"))).drop(
            "before"
        )
        versioned = groups.running(
            transitions, [changed_at], sums={"version_no": F.col("present").cast("int")}
        )
        with_valid_to = groups.running(
            versioned, [changed_at.desc()], previous={"valid_to": changed_at}
        )
        return with_valid_to.filter("present").select(
            "merchant_id",
            F.col("version_no").cast("int").alias("version_no"),
            "trade_name",
            "mcc_code",
            changed_at.alias("valid_from"),
            "valid_to",
        )

    changed_ids = changes.select(F.col("id").alias("merchant_id"))
    return apply_per_group(
        build_merchant_states(registry, changes),
        ["merchant_id"],
        build_versions,
        sized_by=changed_ids,
    )


def compute_revenue_by_mcc_at_sale(
    payments: DataFrame, registry: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate payment counts and net revenue by the merchant's MCC at the time of sale and its current MCC."""
    states = build_merchant_states(registry, changes).select(
        "merchant_id", "changed_at", "mcc_code"
    )

    # All sales before the first recorded change use the registry's MCCs. Setting their timestamp to
    # null pre-aggregates them into a single row per merchant before the as-of join.
    first_changed_at = changes.agg(F.min("changed_at")).scalar()
    created_at = F.col("created_at")
    sold_at = F.when(created_at >= first_changed_at, created_at)
    sales = payments.withColumn("sold_at", sold_at).groupBy("merchant_id", "sold_at")
    sales = materialize(
        sales.agg(*aggregate_exprs(["total_transactions", "net_revenue"]))
    )

    sales_by_mcc = (
        as_of_join(sales, states, ["merchant_id"], "sold_at", "changed_at")
        .groupBy("merchant_id", F.col("mcc_code").alias("mcc_at_sale"))
        .agg(
            F.sum("total_transactions").alias("transactions"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )
    latest_states = latest_per_key(states, ["merchant_id"], ["changed_at"])
    return (
        sales_by_mcc.join(
            latest_states.select("merchant_id", F.col("mcc_code").alias("mcc_now")),
            "merchant_id",
            "left",
        )
        .groupBy("mcc_at_sale", "mcc_now")
        .agg(
            F.sum("transactions").alias("transactions"),
            sum_money("net_revenue").alias("net_revenue"),
        )
    )
