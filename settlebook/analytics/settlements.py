"""Settlement analytics: history, reconciliation, fees, aging, lag and correction chains."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlebook.functions.dates import month_of
from settlebook.functions.money import (
    cents_to_brl,
    sum_money,
    coalesce_zero,
    prorate_cents,
)
from settlebook.models.settled import (
    BATCH_ORDER,
    distinct_ids,
    latest_batches,
    explode_transaction_ids,
    join_batch_payments,
    batch_transaction_pairs,
    with_settlement_delay,
)
from settlebook.operators.components import connected_components, build_star_edges
from settlebook.operators.groups import WindowGroups, apply_per_group
from settlebook.schemas import MONEY_TOTAL

# Inclusive upper bound, in days, of each aging bucket except the final open-ended one.
AGING_BUCKET_UPPER_BOUNDS = (10, 30, 60)


def join_payments_to_batches(
    payments: DataFrame, settlements: DataFrame, payment_columns: Sequence[str]
) -> DataFrame:
    """Match payments to their batches, like a full outer join on `transaction_id`.

    Each row has the batch columns, the `payment_columns` if the id matches a payment, the
    number of `batches` listing the id and this batch's `recency` rank (1 is the latest). A
    payment that is in no batch gets one row with null batch columns.

    The inputs are unioned and grouped rather than joined, so that a skewed id listed in many
    batches is sliced like any other large group.
    """
    payment_struct = F.struct(*payment_columns).alias("payment")
    unioned = batch_transaction_pairs(settlements).unionByName(
        payments.select("transaction_id", payment_struct), allowMissingColumns=True
    )
    is_batch_row = F.col("settlement_id").isNotNull()

    def rank_and_enrich_batches(
        df: DataFrame, transaction_groups: WindowGroups
    ) -> DataFrame:
        latest_first = [F.desc_nulls_last(column) for column in BATCH_ORDER]
        ranked = transaction_groups.running(
            df, latest_first, sums={"recency": F.when(is_batch_row, 1)}
        )
        with_totals = transaction_groups.totals(
            ranked, batches=F.count("settlement_id"), found=F.max("payment")
        )
        return (
            with_totals.filter(is_batch_row | (F.col("batches") == 0))
            .select("*", "found.*")
            .drop("payment", "found")
        )

    return apply_per_group(
        unioned,
        ["transaction_id"],
        rank_and_enrich_batches,
        sized_by=explode_transaction_ids(settlements),
    )


def build_settlement_history(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return all batches for each payment, ranked latest first. Unsettled payments are included."""
    return (
        join_payments_to_batches(payments, settlements, ["merchant_id"])
        .filter(F.col("merchant_id").isNotNull())
        .select(
            "transaction_id",
            "settlement_id",
            "merchant_id",
            "settlement_date",
            cents_to_brl(F.col("fee_amount_cents")).alias("fee_amount"),
            F.col("recency").cast("int").alias("recency"),
            "batches",
        )
    )


def reconcile_batches(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Reconcile each batch's net amount plus fee against its payments.

    The `verdict` is "empty" if the batch lists no ids, "unmatched" if any id has no matching
    payment, "mismatch" if the amounts differ, and "ok" otherwise.
    """
    batch_payments = join_batch_payments(
        payments.select("transaction_id", "amount_cents"), settlements
    )
    payment_totals = batch_payments.groupBy("settlement_id").agg(
        F.count("*").alias("listed"),
        F.count("amount_cents").alias("matched"),
        F.sum(cents_to_brl(F.col("amount_cents"))).alias("payment_amount"),
    )
    batch_amount = cents_to_brl(F.col("net_amount_cents")) + cents_to_brl(
        F.col("fee_amount_cents")
    )
    batches = settlements.select(
        "settlement_id",
        "settlement_date",
        coalesce_zero(batch_amount).alias("batch_amount"),
    )
    verdict = (
        F.when(F.col("listed") == 0, "empty")
        .when(F.col("matched") < F.col("listed"), "unmatched")
        .when(F.col("difference") != 0, "mismatch")
        .otherwise("ok")
    )
    return (
        batches.dropDuplicates(["settlement_id"])
        .join(payment_totals, "settlement_id", "left")
        .select(
            "settlement_id",
            "settlement_date",
            F.coalesce("listed", F.lit(0)).alias("listed"),
            F.coalesce("matched", F.lit(0)).alias("matched"),
            coalesce_zero(F.col("payment_amount")).alias("payment_amount"),
            "batch_amount",
        )
        .withColumn(
            "difference",
            (F.col("batch_amount") - F.col("payment_amount")).cast(MONEY_TOTAL),
        )
        .withColumn("verdict", verdict)
    )


def compute_fee_overcount(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Compute how much reported fee income exceeds the fees actually charged, per settlement month.

    `batch_fees` counts every batch once. `current_fees` counts only batches that are the latest
    for at least one payment. `reported_fees` counts each such batch once per payment, as the
    report does.
    """
    latest_per_payment = latest_batches(settlements).join(
        payments, "transaction_id", "left_semi"
    )
    reported_fees = latest_per_payment.groupBy("settlement_id").agg(
        F.sum("fee_amount").alias("reported")
    )
    return (
        settlements.select(
            "settlement_id",
            "settlement_date",
            cents_to_brl(F.col("fee_amount_cents")).alias("fee"),
        )
        .dropDuplicates(["settlement_id"])
        .join(reported_fees, "settlement_id", "left")
        .groupBy(month_of("settlement_date").alias("month"))
        .agg(
            F.count("*").alias("batches"),
            sum_money("fee").alias("batch_fees"),
            coalesce_zero(
                F.sum(F.when(F.col("reported").isNotNull(), F.col("fee")))
            ).alias("current_fees"),
            coalesce_zero(F.sum("reported")).alias("reported_fees"),
        )
        .withColumn(
            "overcount",
            (F.col("reported_fees") - F.col("current_fees")).cast(MONEY_TOTAL),
        )
    )


def allocate_fees(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Allocate each batch's fee across its payments in proportion to their absolute amounts.

    Uses the largest remainder method so that shares sum exactly to the fee: shares are rounded
    down, and leftover cents go to the largest remainders, with ties broken by smallest id. If
    all payments in a batch are zero, the fee is split equally.
    """
    batch_payments = (
        join_payments_to_batches(payments, settlements, ["merchant_id", "amount_cents"])
        .filter(F.col("settlement_id").isNotNull() & F.col("amount_cents").isNotNull())
        .select(
            "settlement_id",
            "transaction_id",
            "merchant_id",
            "fee_amount_cents",
            "amount_cents",
            (F.col("recency") == 1).alias("is_latest"),
        )
    )

    def allocate_batch_fee(df: DataFrame, batch_groups: WindowGroups) -> DataFrame:
        abs_amount = F.abs(F.col("amount_cents").cast("decimal(19,0)"))
        fee = F.col("fee_amount_cents")
        with_totals = batch_groups.totals(
            df, total_size=F.sum(abs_amount), members=F.count("*")
        )
        all_zero = F.col("total_size") == 0
        weight = F.when(all_zero, 1).otherwise(abs_amount)
        total_weight = F.when(all_zero, F.col("members")).otherwise(F.col("total_size"))

        base_cents, remainder = prorate_cents(fee, weight, total_weight)
        prorated = with_totals.withColumns(
            {"cents": base_cents, "remainder": remainder}
        )
        ranked = batch_groups.running(
            prorated, [F.desc("remainder"), "transaction_id"], sums={"place": F.lit(1)}
        )
        shares = batch_groups.totals(
            ranked, handed_out=F.sum(F.col("cents").cast("decimal(19,0)"))
        )
        extra_cent = (F.col("place") <= fee - F.col("handed_out")).cast("long")
        fee_share = cents_to_brl(F.col("cents") + extra_cent).alias("fee_share")
        return shares.select(
            "settlement_id", "transaction_id", "merchant_id", fee_share, "is_latest"
        )

    exploded_ids = settlements.select("settlement_id", F.explode("transaction_ids"))
    return apply_per_group(
        batch_payments, ["settlement_id"], allocate_batch_fee, sized_by=exploded_ids
    )


def aggregate_fees_by_merchant(fee_shares: DataFrame) -> DataFrame:
    """Sum the shares from `allocate_fees` to get the fees each merchant actually paid.

    `current_fees` sums the shares from each payment's latest batch, and `superseded_fees` sums
    those from batches replaced by a correction.
    """
    is_latest = F.col("is_latest")
    fee_share = F.col("fee_share")
    return fee_shares.groupBy("merchant_id").agg(
        F.count_if(is_latest).alias("settled_payments"),
        sum_money(F.when(is_latest, fee_share)).alias("current_fees"),
        coalesce_zero(F.sum(F.when(~is_latest, fee_share))).alias("superseded_fees"),
    )


def compute_unsettled_aging(payments_with_batches: DataFrame, as_of: date) -> DataFrame:
    """Aggregate outstanding captured sales by merchant, stage ("unsettled" or "unpaid") and aging bucket."""
    age_days = F.datediff(F.lit(as_of), "transaction_date")
    lower_bounds = (0, *(upper + 1 for upper in AGING_BUCKET_UPPER_BOUNDS))
    bucket_labels = [
        F.when(age_days <= upper, f"{lower}-{upper}")
        for lower, upper in zip(lower_bounds, AGING_BUCKET_UPPER_BOUNDS)
    ]
    age_band = F.coalesce(*bucket_labels, F.lit(f"{lower_bounds[-1]}+"))
    stage = F.when(F.col("settlement_id").isNull(), "unsettled").otherwise("unpaid")
    return (
        payments_with_batches.filter(
            (F.col("status") == "captured") & F.col("paid_at").isNull()
        )
        .groupBy("merchant_id", stage.alias("stage"), age_band.alias("age_band"))
        .agg(
            F.count("*").alias("transactions"),
            sum_money("amount_brl").alias("amount"),
            F.min("transaction_date").alias("oldest_date"),
        )
    )


def compute_settlement_lag(
    payments: DataFrame, settlements: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute exact percentiles of days from sale to first settlement, per month and payment method.

    Percentiles are derived from a histogram of whole days to avoid sorting each group's payments.
    """
    group_keys = ["month", "payment_method"]
    delay_days = F.col("delay_days")
    histogram = (
        with_settlement_delay(payments, settlements)
        .groupBy(
            month_of("transaction_date").alias("month"), "payment_method", delay_days
        )
        .agg(F.count("*").alias("payments"))
    )
    settled_count = F.sum(F.when(delay_days.isNotNull(), F.col("payments")))
    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "so_far": settled_count.over(group_window.orderBy(delay_days)),
            "total": settled_count.over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("total") * percent, delay_days)
        )

    return cumulative.groupBy(*group_keys).agg(
        F.sum("payments").alias("transactions"),
        F.coalesce(settled_count, F.lit(0)).alias("settled"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max(delay_days).alias("max_days"),
        F.sum(F.when(delay_days > lookback_days, F.col("payments")).otherwise(0)).alias(
            "beyond_lookback"
        ),
    )


def find_settlement_families(settlements: DataFrame) -> DataFrame:
    """Group batches into families: connected components linked by shared transactions.

    A family must be reconciled as a unit. `family_id` is its smallest batch id, and `latest_id`
    is the id of its latest batch. A batch with no shared transactions forms its own family.
    """
    edges = build_star_edges(
        batch_transaction_pairs(settlements), "settlement_id", "transaction_id"
    )
    components = connected_components(edges, "settlement_id")
    # Count each shared transaction only once, in the batch with the smallest id that lists it.
    duplicate_counts = edges.groupBy(F.col("b").alias("settlement_id")).agg(
        F.sum("links").alias("repeats")
    )
    batches = (
        settlements.select(*BATCH_ORDER, F.size(distinct_ids()).alias("listed"))
        .dropDuplicates(["settlement_id"])
        .join(components, "settlement_id", "left")
        .join(duplicate_counts, "settlement_id", "left")
        .select(
            *BATCH_ORDER,
            F.coalesce("component", "settlement_id").alias("component"),
            (F.col("listed") - F.coalesce("repeats", F.lit(0))).alias(
                "own_transactions"
            ),
        )
    )

    def add_family_aggregates(df: DataFrame, family_groups: WindowGroups) -> DataFrame:
        return family_groups.totals(
            df,
            family_id=F.min("settlement_id"),
            family_batches=F.count("*"),
            family_transactions=F.sum("own_transactions"),
            latest=F.max(F.struct(*BATCH_ORDER)),
        )

    return apply_per_group(
        batches, ["component"], add_family_aggregates, sized_by=components
    ).select(
        "settlement_id",
        "family_id",
        "family_batches",
        "family_transactions",
        F.col("latest.settlement_id").alias("latest_id"),
    )
