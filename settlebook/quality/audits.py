"""Audits that explain discrepancies between tables or layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.dates import month_of
from settlebook.functions.money import sum_money
from settlebook.models.settled import (
    is_reportable,
    latest_versions,
    batch_transaction_pairs,
    filter_reportable,
)
from settlebook.models.staging import with_amount_and_day
from settlebook.schemas import TEST_STATUS
from settlebook.sources.extracts import Extract


def find_orphan_references(extract: Extract) -> DataFrame:
    """Return orphaned foreign keys, each with its number of distinct `referrers`.

    `problem` is "unknown_merchant" for transactions whose merchant is not in the merchants table.
    For a transaction ID in a settlement batch, it is "unknown_transaction" if no matching row
    exists, and "unreportable_transaction" if no matching row has a reportable status.
    """
    merchant_ids_df = extract.merchants.select(F.col("id").alias("merchant_id"))
    orphan_merchants_df = (
        extract.transactions.join(merchant_ids_df, "merchant_id", "left_anti")
        # Rebalance before aggregating to avoid skew from a high-volume unknown merchant.
        .select("merchant_id", "transaction_id")
        .hint("rebalance")
        .groupBy(
            F.lit("unknown_merchant").alias("problem"),
            F.col("merchant_id").alias("orphan_id"),
        )
        .agg(F.count_distinct("transaction_id").alias("referrers"))
    )

    references_df = (
        batch_transaction_pairs(extract.settlements)
        .groupBy("transaction_id")
        .agg(F.count("*").alias("referrers"))
    )
    known_ids_df = extract.transactions.groupBy("transaction_id").agg(
        F.bool_or(is_reportable(F.col("status"))).alias("paid")
    )
    problem = F.when(F.col("paid").isNull(), "unknown_transaction").when(
        ~F.col("paid"), "unreportable_transaction"
    )
    orphan_transactions_df = (
        references_df.join(known_ids_df, "transaction_id", "left")
        .select(
            problem.alias("problem"),
            F.col("transaction_id").alias("orphan_id"),
            "referrers",
        )
        .filter(F.col("problem").isNotNull())
    )
    return orphan_merchants_df.unionByName(orphan_transactions_df)


def reconcile_layers(raw_transactions_df: DataFrame) -> DataFrame:
    """Reconcile raw row counts and amounts to the report by `month` and disposition (`fate`).

    The dispositions are "test", "not_reportable", "superseded" (by a later version), "copy" (a
    duplicate of the reported row) and "reported". Every reportable row is first counted as
    superseded, then offsetting entries reclassify the rows of each transaction's latest version.
    This avoids shuffling all rows for an ID to a single partition.
    """
    status, copies = F.col("status"), F.col("copies")

    def make_entry(disposition: Column | str, row_delta: Column) -> Column:
        return F.struct(
            F.lit(disposition).alias("fate"), row_delta.cast("long").alias("rows")
        )

    def explode_entries(df: DataFrame, *entries: Column) -> DataFrame:
        month = month_of("transaction_date").alias("month")
        return with_amount_and_day(df).select(
            month, "amount_brl", F.inline(F.array(*entries))
        )

    initial_disposition = F.when(status == TEST_STATUS, "test").when(
        is_reportable(status), "superseded"
    )
    initial_df = explode_entries(
        raw_transactions_df,
        make_entry(initial_disposition.otherwise("not_reportable"), F.lit(1)),
    )

    versions = filter_reportable(raw_transactions_df).groupBy(
        "transaction_id", "updated_at", "created_at", "amount_cents"
    )
    latest_df = latest_versions(versions.agg(F.count("*").alias("copies")))
    adjustments_df = explode_entries(
        latest_df,
        make_entry("superseded", -copies),
        make_entry("reported", F.lit(1)),
        make_entry("copy", copies - 1),
    )

    amount = F.col("amount_brl") * F.col("rows").cast("decimal(15,0)")
    return (
        initial_df.unionByName(adjustments_df)
        .groupBy("month", "fate")
        .agg(F.sum("rows").alias("row_count"), sum_money(amount).alias("amount"))
        .filter(F.col("row_count") > 0)
    )
