"""Join payments to their settlement batches.

A *payment* is a transaction with a reportable status: captured, refunded or chargeback.
A *batch* settles many transactions at once, and a corrected transaction appears again in a later
batch. The ID arrays are exploded for an equi-join, because joining on array membership would
compare every transaction with every batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import cents_to_brl
from settlebook.models.staging import STAGED_COLUMNS, with_amount_and_day
from settlebook.operators.groups import join_skewed
from settlebook.operators.latest import latest_per_key
from settlebook.operators.membership import bloom_semi_join, split_by_duplicate_keys
from settlebook.schemas import REPORTABLE_STATUSES

BATCH_COLUMNS = (
    "settlement_id",
    "net_amount",
    "fee_amount",
    "settlement_date",
    "paid_at",
)

# Batches are ordered by date, with ties broken lexicographically by ID: stl_9 is later than stl_10.
BATCH_ORDER = ("settlement_date", "settlement_id")


def is_reportable(status: Column) -> Column:
    """Check whether a status represents a transfer of funds."""
    return status.isin(*REPORTABLE_STATUSES)


def filter_reportable(transactions_df: DataFrame) -> DataFrame:
    """Filter to transactions that are captured, refunded or charged back."""
    return transactions_df.filter(is_reportable(F.col("status")))


def latest_versions(transactions_df: DataFrame, in_place: bool = False) -> DataFrame:
    """Deduplicate by transaction ID, keeping the row with the latest `updated_at`.

    With `in_place`, duplicate IDs are detected eagerly, and rows with unique IDs skip the sort and shuffle.
    This scans the input three times, and is worthwhile for wide rows when no later step partitions by ID.
    """
    if in_place:
        unique_df, duplicates_df = split_by_duplicate_keys(
            transactions_df, "transaction_id"
        )
        return unique_df.unionByName(latest_versions(duplicates_df))
    return latest_per_key(transactions_df, ["transaction_id"], ["updated_at"])


def latest_reportable_payments(staged_df: DataFrame) -> DataFrame:
    """Return the latest reportable version of each transaction."""
    # Recomputing the amount and date after deduplication is cheaper than shuffling them.
    return with_amount_and_day(latest_versions(filter_reportable(staged_df)))


def explode_settlements(settlements_df: DataFrame) -> DataFrame:
    """Return one row per `transaction_ids` element, repeating the *batch-level* net and fee amounts."""
    return _with_brl_amounts(_explode_batch_entries(settlements_df)).select(
        *BATCH_COLUMNS, "transaction_id"
    )


def distinct_ids() -> Column:
    """Return the `transaction_ids` array with duplicates and nulls removed."""
    return F.array_distinct(F.array_compact("transaction_ids"))


def batch_transaction_pairs(settlements_df: DataFrame) -> DataFrame:
    """Return one row per distinct (`settlement_id`, `transaction_id`) pair."""
    return _explode_batch_entries(
        settlements_df.dropDuplicates(["settlement_id"]).withColumn(
            "transaction_ids", distinct_ids()
        )
    )


def explode_transaction_ids(settlements_df: DataFrame) -> DataFrame:
    """Return every non-null `transaction_id` in the batches, including duplicates. Requires no shuffle."""
    return _explode_batch_entries(settlements_df).select("transaction_id").dropna()


def latest_batches(
    settlements_df: DataFrame, ids_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest batch for each `transaction_id`.

    If given, `ids_df` is applied as a Bloom filter, so the result may include false positives.
    """
    entries_df = _explode_batch_entries(settlements_df).filter(
        F.col("transaction_id").isNotNull()
    )
    if ids_df is not None:
        entries_df = bloom_semi_join(entries_df, ids_df, "transaction_id")
    latest_df = latest_per_key(entries_df, ["transaction_id"], BATCH_ORDER)
    return _with_brl_amounts(latest_df).select("transaction_id", *BATCH_COLUMNS)


def join_settlements(payments_df: DataFrame, settlements_df: DataFrame) -> DataFrame:
    """Join each payment to all matching batch entries. Unsettled payments get null batch columns."""
    entries_df = explode_settlements(settlements_df).filter(
        F.col("transaction_id").isNotNull()
    )
    joined_df = join_skewed(entries_df, payments_df, "transaction_id", "right")
    return joined_df.select(*payments_df.columns, *BATCH_COLUMNS)


def join_batch_payments(payments_df: DataFrame, settlements_df: DataFrame) -> DataFrame:
    """Left join `batch_transaction_pairs` to payments. Unmatched IDs get null payment columns."""
    return join_skewed(
        batch_transaction_pairs(settlements_df),
        payments_df,
        "transaction_id",
        "left",
        sized_by=explode_transaction_ids(settlements_df),
    )


def with_latest_batch(
    payments_df: DataFrame, settlements_df: DataFrame, ids_df: DataFrame | None = None
) -> DataFrame:
    """Add each payment's latest batch columns. Pass a superset of the payment IDs as `ids_df` to prefilter batches.

    Both sides are deduplicated by ID before the join, so duplicates and corrections cause no
    fan-out, and the join reuses the partitioning from both deduplication shuffles.
    """
    return payments_df.join(
        latest_batches(settlements_df, ids_df), "transaction_id", "left"
    )


def with_settlement_delay(
    payments_df: DataFrame, settlements_df: DataFrame
) -> DataFrame:
    """Add `first_settled` (earliest settlement date) and `delay_days` (days from transaction to that date)."""
    first_settlement_df = (
        _explode_batch_entries(settlements_df)
        .groupBy("transaction_id")
        .agg(F.min("settlement_date").alias("first_settled"))
    )
    delay_days = F.datediff("first_settled", "transaction_date")
    return payments_df.join(first_settlement_df, "transaction_id", "left").withColumn(
        "delay_days", delay_days
    )


def transactions_settled(
    staged_df: DataFrame, settlements_df: DataFrame, ids_df: DataFrame | None = None
) -> DataFrame:
    """Build the intermediate model: one row per payment with its latest batch.

    If given, `ids_df` is applied with `bloom_semi_join`, so the result may include false positives.
    """
    if ids_df is not None:
        staged_df = bloom_semi_join(staged_df, ids_df, "transaction_id")
    return with_latest_batch(
        latest_reportable_payments(staged_df), settlements_df, ids_df
    ).select(*STAGED_COLUMNS, *BATCH_COLUMNS)


def _explode_batch_entries(settlements_df: DataFrame) -> DataFrame:
    return settlements_df.withColumn(
        "transaction_id", F.explode("transaction_ids")
    ).drop("transaction_ids")


def _with_brl_amounts(batches_df: DataFrame) -> DataFrame:
    return batches_df.withColumns(
        {
            "net_amount": cents_to_brl(F.col("net_amount_cents")),
            "fee_amount": cents_to_brl(F.col("fee_amount_cents")),
        }
    )
