"""Staging models: cast raw tables to their schemas and standardize column names. Never materialized."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook import schemas
from settlebook.functions.dates import utc_day
from settlebook.functions.money import cents_to_brl
from settlebook.operators.casting import safe_cast

STAGED_COLUMNS = (
    "transaction_id",
    "merchant_id",
    "customer_id",
    "amount_cents",
    "amount_brl",
    "status",
    "payment_method",
    "created_at",
    "updated_at",
    "transaction_date",
    "metadata",
)


def exclude_test_rows(transactions_df: DataFrame) -> DataFrame:
    """Drop rows whose status is null or exactly "test"."""
    return transactions_df.filter(F.col("status") != schemas.TEST_STATUS)


def with_amount_and_day(transactions_df: DataFrame) -> DataFrame:
    """Derive `amount_brl` from `amount_cents` and the UTC `transaction_date` from `created_at`."""
    return transactions_df.withColumns(
        {
            "amount_brl": cents_to_brl(F.col("amount_cents")),
            "transaction_date": utc_day(F.col("created_at")),
        }
    )


def stage_transactions(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast transactions to their schema and drop test rows, retaining duplicates and older versions.

    Input columns may be raw strings; values that cannot be cast become null. `keep` lists extra
    input columns to prepend to the output, such as a row's source line.
    """
    typed_df = safe_cast(exclude_test_rows(raw_df), schemas.TRANSACTIONS)
    return with_amount_and_day(typed_df).select(*keep, *STAGED_COLUMNS)


def stage_merchants(raw_df: DataFrame) -> DataFrame:
    """Cast merchants to their schema and rename `id` to `merchant_id`."""
    return safe_cast(raw_df, schemas.MERCHANTS).select(
        F.col("id").alias("merchant_id"), "trade_name", "mcc_code", "created_at"
    )


def publish_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register `df` as a temporary SQL view without materializing it, and return the view."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)
