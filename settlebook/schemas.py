"""Source table schemas and accepted values for business fields.

Non-nullable fields are *required*. Spark's readers ignore nullability, so the loaders
enforce it themselves.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# BRL amounts. MONEY fits any 64-bit number of cents; MONEY_TOTAL adds precision for sums.
MONEY = DecimalType(19, 2)
MONEY_TOTAL = DecimalType(29, 2)

# Transaction statuses and payment methods, spelled as the gateway sends them.
REPORTABLE_STATUSES = ("captured", "refunded", "chargeback")
KNOWN_STATUSES = (*REPORTABLE_STATUSES, "pending", "failed", "cancelled")
TEST_STATUS = "test"
PAYMENT_METHODS = ("pix", "credit_card", "debit_card", "boleto")

TRANSACTIONS = StructType(
    [
        StructField("transaction_id", StringType(), False),
        StructField("merchant_id", StringType(), False),
        StructField("customer_id", StringType()),
        StructField("amount_cents", LongType(), False),
        StructField("status", StringType(), False),
        StructField("payment_method", StringType(), False),
        StructField("created_at", TimestampType(), False),
        StructField("updated_at", TimestampType()),
        StructField("metadata", StringType()),
    ]
)

SETTLEMENTS = StructType(
    [
        StructField("settlement_id", StringType(), False),
        StructField("net_amount_cents", LongType(), False),
        StructField("fee_amount_cents", LongType(), False),
        StructField("settlement_date", DateType(), False),
        StructField("paid_at", TimestampType()),
        StructField("transaction_ids", ArrayType(StringType()), False),
    ]
)

MERCHANTS = StructType(
    [
        StructField("id", StringType(), False),
        StructField("trade_name", StringType(), False),
        StructField("mcc_code", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

CSV_LINES = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line_text", StringType(), False),
    ]
)

MCC_CATEGORIES = StructType(
    [
        StructField("mcc_code", StringType(), False),
        StructField("category", StringType(), False),
    ]
)

FX_RATES = StructType(
    [
        StructField("rate_date", DateType(), False),
        StructField("currency", StringType(), False),
        StructField("brl_per_unit", DecimalType(10, 4), False),
    ]
)


def change_feed_schema(table_schema: StructType) -> StructType:
    """Return a table's change feed (CDC) schema: log position, capture time, delete flag and table columns."""
    return StructType(
        [
            StructField("change_id", LongType(), False),
            StructField("changed_at", TimestampType(), False),
            StructField("deleted", BooleanType(), False),
            *table_schema.fields,
        ]
    )


def required_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema.fields if not field.nullable]
