"""Data dictionary for model columns. `DESCRIBE` shows these descriptions for the published views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMN_DESCRIPTIONS = {
    "transaction_id": "The gateway's id. Staging may repeat it; later models hold it once",
    "merchant_id": "The seller's id. Sales of an unregistered merchant are kept",
    "customer_id": "The buyer's id; null if anonymous",
    "amount_cents": "The gross amount in cents, normally positive whatever the status",
    "amount_brl": "The gross amount in BRL. Its sum is volume, not revenue",
    "status": "After staging: captured, refunded or chargeback. Test rows are gone already",
    "payment_method": "pix, credit_card, debit_card or boleto, unless the gateway misspelled it",
    "created_at": "When the transaction or the merchant was created",
    "updated_at": "When this version of the transaction was written; may be null on the first",
    "transaction_date": "The UTC day of the sale, which turns three hours before the day in São Paulo",
    "metadata": "The gateway's JSON text, unparsed",
    "trade_name": "The merchant's name as registered. Several merchants may share one",
    "merchant_name": "The merchant's name when the row was last refreshed; null if unregistered",
    "mcc_code": "The four-digit category code, as text",
    "settlement_id": "The latest batch that lists the payment; null while it is unsettled",
    "net_amount": "What the whole batch paid out, repeated on each of its payments",
    "fee_amount": "The whole batch's fee, repeated on each of its payments",
    "settlement_date": "The batch's day, often weeks after the sale",
    "paid_at": "When the batch was paid; null until then",
    "revenue_impact": "The amount, negated for refunds and chargebacks. Its sum is net revenue",
    "total_transactions": "The number of payments",
    "total_revenue": "Net revenue in BRL",
    "total_fees": "The sum of fee_amount; null if nothing has settled",
    "chargebacks": "The number of payments charged back",
    "chargeback_rate": "Chargebacks over payments, from 0 to 1. Recompute it for groups; never sum or average it",
    "first_transaction": "The day of the earliest payment",
    "last_transaction": "The day of the latest payment",
    "date_day": "A calendar day",
}


def with_column_comments(df: DataFrame) -> DataFrame:
    """Attach each column's description as `comment` metadata."""
    return df.select(
        [
            F.col(name).alias(name, metadata={"comment": COLUMN_DESCRIPTIONS[name]})
            for name in df.columns
        ]
    )
