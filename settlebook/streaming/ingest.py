"""Streaming jobs that replicate source data: CSV records, transactions and their settlement batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.functions.dates import utc_day
from settlebook.functions.money import cents_to_brl, sum_money
from settlebook.models.settled import BATCH_ORDER, filter_reportable
from settlebook.sources.deliveries import (
    LINE_KEY,
    validate_records,
    get_invalid_records,
)
from settlebook.sources.extracts import TRANSACTIONS
from settlebook.sources.upserts import cached
from settlebook.streaming.job import (
    StreamJob,
    TransactionJob,
    append_idempotently,
    build_dated_versions,
    with_known_days,
)

# The highest change_id takes precedence. A transaction with no changes uses its most recently updated raw row.
CHANGE_ORDER = ("change_id", "updated_at")


class CsvIngest(StreamJob):
    """Appends valid transaction records to one table and invalid lines to a quarantine table.

    Unlike the batch load, an invalid line does not reject the whole file, as the rest may not have arrived yet.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.records = self.table("transactions")
        self.quarantine = self.table("quarantine")

    def prepare(self, lines: DataFrame) -> DataFrame:
        return validate_records(lines, TRANSACTIONS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid_records = batch.filter(F.col("reason").isNull())
            append_idempotently(
                self.records,
                valid_records.select(*LINE_KEY, *TRANSACTIONS.schema.names),
                batch_id,
            )
            append_idempotently(self.quarantine, get_invalid_records(batch), batch_id)

    def current(self) -> DataFrame:
        """Return the loaded and rejected row counts and the total amount loaded so far for each file."""
        loaded_records = self.records.read().select("file_name", "amount_cents")
        lines = loaded_records.unionByName(
            self.quarantine.read().select("file_name", "reason"),
            allowMissingColumns=True,
        )
        return lines.groupBy("file_name").agg(
            F.count("amount_cents").alias("loaded_rows"),
            F.count("reason").alias("rejected_rows"),
            sum_money(cents_to_brl(F.col("amount_cents"))).alias("loaded_amount"),
        )


class TransactionMirror(TransactionJob):
    """Maintains one current row per transaction from the gateway's raw table and its change feed.

    Deleted rows are kept as tombstones, so that an older, late-arriving change cannot restore them.
    """

    order = CHANGE_ORDER

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.mirror = self.table("transactions", "transaction_date")

    def prepare(self, raw_transactions: DataFrame, changes: DataFrame) -> DataFrame:
        value_columns = [
            name for name in TRANSACTIONS.schema.names if name != TRANSACTIONS.key
        ]
        return build_dated_versions(
            union_with_changes(raw_transactions, changes),
            *value_columns,
            "change_id",
            "deleted"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(self.mirror, batch)

    def current(self) -> DataFrame:
        active_rows = self.mirror.read().filter(~F.col("deleted"))
        return active_rows.select(
            *TRANSACTIONS.schema.names, F.col("change_id").alias("last_change_id")
        )


class SettlementMatches(TransactionJob):
    """Matches each payment's latest version to its latest settlement batch, regardless of arrival order.

    A settlement may arrive months before or after its payment, so neither side can be evicted as it would
    be in a watermarked stream-stream join. Each transaction ID has one stored row with a struct for each side.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.matches = self.table("matches", "transaction_date")

    def prepare(self, transactions: DataFrame, settlements: DataFrame) -> DataFrame:
        # Each struct starts with its ordering columns, so the maximum is the latest version.
        payment = F.struct(
            "updated_at", "created_at", "merchant_id", "status", "amount_cents"
        )
        settlement = F.struct(*BATCH_ORDER, "fee_amount_cents")
        payments = filter_reportable(transactions).select(
            "transaction_id", payment.alias("payment")
        )
        settlement_entries = settlements.select(
            F.explode("transaction_ids").alias("transaction_id"),
            settlement.alias("batch"),
        )
        combined_rows = payments.unionByName(
            settlement_entries.filter(F.col("transaction_id").isNotNull()),
            allowMissingColumns=True,
        )
        # Settlement entries have no transaction date, so they stay in the null partition until their payment arrives.
        return with_known_days(
            combined_rows.withColumn(
                "transaction_date", _payment_date(F.col("payment"))
            )
        )

    def latest(self, versions: DataFrame) -> DataFrame:
        latest_rows = versions.groupBy("transaction_id").agg(
            F.max("payment").alias("payment"), F.max("batch").alias("batch")
        )
        return latest_rows.withColumn(
            "transaction_date", _payment_date(F.col("payment"))
        )

    def later(self, old: Column, new: Column) -> Column:
        payment, settlement = (
            F.greatest(old[side], new[side]) for side in ("payment", "batch")
        )
        merged_row = new.withField("payment", payment).withField("batch", settlement)
        return merged_row.withField("transaction_date", _payment_date(payment))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(self.matches, batch)

    def current(self) -> DataFrame:
        return (
            self.matches.read()
            .filter(F.col("transaction_date").isNotNull())
            .select(
                "transaction_id",
                "payment.merchant_id",
                "payment.status",
                cents_to_brl(F.col("payment.amount_cents")).alias("amount_brl"),
                "batch.settlement_id",
                "batch.settlement_date",
                cents_to_brl(F.col("batch.fee_amount_cents")).alias("fee_amount"),
            )
        )


def union_with_changes(raw_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Union a change feed with its initial snapshot of raw rows, which get a null `change_id`."""
    return changes.unionByName(
        raw_rows.withColumn("deleted", F.lit(False)), allowMissingColumns=True
    )


def _payment_date(payment: Column) -> Column:
    return utc_day(payment["created_at"])
