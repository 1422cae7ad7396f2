"""Streaming entry points. Each streams tables from a data folder until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from settlebook.scratch import new_scratch_path
from settlebook.sources.extracts import FEEDS, SETTLEMENTS, TRANSACTIONS, stream_table
from settlebook.streaming.ingest import CsvIngest, SettlementMatches, TransactionMirror
from settlebook.streaming.metrics import ChargebackAlerts, HourlyMetrics, MerchantKpis
from settlebook.streaming.monitors import FeedGaps, RetrySessions


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest transaction CSV lines exactly once and count the loaded and rejected rows per file."""
    job = CsvIngest(spark, new_scratch_path(spark, "csv-ingest"))
    return job.catch_up(stream_table(spark, folder, TRANSACTIONS.csv_table))


def stream_transaction_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate the gateway's transactions from its change feed."""
    job = TransactionMirror(spark, new_scratch_path(spark, "transaction-mirror"))
    return job.catch_up(*_stream_transactions_and_changes(spark, folder))


def stream_settlement_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match payments to their latest settlement batch as both arrive."""
    job = SettlementMatches(spark, new_scratch_path(spark, "settlement-matches"))
    return job.catch_up(
        *[
            stream_table(spark, folder, feed.raw_table)
            for feed in (TRANSACTIONS, SETTLEMENTS)
        ]
    )


def stream_hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly metrics per payment method, correcting them when a transaction's status changes."""
    job = HourlyMetrics(spark, new_scratch_path(spark, "hourly-metrics"))
    return job.catch_up(stream_table(spark, folder, TRANSACTIONS.raw_table))


def stream_merchant_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Update merchant KPIs incrementally from the change feed."""
    job = MerchantKpis(spark, new_scratch_path(spark, "merchant-kpis"))
    return job.catch_up(*_stream_transactions_and_changes(spark, folder))


def stream_chargeback_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag merchants whose chargeback rate exceeds 2% in a sliding seven-day window."""
    job = ChargebackAlerts(spark, new_scratch_path(spark, "chargeback-alerts"))
    return job.catch_up(stream_table(spark, folder, TRANSACTIONS.raw_table))


def stream_retry_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of payment attempts per merchant and customer."""
    job = RetrySessions(spark, new_scratch_path(spark, "retry-sessions"))
    return job.catch_up(stream_table(spark, folder, TRANSACTIONS.raw_table))


def stream_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect gaps in the three change feeds that exceed the freshness thresholds."""
    job = FeedGaps(spark, new_scratch_path(spark, "feed-gaps"))
    return job.catch_up(
        *[stream_table(spark, folder, feed.changes_table) for feed in FEEDS]
    )


def _stream_transactions_and_changes(
    spark: SparkSession, folder: str
) -> list[DataFrame]:
    return [
        stream_table(spark, folder, name)
        for name in (TRANSACTIONS.raw_table, TRANSACTIONS.changes_table)
    ]
