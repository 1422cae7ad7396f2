"""Predefined load and storage jobs. Each reads a data folder and writes to scratch storage."""

import logging
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook import schemas
from settlebook.functions.dates import utc_day
from settlebook.models.settled import latest_versions
from settlebook.models.staging import stage_transactions
from settlebook.operators.casting import count_missing_required
from settlebook.operators.frames import create_literal_df, union_all
from settlebook.operators.latest import latest_per_key
from settlebook.scratch import materialize, new_scratch_path
from settlebook.session import run_concurrently
from settlebook.sources import loading
from settlebook.sources.deliveries import (
    LINE_KEY,
    parse_text_records,
    parse_typed_records,
)
from settlebook.sources.extracts import (
    FEEDS,
    MERCHANTS,
    SETTLEMENTS,
    TRANSACTIONS,
    Feed,
    read_deliveries,
    read_extract,
    read_next_extract,
    read_table,
)
from settlebook.sources.ndjson import read_ndjson, write_ndjson
from settlebook.sources.upserts import merge_into
from settlebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load each transaction CSV file atomically and return the raw table."""
    return _load(spark, folder, TRANSACTIONS)


def load_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Load the settlement CSV files, matching columns by header name and parsing ID lists as arrays."""
    return _load(spark, folder, SETTLEMENTS)


def load_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Load the merchant CSV files, preserving accents, padding and leading zeros."""
    return _load(spark, folder, MERCHANTS)


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite all three raw tables from CSV and report what was loaded and rejected."""
    reports = loading.load_deliveries(
        Warehouse.temporary(spark), read_deliveries(spark, folder)
    )
    schema = "table_name string, files_loaded long, files_refused long, row_count long, null_required long"
    return create_literal_df(spark, map(astuple, reports), schema)


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every CSV line that causes a load to fail, with the reason and the offending column."""
    warehouse = Warehouse.temporary(spark)
    deliveries = read_deliveries(spark, folder)

    def quarantine_feed_rejects(feed: Feed) -> DataFrame:
        rejects = loading.quarantine_rejects(warehouse, feed, deliveries[feed.name])
        return rejects.select(
            F.lit(feed.name).alias("feed"),
            *LINE_KEY,
            "reason",
            "column_name",
            "line_text"
        )

    return union_all(
        run_concurrently(
            spark, [partial(quarantine_feed_rejects, feed) for feed in FEEDS]
        )
    )


def source_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source files whose columns differ from the declared schema, logging a warning if any do."""
    violations = materialize(
        loading.find_contract_violations(read_deliveries(spark, folder))
    )
    try:
        loading.enforce_source_contract(violations)
    except loading.SourceContractError as error:
        log.warning("%s", error)
    return violations


def safe_cast_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage transactions directly from CSV text. Values that cannot be cast become null."""
    records = parse_typed_records(
        read_table(spark, folder, TRANSACTIONS.csv_table), TRANSACTIONS
    )
    return stage_transactions(records, keep=LINE_KEY)


def safe_cast_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Cast well-formed settlement records to their declared types. Values that cannot be cast become null."""
    return parse_typed_records(
        read_table(spark, folder, SETTLEMENTS.csv_table), SETTLEMENTS
    )


def required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values in each required column of the well-formed CSV records."""

    def count_missing(feed: Feed) -> DataFrame:
        records = parse_text_records(
            read_table(spark, folder, feed.csv_table), feed
        ).filter("well_formed")
        missing_counts = count_missing_required(records, feed.schema).filter(
            F.col("column_name") != "transaction_ids"
        )
        return missing_counts.select(F.lit(feed.name).alias("feed"), "*")

    return union_all(map(count_missing, FEEDS))


def truncate_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extract, overwrite it with the next one, and return the row counts for both loads."""
    warehouse = Warehouse.temporary(spark)
    counts = []
    for name, extract in (
        ("first", read_extract(spark, folder)),
        ("next", read_next_extract(spark, folder)),
    ):
        counts += [
            (name, *table_row_count)
            for table_row_count in loading.store_extract(warehouse, extract).items()
        ]
    return create_literal_df(
        spark, counts, "extract string, table_name string, row_count long"
    )


def ndjson_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the settlement batches as NDJSON and read them back losslessly."""
    path = new_scratch_path(spark, "settlements-json")
    write_ndjson(read_extract(spark, folder).settlements, path)
    return read_ndjson(spark, path, schemas.SETTLEMENTS)


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current transactions partitioned by date, then upsert the latest non-delete change for each."""

    def with_transaction_date(df: DataFrame) -> DataFrame:
        return df.select(
            *schemas.TRANSACTIONS.names,
            utc_day(F.col("created_at")).alias("transaction_date")
        )

    table = Warehouse.temporary(spark).table(
        "transactions", "transaction_date", lookup_key="transaction_id"
    )
    table.replace(
        with_transaction_date(
            latest_versions(read_extract(spark, folder).transactions, in_place=True)
        )
    )
    upserts = read_table(spark, folder, TRANSACTIONS.changes_table).filter(
        ~F.col("deleted")
    )
    merge_into(
        table,
        with_transaction_date(
            latest_per_key(upserts, ["transaction_id"], ["change_id"])
        ),
        "transaction_id",
    )
    return table.read()


def _load(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    loading.load_feed(warehouse, feed, read_table(spark, folder, feed.csv_table))
    return warehouse.raw[feed.name].read()
