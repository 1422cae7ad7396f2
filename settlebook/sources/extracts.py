"""Read source tables from a directory containing one `<name>.parquet` per table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlebook import schemas
from settlebook.functions.dates import utc_day
from settlebook.operators.latest import apply_changes


@dataclass(frozen=True)
class Feed:
    """The schema, key and input tables of one of the three source systems."""

    name: str
    schema: StructType
    key: str
    raw_table: str
    changes_table: str
    csv_table: str
    read_by_header: bool = False


TRANSACTIONS = Feed(
    name="transactions",
    schema=schemas.TRANSACTIONS,
    key="transaction_id",
    raw_table="raw_transactions",
    changes_table="transaction_changes",
    csv_table="transaction_csv",
)
SETTLEMENTS = Feed(
    name="settlements",
    schema=schemas.SETTLEMENTS,
    key="settlement_id",
    raw_table="raw_settlements",
    changes_table="settlement_changes",
    csv_table="settlement_csv",
    read_by_header=True,
)
MERCHANTS = Feed(
    name="merchants",
    schema=schemas.MERCHANTS,
    key="id",
    raw_table="raw_merchants",
    changes_table="merchant_changes",
    csv_table="merchant_csv",
)
FEEDS = (TRANSACTIONS, SETTLEMENTS, MERCHANTS)

TABLE_SCHEMAS = {
    **{feed.raw_table: feed.schema for feed in FEEDS},
    **{feed.changes_table: schemas.change_feed_schema(feed.schema) for feed in FEEDS},
    **{feed.csv_table: schemas.CSV_LINES for feed in FEEDS},
    "mcc_categories": schemas.MCC_CATEGORIES,
    "fx_rates": schemas.FX_RATES,
}


class Extract:
    """A point-in-time snapshot of the three raw tables. Each table is loaded lazily."""

    def __init__(self, table_loader: Callable[[Feed], DataFrame]) -> None:
        self.table = table_loader

    @classmethod
    def of(cls, **tables: DataFrame) -> "Extract":
        """Create an extract from DataFrames named `transactions`, `settlements` and `merchants`."""
        return cls(lambda feed: tables[feed.name])

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table(TRANSACTIONS)

    @cached_property
    def settlements(self) -> DataFrame:
        return self.table(SETTLEMENTS)

    @cached_property
    def merchants(self) -> DataFrame:
        return self.table(MERCHANTS)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, so that a backlog is processed in bounded micro-batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A file stream requires a directory or a glob. The glob also matches single-file tables.
    return reader.parquet(f"{folder}/{{{table_name}.parquet}}")


def read_deliveries(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the CSV lines of each feed, keyed by feed name."""
    return {feed.name: read_table(spark, folder, feed.csv_table) for feed in FEEDS}


def read_extract(spark: SparkSession, folder: str) -> Extract:
    """Read the raw tables as stored, without applying their change feeds."""
    return Extract(lambda feed: read_table(spark, folder, feed.raw_table))


def read_next_extract(
    spark: SparkSession, folder: str, until: date | None = None
) -> Extract:
    """Read the raw tables and apply their change feeds, up to and including the UTC date `until` if given."""

    def read_with_changes(feed: Feed) -> DataFrame:
        changes = read_table(spark, folder, feed.changes_table)
        if until is not None:
            changes = changes.filter(utc_day(F.col("changed_at")) <= until)
        return apply_changes(
            read_table(spark, folder, feed.raw_table), changes, feed.key
        )

    return Extract(read_with_changes)
