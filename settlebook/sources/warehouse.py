"""Storage paths and layouts for all warehouse tables."""

from pyspark.sql import SparkSession

from settlebook.scratch import new_scratch_path
from settlebook.sources.extracts import FEEDS, TRANSACTIONS, Extract
from settlebook.sources.tables import Table

# Ending with the transaction ID lets the largest merchant's rows for one date span several files.
REPORT_CLUSTERING = ("merchant_id", "status", "transaction_id")

# Payments in the same settlement batch share most of their column values.
SETTLED_SORT_COLUMNS = ("merchant_id", "settlement_id", "created_at")


class Warehouse:
    """The raw tables and models under one root folder, which is created on the first write.

    If `buckets` is set, raw transactions are bucketed by ID, and incremental runs store digests of the
    settled transactions with the same bucketing. Historical data is then shuffled only once, at load time.
    Use at least as many buckets as `spark.sql.shuffle.partitions`. Each bucket is read by a single
    task, so avoid bucketing if the data can be heavily skewed toward one ID.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        bucket_options = {"bucket_by": TRANSACTIONS.key, "buckets": buckets}
        self.raw = {feed.name: self.table(f"raw/{feed.name}") for feed in FEEDS}
        self.raw[TRANSACTIONS.name] = self.table(
            f"raw/{TRANSACTIONS.name}", **bucket_options
        )
        self.quarantine = {
            feed.name: self.table(f"quarantine/{feed.name}") for feed in FEEDS
        }
        self.settled = self.table(
            "models/transactions_settled",
            "settlement_date",
            sort_by=SETTLED_SORT_COLUMNS,
        )
        self.settled_digests = self.table(
            "digests/transactions_settled", **bucket_options
        )
        self.report = self.table(
            "models/revenue_report",
            "transaction_date",
            cluster_by=REPORT_CLUSTERING,
            lookup_key=TRANSACTIONS.key,
        )
        self.summary = self.table("models/merchant_summary")
        self.spine = self.table("models/time_spine")
        self.catalog = self.table("docs/model_catalog")
        self.run_log = self.table("logs/daily_runs")

    @classmethod
    def temporary(cls, spark: SparkSession, buckets: int | None = None) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "warehouse"), buckets)

    def table(
        self, name: str, partition_by: str | None = None, **layout_options: object
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", partition_by, **layout_options)

    @property
    def models(self) -> dict[str, Table]:
        """The model tables, keyed by name."""
        return {
            "transactions_settled": self.settled,
            "revenue_report": self.report,
            "merchant_summary": self.summary,
            "time_spine": self.spine,
        }

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by any table's current version. See `Table.unused_folders`."""
        tables = [*self.raw.values(), *self.quarantine.values(), *self.models.values()]
        tables += [self.settled_digests, self.catalog, self.run_log]
        return [folder for table in tables for folder in table.unused_folders()]

    def extract(self) -> Extract:
        """Return an `Extract` backed by the raw tables."""
        return Extract(lambda feed: self.raw[feed.name].read())
