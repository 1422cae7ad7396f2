"""Base classes and helpers for streaming jobs: storage layout, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlebook.functions.dates import utc_day
from settlebook.operators.frames import union_all
from settlebook.operators.latest import latest_per_key
from settlebook.session import default_settings
from settlebook.sizing import SMALL_TASK_SETTINGS, stream_partitions
from settlebook.sources.tables import Day, Table
from settlebook.sources.upserts import MergeSummary, cached, merge_into

# Per-transaction state outgrows the heap. RocksDB stores it on disk and checkpoints incrementally.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Keep write buffers small: they are allocated per partition, and a large backlog has many partitions.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
}

_AQE_SETTING = "spark.sql.adaptive.enabled"


class StreamJob(ABC):
    """Base class for streaming jobs that update tables in micro-batches.

    The checkpoint and the tables share a base directory because the tables record committed
    batch IDs, which are specific to that checkpoint. Spark replays the last batch after a
    restart, so `process` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.folder = base_path.rstrip("/")
        self.tables: list[Table] = []

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Register and return a table under the job's base directory."""
        self.tables.append(Table(self.spark, f"{self.folder}/{name}", partition_by))
        return self.tables[-1]

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame. Filters and projections here are pushed down to the source."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return a snapshot of the job's stored result. It remains readable through one more batch."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute". By default, process available data and stop."""
        prepared_df = self.prepare(*streams)
        writer = prepared_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._take_batch
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with default_settings(
            prepared_df.sparkSession, _STATE_STORE_SETTINGS | SMALL_TASK_SETTINGS
        ), stream_partitions(prepared_df):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.current()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._adaptive_execution(batch_df.sparkSession):
            self.process(batch_df, batch_id)
        for table in self.tables:
            table.discard_own_leftovers()

    @contextmanager
    def _adaptive_execution(self, stream_session: SparkSession) -> Iterator[None]:
        """Temporarily apply the job session's adaptive query execution (AQE) setting to the stream session.

        Spark disables AQE in stateful streams. Without it, skewed partitions are not split and
        rebalance hints are ignored, so every task writes a file for every date partition.
        The stateful plan is fixed once its batch arrives, and the setting is restored before the next batch.
        """
        original_setting = stream_session.conf.get(_AQE_SETTING)
        stream_session.conf.set(_AQE_SETTING, self.spark.conf.get(_AQE_SETTING))
        try:
            yield
        finally:
            stream_session.conf.set(_AQE_SETTING, original_setting)


class TransactionJob(StreamJob):
    """Base class for jobs that store one row per transaction, partitioned by transaction date.

    The state store tracks only the dates seen across each transaction's versions. Each micro-batch
    includes these dates alongside its rows, so the merge reads and rewrites only those partitions,
    regardless of history size. The latest version is determined by comparing against the stored row.
    """

    output_mode = "update"

    # Version ordering columns. The version that sorts highest is kept; nulls sort lowest.
    order: Sequence[str] = ("updated_at",)

    def latest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate a micro-batch, keeping the latest version of each transaction."""
        return latest_per_key(versions_df, ["transaction_id"], self.order)

    def later(self, existing: Column, incoming: Column) -> Column:
        """Return the incoming row if it sorts higher by `order`, otherwise the existing row."""
        existing_order, incoming_order = (
            F.struct(*[row[name] for name in self.order])
            for row in (existing, incoming)
        )
        return F.when(incoming_order > existing_order, incoming).otherwise(existing)

    def merge(
        self,
        table: Table,
        batch_df: DataFrame,
        before_write: Callable[[DataFrame, MergeSummary], None] | None = None,
    ) -> None:
        """Upsert a micro-batch from a `with_known_days` stream. See `merge_into` for `before_write`."""
        latest_df = self.latest(batch_df.filter(F.col("days").isNull()).drop("days"))
        merge = partial(
            merge_into,
            table,
            key="transaction_id",
            old_columns=None,
            keys_are_unique=True,
            before_write=before_write,
        )
        if not table.exists():
            # The initial load has no existing rows to match, so the batch is read once and needs no caching.
            merge(latest_df, within=())
            return
        with cached(batch_df):
            merge(
                latest_df,
                within=collect_distinct_days(batch_df, F.explode("days")),
                on_match=self.later,
            )


def build_dated_versions(
    transactions_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Build a `TransactionJob` stream: select each version's ID, `columns` and date, then apply `with_known_days`."""
    date_col = utc_day(F.col("created_at")).alias("transaction_date")
    return with_known_days(transactions_df.select("transaction_id", *columns, date_col))


def with_known_days(versions_df: DataFrame) -> DataFrame:
    """Add one row per transaction with only `days` set, listing every date seen for it, including null."""
    date_col = F.col("transaction_date")
    known_days_df = versions_df.groupBy("transaction_id").agg(
        F.collect_set(date_col).alias("days"), F.max(date_col.isNull()).alias("none")
    )
    days_col = F.when(F.col("none"), F.array_append("days", None)).otherwise(
        F.col("days")
    )
    return union_all(
        [versions_df, known_days_df.select(days_col.alias("days"))], pad=True
    )


def collect_distinct_days(df: DataFrame, date_col: Column | str) -> set[Day]:
    """Collect the distinct values of a date column to the driver."""
    return {day for (day,) in df.select(date_col).distinct().collect()}


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether this micro-batch has already been committed to the table."""
    return table.version().notes.get("batch_id", -1) >= batch_id


def append_idempotently(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch's rows unless the batch has already been committed."""
    if not is_batch_committed(table, batch_id):
        table.append(df, notes={"batch_id": batch_id})


def update_totals_idempotently(
    table: Table,
    deltas_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    batch_id: int,
) -> None:
    """Add signed deltas to the totals in affected partitions only. Drop keys whose `count_col` sums to zero."""
    if is_batch_committed(table, batch_id):
        return
    keys, commit_metadata = [*keys, table.partition_by], {"batch_id": batch_id}
    sum_exprs = [
        F.sum(f.name).cast(f.dataType).alias(f.name)
        for f in deltas_df.schema.fields
        if f.name not in keys
    ]

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*sum_exprs).filter(F.col(count_col) != 0)

    if table.exists():
        partitions = collect_distinct_days(deltas_df, table.partition_by)
        table.replace_partitions(
            aggregate_totals(table.read(partitions).unionByName(deltas_df)),
            partitions,
            commit_metadata,
        )
    else:
        table.replace(aggregate_totals(deltas_df), commit_metadata)
