"""Physical layout of Parquet tables, optimized for data skipping.

- **Partitioning** creates one directory per day, so date filters benefit from partition pruning.
- **Clustering** sorts each partition across all of its files. A filter on the first clustering column then
  skips files, row groups and pages using min/max statistics.
- **Sorting** within each file groups similar rows, which improves compression on disk and in the next shuffle.
- A **lookup key** gets a Bloom filter in every row group, for point lookups that sort order cannot speed up.
- **Bucketing** distributes rows by the hash of a key, so that joins and windows on that key need no shuffle.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlebook.operators.packed import PackedTable
from settlebook.session import default_settings
from settlebook.sources.files import Folder

# Observes rows in the write stage, where Spark counts each task's metrics once even if the task is rerun.
Observer = Callable[[DataFrame], DataFrame]

# A page is the smallest unit a reader can skip. Parquet's default of 20,000 rows would span hundreds of merchants.
CLUSTERED_PAGE_ROWS = 1000

# Cap the keys per row group at what a 1 MB Bloom filter supports at this false positive rate. Row groups with
# fewer keys get the smallest sufficient filter out of ten candidates, each half the size of the previous one.
_KEYS_PER_ROW_GROUP = 250_000
_FALSE_POSITIVES = 0.00001
_FILTER_SIZES = 10

# Old versions of rewritten partitions stay on disk until they expire, which multiplies the storage cost.
_COMPRESSION = "zstd"

# Metadata file that stores a directory's bucket count.
_BUCKET_COUNT_NAME = "_buckets"

_WRITE_SETTINGS = {
    # Even a small write can produce hundreds of files, which a single task should not write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Keep bucketed scans on, so that bucketed input retains its partitioning when written to new buckets.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Spark's default INT96 timestamps are 50% larger and have no min/max statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class FilePatch:
    """Replacement `rows` for the `retired` files and directories of some `days`, partitioned as one file per task."""

    days: frozenset[date | None]
    retired: Sequence[str]
    rows: DataFrame


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table. If `buckets` is not set, `bucket_by` only applies to reads.

    Rows with equal `cluster_by` values are written by one task, so its last column should be a key to avoid skew.
    """

    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    page_rows: int = CLUSTERED_PAGE_ROWS
    lookup_key: str | None = None
    bucket_by: str | None = None
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.bucket_by and (self.partition_by or self.cluster_by):
            raise ValueError(
                "a bucketed table can be neither partitioned nor clustered"
            )

    def write(
        self,
        df: DataFrame,
        path: str,
        watch: Observer | None = None,
        is_dealt: bool = False,
    ) -> None:
        """Write `df` to a directory that does not exist yet. If `is_dealt`, skip repartitioning."""
        output_df = df if is_dealt else self.dealt(df)
        sort_cols = [*self._order(), *self.sort_by]
        output_df = watch(output_df) if watch else output_df
        writer = (
            output_df.sortWithinPartitions(*sort_cols) if sort_cols else output_df
        ).write.options(**self._file_options())
        with default_settings(output_df.sparkSession, _WRITE_SETTINGS):
            if not self.buckets:
                writer.parquet(path, partitionBy=self.partition_by)
                return
            with _temporary_catalog_name(df.sparkSession) as table_name:
                writer.bucketBy(self.buckets, self.bucket_by).saveAsTable(
                    table_name, "parquet", path=path
                )
        Folder(df.sparkSession, path).create_text(_BUCKET_COUNT_NAME, str(self.buckets))

    def read_buckets(self, folder: Folder, schema: StructType) -> DataFrame | None:
        """Read `folder` as a bucketed table, or return None if it is not bucketed."""
        if not self.bucket_by or not folder.exists(_BUCKET_COUNT_NAME):
            return None
        num_buckets = int(folder.read_text(_BUCKET_COUNT_NAME))
        with _temporary_catalog_name(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY (`{self.bucket_by}`) INTO {num_buckets} BUCKETS LOCATION :path",
                {"path": folder.path},
            )
            return folder.spark.table(table_name)

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition `df` for writing, so that small date partitions produce few files and large ones are split.

        Clustered rows are range-partitioned on sampled keys into roughly equal sizes, so a day's files have
        non-overlapping key ranges. Splitting by size alone would scatter every merchant across all files.
        """
        if not self.buckets and not self._order():
            return df
        packed = PackedTable(df, [self.bucket_by or self.partition_by])
        if self.buckets:
            return packed.unpack(packed.rows.repartition(self.buckets, self.bucket_by))
        if self.cluster_by:
            return packed.unpack(
                packed.rows.repartitionByRange(*map(packed.column, self._order()))
            )
        return packed.unpack(packed.rows.hint("rebalance", self.partition_by))

    def _order(self) -> list[str]:
        return (
            [self.partition_by, *self.cluster_by]
            if self.partition_by
            else [*self.cluster_by]
        )

    def _file_options(self) -> dict[str, object]:
        options = {"compression": _COMPRESSION}
        if self.cluster_by:
            options["parquet.page.row.count.limit"] = self.page_rows
            options["parquet.page.size.row.check.min"] = min(self.page_rows, 100)
        if self.lookup_key:
            options["parquet.block.row.count.limit"] = _KEYS_PER_ROW_GROUP
            options[f"parquet.bloom.filter.enabled#{self.lookup_key}"] = True
            options[f"parquet.bloom.filter.fpp#{self.lookup_key}"] = _FALSE_POSITIVES
            options["parquet.bloom.filter.adaptive.enabled"] = True
            options[f"parquet.bloom.filter.candidates.number#{self.lookup_key}"] = (
                _FILTER_SIZES
            )
        return options


def relative_file_path() -> Column:
    """Return each row's source file path, relative to the partitioned table's data directory."""
    return _to_relative_path(F.input_file_name())


def is_in_files(files: Collection[str]) -> Column:
    """Match rows whose `relative_file_path` is in `files`. Spark prunes other files without opening them."""
    return _to_relative_path(F.col("_metadata.file_path")).isin(*files)


def has_min_file_size(min_bytes: int) -> Column:
    """Match rows from files of at least `min_bytes`. Spark prunes smaller files without opening them."""
    return F.col("_metadata.file_size") >= min_bytes


def folder_of(file: str) -> str:
    """Return the parent directory of a data file."""
    return file.rpartition("/")[0]


def _to_relative_path(uri: Column) -> Column:
    # Escape "+" first: `url_decode` assumes form encoding and would decode it as a space.
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -3), F.lit("+"), F.lit("%2B"))
    )


@contextmanager
def _temporary_catalog_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from the catalog. Dropping an external table keeps its files.
    """
    table_name = f"settlebook_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
