"""Versioned Parquet tables with atomic table and partition overwrites.

Overwriting Parquet in place deletes before it writes, so a job that fails midway loses rows.
Here every write goes to a new folder and becomes visible only when a small manifest listing
the table's current folders is committed:

    revenue_report/
        _data/write=1-9f2c.../transaction_date=2026-05-14/part-....parquet
        _data/write=2-51be.../transaction_date=2026-05-15/part-....parquet
        _published/0000000002.json

Readers see a snapshot from either before or after a write, and a write does not affect DataFrames
that were read earlier. Each table supports one writer at a time. Spark skips folders whose names start
with an underscore, so reading a table directly by path fails instead of mixing old and new rows.
"""

import json
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from settlebook.functions.dates import in_dates
from settlebook.operators.frames import create_literal_df
from settlebook.session import default_settings
from settlebook.sizing import estimate_shuffle_partitions, small_tasks
from settlebook.sources.files import Folder
from settlebook.sources.layout import (
    TableLayout,
    FilePatch,
    Observer,
    folder_of,
    is_in_files,
    has_min_file_size,
)

Day = date | None
VersionMetadata = Mapping[str, object]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Appends are compacted in groups of this size.
_COMPACTION_WRITE_THRESHOLD = 8

# Read one file per task. Two clustered files in one task would be merged, and the result could overlap a third.
_FILE_PER_TASK_SETTINGS = {"spark.sql.files.openCostInBytes": "1t"}

# Below this size, shuffling a partition or file is cheaper than keeping an extra file.
_SIZE_THRESHOLD_BYTES = 128 << 10

# A partition may have _SPARE_FILES files, plus one per _FILE_BYTES of data, before a rewrite compacts small files.
_SPARE_FILES, _FILE_BYTES = 4, 4 << 20


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot, made up of `folders` excluding their `retired` files.

    `notes` record writer progress and carry over to later versions.
    """

    number: int = 0
    schema: StructType | None = None
    folders: Sequence[str] = ()
    notes: VersionMetadata = field(default_factory=dict)
    retired: Sequence[str] = ()


class Table:
    """A versioned table, optionally partitioned by date. Extra keyword arguments are passed to `TableLayout`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        **layout_options: object,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.layout = TableLayout(partition_by, **layout_options)
        self.data = Folder(spark, f"{self.path}/_data")
        self._folder = Folder(spark, path)
        self._version = TableVersion()
        self._listed: tuple[int, DataFrame] | None = None
        self._own_folders: set[str] = set()
        self._previous_folders: Sequence[str] = ()

    def version(self) -> TableVersion:
        """Return the latest committed version, or version 0 if there is none."""
        # Version numbers are contiguous, so an exponential search finds the latest in a few probes.
        number, step = self._version.number, 1
        while step:
            if self._folder.exists(_version_file_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._version.number:
            self._version = self._load(number)
        return self._version

    def versions(self) -> Iterator[TableVersion]:
        """Iterate over all committed versions, oldest first."""
        return map(self._load, range(1, self.version().number + 1))

    def exists(self) -> bool:
        return self.version().number > 0

    def partitions(self) -> set[Day]:
        """Return the non-empty partitions, with None representing the null partition."""
        return {parse_partition_date(folder) for folder in self.version().folders}

    def roomy_partitions(self, partitions: Collection[Day]) -> set[Day]:
        """Return the given partitions that have capacity for another file and can be rewritten without a shuffle.

        Always empty for a clustered table, whose file key ranges must not overlap.
        """
        if self.layout.cluster_by:
            return set()
        partition_bytes: Counter[Day] = Counter()
        for folder in self.version().folders:
            if parse_partition_date(folder) in partitions:
                partition_bytes[parse_partition_date(folder)] += self.data.bytes_in(
                    folder
                )
        large_partitions = {
            day
            for day, size in partition_bytes.items()
            if size >= _SIZE_THRESHOLD_BYTES
        }
        file_counts = Counter(
            parse_partition_date(folder_of(file))
            for file in self.read(large_partitions).inputFiles()
        )
        return {
            day
            for day in large_partitions
            if file_counts[day] < _SPARE_FILES + partition_bytes[day] // _FILE_BYTES
        }

    def stays_in_place(self, partitions: Collection[Day]) -> Column | None:
        """Return a predicate for the rows of `read(partitions)` that can be rewritten without a shuffle.

        It matches rows in `roomy_partitions` and rows in files too large to be worth compacting.
        Return None if all rows must be shuffled.
        """
        if self.layout.cluster_by or not self.partitions() & set(partitions):
            return None
        partitions_with_capacity = self.roomy_partitions(partitions)
        return in_dates(self.partition_by, partitions_with_capacity).eqNullSafe(
            True
        ) | has_min_file_size(_SIZE_THRESHOLD_BYTES)

    def read(self, partitions: Collection[Day] | None = None) -> DataFrame:
        """Read the current version. If `partitions` is given, all other partitions are pruned."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"nothing is stored at {self.path} yet")
        is_listing_cached = self._listed and self._listed[0] == version.number
        if partitions is None:
            if not is_listing_cached:
                self._listed = version.number, self.read_folders(version.folders)
            return self._listed[1]
        if not is_listing_cached:
            return self.read_folders(
                [
                    folder
                    for folder in version.folders
                    if parse_partition_date(folder) in partitions
                ]
            )
        return self._listed[1].filter(in_dates(self.partition_by, partitions))

    def read_folders(
        self, folders: Sequence[str], include_retired: bool = False
    ) -> DataFrame:
        """Read the given data folders, skipping replaced files unless `include_retired` is set."""
        schema = self._version.schema
        retired_files = () if include_retired else self._version.retired
        if not folders:
            return create_literal_df(self.spark, [], schema)
        if (
            bucketed_df := self.layout.read_buckets(
                self.data.within(folders[0]), schema
            )
        ) is not None:
            return bucketed_df
        # Spark would otherwise start one listing task per folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        reader = self.spark.read.schema(schema).option("basePath", self.data.path)
        with default_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            df = reader.parquet(*[f"{self.data.path}/{folder}" for folder in folders])
        return (df.filter(~is_in_files(retired_files)) if retired_files else df).select(
            *schema.names
        )

    def replace(
        self,
        df: DataFrame,
        notes: VersionMetadata | None = None,
        watch: Observer | None = None,
        is_copy: bool = False,
    ) -> None:
        """Overwrite the table with `df`. Set `is_copy` to skip the shuffle when copying a table with this layout."""
        if is_copy:
            with default_settings(df.sparkSession, _FILE_PER_TASK_SETTINGS):
                self._publish(
                    self.version(),
                    df.schema,
                    self._write(df, watch, is_dealt=True),
                    notes,
                )
        else:
            self._publish(self.version(), df.schema, self._write(df, watch), notes)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Day],
        notes: VersionMetadata | None = None,
        patch: FilePatch | None = None,
        passthrough_rows: DataFrame | None = None,
    ) -> None:
        """Overwrite `partitions` with `df`, dropping any left empty. Other partitions change only through `patch`.

        `passthrough_rows` are additional rows that are written without a shuffle; see `stays_in_place`.
        """
        base_version = self.version()
        retired_paths = set(patch.retired if patch else ())
        if passthrough_rows is None:
            new_folders = self._write(df) if partitions else []
        else:
            new_folders = self._write(
                self.layout.dealt(df).unionByName(passthrough_rows), is_dealt=True
            )
        if unexpected_partitions := {
            parse_partition_date(folder) for folder in new_folders
        } - set(partitions):
            raise ValueError(
                f"rows for partitions that are not being replaced: {sorted(map(str, unexpected_partitions))}"
            )
        new_folders += self._write(patch.rows, is_dealt=True) if patch else []
        retained_folders = [
            folder
            for folder in base_version.folders
            if parse_partition_date(folder) not in partitions
            and folder not in retired_paths
        ]
        self._publish(
            base_version,
            base_version.schema or df.schema,
            retained_folders + new_folders,
            notes,
            retired_paths,
        )

    def append(self, df: DataFrame, notes: VersionMetadata | None = None) -> None:
        """Append rows. Every 8th write also compacts the previous 7, every 64th the previous 63, and so on.

        After n appends, the table has about log n folders and each row has been copied about log n times.
        """
        if self.layout.bucket_by:
            raise ValueError("a bucketed table can only be replaced whole")
        base_version, compaction_span = self.version(), 1
        while (base_version.number + 1) % (
            compaction_span * _COMPACTION_WRITE_THRESHOLD
        ) == 0:
            compaction_span *= _COMPACTION_WRITE_THRESHOLD
        folders_to_compact = [
            folder
            for folder in base_version.folders
            if _parse_write_number(folder) > base_version.number + 1 - compaction_span
        ]
        new_folders = self._write(
            self.read_folders(folders_to_compact).unionByName(df)
            if folders_to_compact
            else df
        )
        retained_folders = sorted(set(base_version.folders) - set(folders_to_compact))
        self._publish(
            base_version,
            base_version.schema or df.schema,
            retained_folders + new_folders,
            notes,
        )

    def discard_own_leftovers(self) -> None:
        """Delete folders written by this instance that neither of the last two versions references.

        Jobs that write repeatedly call this to avoid accumulating stale copies. Their readers must then
        finish within the interval between two writes. Data written by other runs is never deleted.
        """
        stale_folders = self._own_folders - {
            *self.version().folders,
            *self._previous_folders,
        }
        for folder in stale_folders:
            self.data.remove(folder)
        self._own_folders -= stale_folders

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the current version, for a retention job to expire.

        The result includes in-progress writes, so call this only while no job is writing.
        """
        active_folders = set(self.version().folders)
        write_folders = [
            name for name in self.data.names_in() if name.startswith("write=")
        ]
        all_folders = [
            folder
            for write_folder in write_folders
            for folder in self._data_folders(write_folder) or [write_folder]
        ]
        return [
            f"{self.data.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _load(self, number: int) -> TableVersion:
        manifest = json.loads(self._folder.read_text(_version_file_path(number)))
        return TableVersion(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def _write(
        self, df: DataFrame, watch: Observer | None = None, is_dealt: bool = False
    ) -> list[str]:
        """Write `df` to a new, uncommitted folder and return the data folders created."""
        write_folder = f"write={self._version.number + 1}-{uuid4().hex}"
        with small_tasks(
            df.sparkSession, self.layout.buckets or estimate_shuffle_partitions(df)
        ):
            self.layout.write(df, f"{self.data.path}/{write_folder}", watch, is_dealt)
        new_folders = self._data_folders(write_folder)
        self._own_folders.update(new_folders)
        return new_folders

    def _data_folders(self, write_folder: str) -> list[str]:
        if not self.partition_by:
            return [write_folder]
        names = self.data.names_in(write_folder)
        return [
            f"{write_folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _publish(
        self,
        base_version: TableVersion,
        schema: StructType,
        folders: list[str],
        notes: VersionMetadata | None,
        retired_paths: Collection[str] = (),
    ) -> None:
        retired_files = sorted(
            file
            for file in {*base_version.retired, *retired_paths}
            if folder_of(file) in folders
        )
        version = TableVersion(
            base_version.number + 1,
            schema,
            folders,
            {**base_version.notes, **(notes or {})},
            retired_files,
        )
        manifest = {**vars(version), "schema": schema.jsonValue()}
        self._folder.create_text(
            _version_file_path(version.number), json.dumps(manifest)
        )
        self._previous_folders, self._version = self._version.folders, version


def parse_partition_date(folder: str) -> Day:
    """Parse the date from a partition folder path, returning None for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _parse_write_number(folder: str) -> int:
    return int(folder.removeprefix("write=").partition("-")[0])


def _version_file_path(number: int) -> str:
    return f"_published/{number:010d}.json"
