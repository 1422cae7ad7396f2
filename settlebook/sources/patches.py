"""File-level copy-on-write merges for large date partitions of a clustered table.

The files in such a partition cover disjoint cluster key ranges, so the cluster key identifies both the file that
contains an existing row and the target file for a new row. Each affected file is rewritten by its own task, which
keeps the ranges disjoint. The old file is then retired, and readers skip it.

A partition is rewritten in full when that costs about the same or repairs its layout. This also limits the buildup
of obsolete files: a partition never has more than one retired file for every two active files.
"""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlebook.functions.dates import in_dates
from settlebook.operators.groups import as_of_join
from settlebook.scratch import materialize
from settlebook.sources.layout import (
    TableLayout,
    FilePatch,
    folder_of,
    is_in_files,
    relative_file_path,
)
from settlebook.sources.tables import Day, Table, parse_partition_date

# With fewer files, rewriting the partition is faster than reading their key ranges.
MIN_FILES_TO_PATCH = 4

# Rewrite the whole partition if a file would exceed this multiple of the median row count per file.
_MAX_GROWTH_FACTOR = 2


def get_file_key_ranges(table: Table, df: DataFrame | None = None) -> DataFrame:
    """Return the partition date, `row_count`, `first_key` and `last_key` for each `file` of a clustered table.

    If given, `df` must be read from the table and is used instead of a full scan. `overlaps` flags a file whose
    range overlaps that of an earlier file in its partition, forcing readers of those keys to open both.
    Clustered writes never produce overlaps; rewriting the partition removes any left by other writes.
    """
    partition_col = table.partition_by
    cluster_key = F.struct(*table.layout.cluster_by)
    by_file = (table.read() if df is None else df).groupBy(
        partition_col, relative_file_path().alias("file")
    )
    ranges = by_file.agg(
        F.count("*").alias("row_count"),
        F.min(cluster_key).alias("first_key"),
        F.max(cluster_key).alias("last_key"),
    )
    preceding_window = (
        Window.partitionBy(partition_col)
        .orderBy("first_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = F.max("last_key").over(preceding_window) >= F.col("first_key")
    return ranges.withColumn("overlaps", F.coalesce(has_overlap, F.lit(False)))


def plan_patch(
    table: Table, target_df: DataFrame, changes: DataFrame, key: str
) -> FilePatch | None:
    """Plan file rewrites for the partitions of `target_df` that need no full rewrite. Return None if none qualify.

    `changes` has the `key` column plus `old` and `new` structs, both with the partition and cluster columns.
    Planning reads only those columns from large partitions, and starts no Spark job if all partitions are small.
    """
    layout = table.layout
    partition_col = table.partition_by
    candidate_days = _get_candidate_days(target_df) if layout.cluster_by else set()
    if not candidate_days:
        return None
    ranges = materialize(
        get_file_key_ranges(
            table, target_df.filter(in_dates(partition_col, candidate_days))
        )
    )
    file_stats = materialize(
        ranges.join(
            _row_deltas_by_file(changes, ranges, layout, candidate_days), "file", "left"
        )
    )
    days = _select_days_to_patch(table, file_stats)
    if not days:
        return None

    file_stats = file_stats.filter(in_dates(partition_col, days))
    is_affected = dict(file_stats.select("file", F.isnotnull("gain")).collect())
    affected_files = sorted(file for file in is_affected if is_affected[file])
    retired_folders = set(map(folder_of, affected_files)) - {
        folder_of(file) for file in is_affected if not is_affected[file]
    }
    task_id = F.row_number().over(Window.orderBy("file")) - 1
    file_tasks = materialize(
        file_stats.dropna(subset="gain").select("file", task_id.alias("task"))
    )

    row_struct = F.struct(*target_df.columns).alias("new")
    existing_rows = target_df.filter(is_in_files(affected_files)).select(
        key, row_struct, relative_file_path().alias("file")
    )
    unchanged_rows = existing_rows.join(changes.select(key), key, "left_anti")
    upserted_rows = _assign_files(
        _get_cluster_positions(changes, "new", layout, days), ranges, partition_col
    ).select(*unchanged_rows.columns)
    output_rows = (
        unchanged_rows.unionByName(upserted_rows)
        .join(file_tasks, "file")
        .repartitionById(len(affected_files), "task")
    )
    return FilePatch(
        days, [*affected_files, *sorted(retired_folders)], output_rows.select("new.*")
    )


def _get_candidate_days(target_df: DataFrame) -> set[Day]:
    file_counts = Counter(
        parse_partition_date(folder_of(file)) for file in target_df.inputFiles()
    )
    return {day for day, count in file_counts.items() if count >= MIN_FILES_TO_PATCH}


def _get_cluster_positions(
    changes: DataFrame, side: str, layout: TableLayout, days: Collection[Day]
) -> DataFrame:
    """Filter to changes whose `side` struct falls in `days`, adding its partition date and cluster key (`place`)."""
    row = F.col(side)
    partition_col = layout.partition_by
    cluster_key = F.struct(*[row[name].alias(name) for name in layout.cluster_by])
    return (
        changes.filter(row.isNotNull())
        .withColumns({partition_col: row[partition_col], "place": cluster_key})
        .filter(in_dates(partition_col, days))
    )


def _assign_files(
    positions: DataFrame, ranges: DataFrame, partition_col: str
) -> DataFrame:
    """Assign each row to the last `file` in its partition starting at or before its cluster key, else the first."""
    is_first = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy("first_key")) == 1
    )
    lower_bounds = ranges.select(
        partition_col, "file", F.when(~is_first, F.col("first_key")).alias("start")
    )
    return as_of_join(positions, lower_bounds, [partition_col], "place", "start")


def _row_deltas_by_file(
    changes: DataFrame, ranges: DataFrame, layout: TableLayout, days: Collection[Day]
) -> DataFrame:
    """Return the net change in row count (`gain`) for each affected `file`."""
    removed_rows = _get_cluster_positions(changes, "old", layout, days).withColumn(
        "gain", F.lit(-1)
    )
    added_rows = _get_cluster_positions(changes, "new", layout, days).withColumn(
        "gain", F.lit(1)
    )
    row_deltas = removed_rows.unionByName(added_rows).select(
        layout.partition_by, "place", "gain"
    )
    return (
        _assign_files(row_deltas, ranges, layout.partition_by)
        .groupBy("file")
        .agg(F.sum("gain").alias("gain"))
    )


def _select_days_to_patch(table: Table, file_stats: DataFrame) -> frozenset[Day]:
    """Return partitions whose files stay disjoint and balanced, with at most one retired file per two active ones."""
    is_balanced = F.max(
        F.col("row_count") + F.col("gain")
    ) <= _MAX_GROWTH_FACTOR * F.median("row_count")
    partition_stats = file_stats.groupBy(table.partition_by).agg(
        is_balanced & ~F.max("overlaps"), F.count("*"), F.count("gain")
    )
    retired_counts = Counter(
        parse_partition_date(folder_of(file)) for file in table.version().retired
    )
    return frozenset(
        day
        for day, has_valid_layout, active_count, affected_count in partition_stats.collect()
        if has_valid_layout
        and 2 * (retired_counts[day] + affected_count) <= active_count
    )
