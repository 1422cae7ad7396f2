"""Key-based upserts into date-partitioned tables."""

from collections.abc import Callable, Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.dates import in_dates
from settlebook.operators.membership import (
    selective_anti_join,
    bloom_semi_join,
    split_anti_join,
)
from settlebook.operators.merge import (
    OnMatch,
    changed_rows,
    compute_row_digests,
    require_same_schema,
    upsert,
)
from settlebook.session import default_settings
from settlebook.sizing import estimate_shuffle_partitions, small_tasks
from settlebook.sources.lookups import try_pushdown_lookup
from settlebook.sources.patches import plan_patch
from settlebook.sources.tables import Day, VersionMetadata, Table

# A merge that updates this many rows, and this fraction of the rows in its partitions, looks up unchanged rows instead.
_MANY_ROWS, _MOST_ROWS = 10_000, 0.6


@dataclass(frozen=True)
class MergeSummary:
    """Row counts for a merge. `days` are the partitions in which a row is added, removed or updated."""

    inserted: int
    updated: int
    days: frozenset[Day]


class MergeKeyError(ValueError):
    """Raised when a delta contains a null or duplicate merge key."""


def merge_into(
    table: Table,
    delta: DataFrame,
    key: str,
    *,
    on_match: OnMatch | None = None,
    old_columns: Collection[str] | None = (),
    within: Collection[Day] | None = None,
    restates_table: bool = False,
    among: DataFrame | None = None,
    keys_are_unique: bool = False,
    digests: Table | None = None,
    before_write: Callable[[DataFrame, MergeSummary], None] | None = None,
    notes: VersionMetadata | None = None,
) -> MergeSummary:
    """Upsert `delta` into `table` by `key`, without deleting any rows.

    Schema mismatches and null or duplicate keys are rejected before anything is written. Only partitions
    with actual changes are rewritten, and a row that moves is removed from its old partition. In a large
    partition of a clustered table, only the affected files are rewritten, provided there are few of them.

    `on_match` selects the row to keep when a key exists on both sides. `before_write` receives the changed
    rows (`old`, `new`) before the table is modified. For existing rows, both callbacks get the partition
    column, the cluster columns and `old_columns` (None for all columns). `notes` are committed with the
    new rows, together with the inserted and updated counts.

    Optional hints reduce the work. `within` lists the only partitions that can contain the keys.
    Set `restates_table` if the delta repeats most of the table, so that it is compared without
    being cached. Set `keys_are_unique` to skip the duplicate check if it has one row per key by construction.
    If a restating delta was filtered with `bloom_semi_join`, pass the same keys as `among` to filter the table too.

    `digests` is a table of row digests, bucketed by the key and shared by merges with the same `old_columns`.
    It allows change detection without reading every column of the target or shuffling it.
    It is rebuilt whenever it is stale, such as after a table rebuild or an interrupted merge.
    """
    if table.exists():
        require_same_schema(table.version().schema, delta.schema)
    if old_columns is not None:
        old_columns = [table.partition_by, *table.layout.cluster_by, *old_columns]

    with ExitStack() as caches:
        if not restates_table and within is None:
            delta = caches.enter_context(cached(delta))
        if not keys_are_unique:
            with small_tasks(delta.sparkSession, estimate_shuffle_partitions(delta)):
                _require_unique_keys(delta, key)
        if not table.exists():
            target_df = delta.limit(0)
        elif restates_table:
            target_df = (
                table.read()
                if among is None
                else bloom_semi_join(table.read(), among, key)
            )
        else:
            target_df = _read_matching_rows(table, delta.select(key), key, within)
        current_digests = (
            _get_current_digests(table, digests, key, old_columns)
            if digests and table.exists()
            else None
        )
        # More partitions than buckets would make Spark reshuffle the bucketed data.
        with small_tasks(
            delta.sparkSession,
            (
                digests.layout.buckets
                if digests
                else estimate_shuffle_partitions(delta, target_df)
            ),
        ):
            changes = caches.enter_context(
                cached(
                    changed_rows(
                        target_df, delta, key, on_match, old_columns, current_digests
                    )
                )
            )
            summary = _summarize_changes(changes, key, table.partition_by)

        if summary.days or notes or not table.exists():
            if before_write is not None:
                before_write(changes, summary)
            counts = {"inserted": summary.inserted, "updated": summary.updated}
            _write_changes(table, changes, key, summary, {**counts, **(notes or {})})
            if current_digests is not None and summary.days:
                new_digests = compute_row_digests(
                    changes.select("new.*"), key, old_columns
                ).repartition(digests.layout.buckets, key)
                digests.replace(
                    upsert(current_digests, new_digests, key), _snapshot_metadata(table)
                )
        return summary


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Partitions lost with an executor are recomputed."""
    # Nothing relies on the cache's partitioning, so adaptive execution may size it to the data.
    with default_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _write_changes(
    table: Table,
    changes: DataFrame,
    key: str,
    summary: MergeSummary,
    notes: VersionMetadata,
) -> None:
    output_rows, days, patch, passthrough_rows = (
        changes.select("new.*"),
        summary.days,
        None,
        None,
    )
    if table.exists():
        target_df = table.read(days)
        if patch := plan_patch(table, target_df, changes, key):
            days -= patch.days
            target_df, output_rows = (
                df.filter(in_dates(table.partition_by, days))
                for df in (target_df, output_rows)
            )
        # A row may move from one of these partitions to a patched one, so anti-join against all changed keys.
        if (
            summary.updated >= _MANY_ROWS
            and summary.updated > _MOST_ROWS * target_df.count()
        ):
            unchanged_rows = selective_anti_join(target_df, changes, key)
        else:
            unchanged_rows, anti_joined_rows = split_anti_join(target_df, changes, key)
            if (can_skip_shuffle := table.stays_in_place(days)) is not None:
                passthrough_rows, _ = split_anti_join(
                    target_df.filter(can_skip_shuffle), changes, key
                )
                unchanged_rows, _ = split_anti_join(
                    target_df.filter(~can_skip_shuffle), changes, key
                )
            output_rows = anti_joined_rows.unionByName(output_rows)
        output_rows = unchanged_rows.unionByName(output_rows)
    table.replace_partitions(output_rows, days, notes, patch, passthrough_rows)


def _require_unique_keys(delta: DataFrame, key: str) -> None:
    # This also materializes the delta if it is cached. Spark then knows its actual size and, if it
    # is small enough, broadcasts its keys instead of shuffling the table.
    duplicate_keys = (
        delta.groupBy(key)
        .agg(F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    count, example = duplicate_keys.agg(F.count("*"), F.max(key)).first()
    if count:
        raise MergeKeyError(
            f"{count} values of {key} are repeated, such as {example!r}"
        )


def _get_current_digests(
    table: Table, digests: Table, key: str, old_columns: Collection[str] | None
) -> DataFrame:
    if digests.version().notes != _snapshot_metadata(table):
        digests.replace(
            compute_row_digests(table.read(), key, old_columns),
            _snapshot_metadata(table),
        )
    return digests.read()


def _snapshot_metadata(table: Table) -> VersionMetadata:
    """Fingerprint the table's contents by hashing its folder names, which suffices because folders are immutable."""
    return {
        "folders": sha256(
            " ".join(sorted(table.version().folders)).encode()
        ).hexdigest()
    }


def _read_matching_rows(
    table: Table, keys: DataFrame, key: str, days: Collection[Day] | None
) -> DataFrame:
    """Read the rows matching `keys`, using row group pruning for small key sets and partition pruning otherwise.

    If `days` is not given, finding the partitions scans only the key column.
    """
    if days is None:
        if (matched_rows := try_pushdown_lookup(table, keys, key)) is not None:
            return matched_rows
        matched_partitions = (
            _filter_by_keys(table.read(), keys, key)
            .select(table.partition_by)
            .distinct()
        )
        days = {day for (day,) in matched_partitions.collect()}
    return _filter_by_keys(table.read(days), keys, key)


def _filter_by_keys(target_df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return bloom_semi_join(target_df, keys, key).join(keys, key, "left_semi")


def _summarize_changes(changes: DataFrame, key: str, day: str) -> MergeSummary:
    def collect_partition_dates(row: Column) -> Column:
        return F.collect_set(F.when(row.isNotNull(), F.struct(row[day].alias("day"))))

    old, new = F.col("old"), F.col("new")
    summary = changes.agg(
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_if(old.isNull()).alias("inserted"),
        F.count_if(old.isNotNull()).alias("updated"),
        F.array_union(collect_partition_dates(old), collect_partition_dates(new)).alias(
            "days"
        ),
    ).first()
    if summary.null_keys:
        raise MergeKeyError(f"{summary.null_keys} values of {key} are null")
    return MergeSummary(
        summary.inserted,
        summary.updated,
        frozenset(entry.day for entry in summary.days),
    )
