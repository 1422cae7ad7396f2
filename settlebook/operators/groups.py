"""Skew-aware group totals, running sums and forward fills.

A window function processes each group in a single task. This is fastest for regular groups but
does not scale under skew, such as a merchant with a third of all rows. `apply_per_group` therefore
uses two paths: plain windows for regular groups, and range partitioning for large groups, which
splits them into ordered slices processed in parallel. Both paths are exact and give the same results.

Aggregates of large groups are materialized before being joined back, so Spark has size statistics.
It broadcasts them when they are small, and otherwise splits the skewed partitions in a shuffle join.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlebook.operators.frames import join_null_safe
from settlebook.scratch import materialize

# Session config key for the maximum number of rows per group that a single task should process.
MAX_GROUP_ROWS_SETTING = "spark.settlebook.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

# Group sizes are estimated by sampling. This is the expected sample size for a group at the row limit.
_SAMPLED_ROWS_AT_LIMIT = 1000

OrderBy = Sequence[Column | str]
NamedColumns = Mapping[str, Column]


class WindowGroups:
    """Per-group operations implemented with window functions."""

    def __init__(self, keys: Sequence[str], slice_by: OrderBy = ()) -> None:
        self.keys = list(keys)
        self.slice_by = list(slice_by)

    def ignoring_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows if it improves performance. Use only when duplicates cannot affect the result."""
        return df

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        group_window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: agg_expr.over(group_window) for name, agg_expr in aggregates.items()}
        )

    def running(
        self,
        df: DataFrame,
        order_by: OrderBy,
        sums: NamedColumns | None = None,
        previous: NamedColumns | None = None,
    ) -> DataFrame:
        """Add running sums and previous values within each group, ordered by `order_by`.

        Expressions in `sums` are summed up to and including the current row. Expressions in
        `previous` return the last non-null value before the current row.
        """
        ordered_window = Window.partitionBy(*self.keys).orderBy(*order_by)
        cumulative_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: F.sum(value).over(cumulative_window)
                for name, value in (sums or {}).items()
            }
            | {
                name: F.last(value, True).over(preceding_window)
                for name, value in (previous or {}).items()
            }
        )


class SlicedGroups(WindowGroups):
    """Per-group operations for groups that are too large for a single task.

    Rows with equal sort keys go to the same slice (range partition), so sort keys should be nearly unique.
    The driver holds a sample of the sort key values. If these can be large, pass a coarser key as `slice_by`.
    """

    def ignoring_copies(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        agg_exprs = [agg_expr.alias(name) for name, agg_expr in aggregates.items()]
        return join_null_safe(
            df, materialize(df.groupBy(*self.keys).agg(*agg_exprs)), self.keys, "left"
        )

    def running(
        self,
        df: DataFrame,
        order_by: OrderBy,
        sums: NamedColumns | None = None,
        previous: NamedColumns | None = None,
    ) -> DataFrame:
        sums, previous = sums or {}, previous or {}
        sort_cols = [*self.keys, *order_by]
        # Range boundaries are sampled. Materialize so both reads below see the same slices.
        sliced_df = materialize(
            df.repartitionByRange(*self.keys, *(self.slice_by or order_by))
            .sortWithinPartitions(*sort_cols)
            .withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_place": F.monotonically_increasing_id(),
                }
            )
        )
        slice_keys = [*self.keys, "_slice"]
        initial_values_df = materialize(self._openings(sliced_df, sums, previous))
        slice_results_df = WindowGroups(slice_keys).running(
            sliced_df, ["_place"], sums, previous
        )

        def add_slice_offset(name: str) -> Column:
            return F.coalesce(
                F.col(name) + F.col(f"_opening_{name}"), name, f"_opening_{name}"
            )

        return (
            join_null_safe(slice_results_df, initial_values_df, slice_keys, "left")
            .withColumns(
                {name: add_slice_offset(name) for name in sums}
                | {name: F.coalesce(name, f"_opening_{name}") for name in previous}
            )
            .select(*df.columns, *sums, *previous)
        )

    def _openings(
        self, sliced_df: DataFrame, sums: NamedColumns, previous: NamedColumns
    ) -> DataFrame:
        """Return the sums and last non-null values of all preceding slices, with one row per group and slice."""
        slice_aggregates_df = sliced_df.groupBy(*self.keys, "_slice").agg(
            *[F.sum(value).alias(name) for name, value in sums.items()],
            *[
                F.max_by(value, F.when(value.isNotNull(), F.col("_place"))).alias(name)
                for name, value in previous.items()
            ],
        )
        preceding_window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        return slice_aggregates_df.select(
            *self.keys,
            "_slice",
            *[
                F.sum(name).over(preceding_window).alias(f"_opening_{name}")
                for name in sums
            ],
            *[
                F.last(name, True).over(preceding_window).alias(f"_opening_{name}")
                for name in previous
            ],
        )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, WindowGroups], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform(df, groups)` using `SlicedGroups` for large groups and `WindowGroups` for the rest.

    Detecting large groups requires a scan of the key columns. If `df` is expensive to compute, pass
    a cheaper DataFrame with similar row counts per key as `sized_by`. The estimate only selects
    the execution path, so an inaccurate one affects performance but not correctness.
    """
    skewed_keys_df = _find_large_groups(df if sized_by is None else sized_by, keys)
    if skewed_keys_df is None:
        return transform(df, WindowGroups(keys))
    regular_df = transform(
        join_null_safe(df, skewed_keys_df, keys, "left_anti"), WindowGroups(keys)
    )
    skewed_df = transform(
        materialize(join_null_safe(df, skewed_keys_df, keys, "left_semi")),
        SlicedGroups(keys),
    )
    return regular_df.unionByName(skewed_df)


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Perform an "inner", "left" or "right" join of `df` to `lookup_df`, which has at most one row per key.

    Skewed keys are joined separately, so Spark can broadcast their lookup rows or split their partitions.
    All other rows use a regular join, which reuses any existing partitioning.
    `sized_by` works as in `apply_per_group` and must contain only keys present in `df`.
    """
    skewed_keys_df = _find_large_groups(df if sized_by is None else sized_by, [key])
    if skewed_keys_df is None:
        return df.join(lookup_df, key, how)
    regular_df = df.join(skewed_keys_df, key, "left_anti").join(
        lookup_df.join(skewed_keys_df, key, "left_anti"), key, how
    )
    skewed_lookup_df = materialize(lookup_df.join(skewed_keys_df, key, "left_semi"))
    skewed_df = df.join(skewed_keys_df, key, "left_semi").join(
        skewed_lookup_df, key, "left" if how == "left" else "inner"
    )
    return regular_df.unionByName(skewed_df)


def _find_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    max_group_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    sample_fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_group_rows)
    sample_counts_df = (
        df.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    large_groups_df = sample_counts_df.filter(
        F.col("_rows") > max_group_rows * sample_fraction
    )
    return (
        None
        if large_groups_df.isEmpty()
        else materialize(large_groups_df.select(*keys))
    )


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Adds the right side's columns other than the keys and timestamp, with nulls for unmatched
    left rows. Right rows with a null timestamp sort first. Both sides are unioned, sorted per key
    and forward filled, which avoids the fan-out of a range join.
    """
    value_cols = [
        column for column in right_df.columns if column not in (*keys, right_time_col)
    ]
    timeline_df = left_df.withColumn("_at", F.col(left_time_col)).unionByName(
        right_df.select(
            *keys,
            F.col(right_time_col).alias("_at"),
            F.struct(*value_cols).alias("_value"),
        ),
        allowMissingColumns=True,
    )

    def forward_fill_matches(df: DataFrame, groups: WindowGroups) -> DataFrame:
        is_left = F.col("_value").isNull()
        filled_df = groups.running(
            df, ["_at", is_left], previous={"_match": F.col("_value")}
        )
        return filled_df.filter(is_left).select(*left_df.columns, "_match.*")

    return apply_per_group(timeline_df, keys, forward_fill_matches)
