"""Metric queries over the revenue report, with configurable grouping and filtering.

Queries with multiple groupings scan the report once. They aggregate at the finest granularity
first, then roll up to coarser levels, recomputing ratios from their additive components.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.dates import GRAINS, period_start
from settlebook.metrics.definitions import (
    ALL_METRICS,
    DIMENSIONS,
    additive_components,
    aggregate_exprs,
    rollup_exprs,
)
from settlebook.operators.frames import create_literal_df


def query_metrics(
    report_df: DataFrame,
    metrics: Sequence[str] = ALL_METRICS,
    by: Sequence[str] = (),
    where: Column | str | None = None,
    grain: str | None = None,
) -> DataFrame:
    """Compute metrics for the rows matching `where`, grouped by the dimensions in `by`.

    If `grain` is set, also group by the transaction date truncated to that grain. The
    `metric_time` column holds the start date of each period.
    """
    if unknown_dimensions := [name for name in by if name not in DIMENSIONS]:
        raise ValueError(
            f"unknown dimensions {unknown_dimensions}; choose from {', '.join(DIMENSIONS)}"
        )
    period_cols = (
        [period_start(F.col("transaction_date"), grain).alias("metric_time")]
        if grain
        else []
    )
    filtered_df = report_df if where is None else report_df.filter(where)
    return filtered_df.groupBy(*by, *period_cols).agg(*aggregate_exprs(metrics))


def compute_subtotals(
    report_df: DataFrame, by: Sequence[str], metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Pre-aggregate the metrics' additive components, grouped by `by`, for later rollups."""
    return query_metrics(report_df, additive_components(metrics), by=by)


def metrics_by_each(
    subtotals_df: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str] = ALL_METRICS,
) -> DataFrame:
    """Roll up the output of `compute_subtotals` to one row per `dimension` and `dimension_value`."""
    string_dims_df = subtotals_df.withColumns(
        {name: F.col(name).cast("string") for name in dimensions}
    )
    unpivoted_df = string_dims_df.unpivot(
        additive_components(metrics), list(dimensions), "dimension", "dimension_value"
    )
    return unpivoted_df.groupBy("dimension", "dimension_value").agg(
        *rollup_exprs(metrics)
    )


def metrics_by_grains(
    report_df: DataFrame,
    grains: Sequence[str] = GRAINS,
    metrics: Sequence[str] = ALL_METRICS,
) -> DataFrame:
    """Compute metrics per `grain` and `metric_time`, omitting periods with no payments."""
    daily_df = compute_subtotals(report_df, ["transaction_date"], metrics)
    return (
        _explode_by_grain(daily_df, "transaction_date", grains)
        .groupBy("grain", "metric_time")
        .agg(*rollup_exprs(metrics))
    )


def metrics_on_spine(
    report_df: DataFrame,
    spine_df: DataFrame,
    grains: Sequence[str],
    metrics: Sequence[str] = ALL_METRICS,
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Compute metrics for every period in the time spine, excluding dates outside the spine.

    For periods with no payments, all metrics (including counts) are null unless `fill` provides a default.
    """
    daily_df = compute_subtotals(report_df, ["transaction_date"], metrics)
    joined_df = spine_df.join(
        daily_df, F.col("date_day") == F.col("transaction_date"), "left"
    )
    period_metrics_df = (
        _explode_by_grain(joined_df, "date_day", grains)
        .groupBy("grain", "metric_time")
        .agg(*rollup_exprs(metrics), F.count("transaction_date").alias("active_days"))
    )

    def fill_empty_periods(name: str) -> Column:
        fill_value = F.lit((fill or {}).get(name)).cast(
            period_metrics_df.schema[name].dataType
        )
        return (
            F.when(F.col("active_days") > 0, F.col(name))
            .otherwise(fill_value)
            .alias(name)
        )

    return period_metrics_df.select(
        "grain", "metric_time", *[fill_empty_periods(name) for name in metrics]
    )


def metrics_cube(
    report_df: DataFrame,
    dimensions: Mapping[str, Column],
    metrics: Sequence[str] = ALL_METRICS,
) -> DataFrame:
    """Compute metrics for every subset of the dimensions.

    `grouping_level` is a bitmask of the omitted dimensions, with the first dimension as the most
    significant bit. It distinguishes subtotals from groups whose dimension value is null.
    """
    group_cols = [column.alias(name) for name, column in dimensions.items()]
    subtotals_df = report_df.groupBy(*group_cols).agg(
        *aggregate_exprs(additive_components(metrics))
    )
    cube_df = subtotals_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("grouping_level"), *rollup_exprs(metrics)
    )
    return cube_df.select("grouping_level", *dimensions, *metrics)


def metrics_for_periods(
    report_df: DataFrame,
    periods: Mapping[str, Column],
    metrics: Sequence[str] = ALL_METRICS,
) -> DataFrame:
    """Return one row of metrics per named `period`. Periods are predicates on `transaction_date` and may overlap."""
    daily_df = compute_subtotals(report_df, ["transaction_date"], metrics)
    matching_periods = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in periods.items()])
    )
    exploded_df = daily_df.select(
        F.explode(matching_periods).alias("period"), *additive_components(metrics)
    )
    all_periods_df = create_literal_df(
        report_df.sparkSession, [[name] for name in periods], "period string"
    )
    return (
        exploded_df.unionByName(all_periods_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(*rollup_exprs(metrics))
    )


def _explode_by_grain(
    daily_df: DataFrame, date_col: str, grains: Sequence[str]
) -> DataFrame:
    """Explode each daily row into one row per grain, with the period start date as `metric_time`."""
    period_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(F.col(date_col), grain).alias("metric_time"),
        )
        for grain in grains
    ]
    return daily_df.select("*", F.inline(F.array(*period_structs)))
