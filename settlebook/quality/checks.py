"""Generic data quality checks that return a table's violations. An empty result means a pass.

Nulls fail only the null check, so the same defect is not reported more than once.
"""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlebook.functions.dates import (
    timestamp_literal,
    micros_between,
    micros_to_seconds,
)
from settlebook.operators.frames import calendar_days
from settlebook.operators.membership import bloom_semi_join
from settlebook.operators.merge import row_fingerprint

WARN_AFTER = timedelta(hours=6)
ERROR_AFTER = timedelta(hours=24)


def is_out_of_range(
    value: Column,
    minimum: object = None,
    maximum: object = None,
    exclusive: bool = False,
) -> Column:
    """Return whether a value violates either optional bound. Bounds are inclusive unless `exclusive` is set."""
    out_of_range = F.lit(False)
    if minimum is not None:
        out_of_range |= value <= minimum if exclusive else value < minimum
    if maximum is not None:
        out_of_range |= value >= maximum if exclusive else value > maximum
    return out_of_range


def has_wrong_sign() -> Column:
    """Return whether a report row's revenue sign contradicts its status. A zero refund is valid."""
    status = F.col("status")
    revenue = F.col("revenue_impact")
    return ((status == "captured") & (revenue <= 0)) | (
        status.isin("refunded", "chargeback") & (revenue > 0)
    )


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated `key_value`; `n_versions` is 1 if its rows are exact duplicates.

    Counts the key column alone, then filters to rows with duplicate keys within each partition and
    compares them by SHA-256 hash, so full rows are never shuffled.
    """
    key_counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("_copies"))
    )
    candidates_df = bloom_semi_join(
        df, key_counts_df.filter(F.col("_copies") > 1), column
    ).filter(F.col(column).isNotNull())
    versions_df = candidates_df.groupBy(
        F.col(column).alias("key_value"), row_fingerprint(df)
    ).count()
    key_stats_df = versions_df.groupBy("key_value").agg(
        F.sum("count").alias("n_records"), F.count("*").alias("n_versions")
    )
    return key_stats_df.filter(F.col("n_records") > 1)


def find_null_cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per null value in `columns`, with its `id_columns` and `column_name`."""
    null_column_names = F.array(*[F.when(F.isnull(name), name) for name in columns])
    return df.select(
        *id_columns, F.explode(null_column_names).alias("column_name")
    ).filter(F.isnotnull("column_name"))


def find_unexpected_values(
    df: DataFrame, column: str, accepted_values: Collection[object]
) -> DataFrame:
    """Return each `found_value` not in `accepted_values`, with its row count in `n_records`."""
    invalid_df = df.filter(~F.col(column).isin(*accepted_values))
    return invalid_df.groupBy(F.col(column).alias("found_value")).agg(
        F.count("*").alias("n_records")
    )


def find_out_of_range_rows(
    df: DataFrame,
    column: str,
    minimum: object = None,
    maximum: object = None,
    exclusive: bool = False,
) -> DataFrame:
    """Return the rows where `column` violates either optional bound."""
    return df.filter(is_out_of_range(F.col(column), minimum, maximum, exclusive))


def row_count_verdict(
    df: DataFrame, minimum: int | None = None, maximum: int | None = None
) -> DataFrame:
    """Return one row with the table's `row_count` and whether it is within the inclusive bounds (`passed`)."""
    count_df = df.agg(F.count("*").alias("row_count"))
    return count_df.withColumn(
        "passed", ~is_out_of_range(F.col("row_count"), minimum, maximum)
    )


def find_wrong_revenue_signs(report_df: DataFrame) -> DataFrame:
    """Return the report rows whose revenue sign contradicts their status."""
    return report_df.filter(has_wrong_sign()).select(
        "transaction_id", "status", "amount_brl", "revenue_impact"
    )


def check_daily_row_counts(
    df: DataFrame,
    date_column: str,
    start_date: date,
    end_date: date,
    lookback_weeks: int = 4,
    tolerance: float = 0.5,
) -> DataFrame:
    """Compare each day's row count with the mean for the same weekday over the preceding `lookback_weeks`.

    `verdict` is "empty" if there are no rows, "low" or "high" outside the relative tolerance, and "ok" otherwise.
    """
    calendar_df = calendar_days(
        df.sparkSession,
        start_date - timedelta(weeks=lookback_weeks),
        end_date,
        "calendar_day",
    )
    daily_counts_df = df.groupBy(F.col(date_column).alias("calendar_day")).agg(
        F.count("*").alias("rows")
    )
    weekday_window = (
        Window.partitionBy(F.weekday("calendar_day"))
        .orderBy("calendar_day")
        .rowsBetween(-lookback_weeks, -1)
    )
    actual = F.col("row_count")
    expected = F.col("expected")
    status = (
        F.when(actual < 1, "empty")
        .when(actual < expected * (1 - tolerance), "low")
        .when(actual > expected * (1 + tolerance), "high")
        .otherwise("ok")
    )
    return (
        calendar_df.join(daily_counts_df, "calendar_day", "left")
        .select("calendar_day", F.coalesce("rows", F.lit(0)).alias("row_count"))
        .withColumn("expected", F.avg(actual).over(weekday_window))
        .filter(F.col("calendar_day") >= start_date)
        .withColumn("verdict", status)
    )


def check_freshness(
    df: DataFrame,
    column: str,
    checked_at: Sequence[datetime],
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the age of the latest `column` value at each check time, with status "pass", "warn" or "error".

    The status is "error" if the table is empty or the column is entirely null.
    """
    latest_df = df.agg(F.max(column).alias("max_loaded_at"))
    check_times = F.array(*[timestamp_literal(timestamp) for timestamp in checked_at])
    age = F.col("age_seconds")
    status = (
        F.when(age.isNull() | (age > error_after.total_seconds()), "error")
        .when(age > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    return (
        latest_df.select(F.explode(check_times).alias("checked_at"), "max_loaded_at")
        .withColumn(
            "age_seconds",
            micros_to_seconds(
                micros_between(F.col("max_loaded_at"), F.col("checked_at"))
            ),
        )
        .withColumn("status", status)
    )
