"""Benchmarks of how a table's sort order affects read cost."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.metering import measure_actions
from settlebook.operators.frames import create_literal_df
from settlebook.session import run_concurrently
from settlebook.sources.layout import CLUSTERED_PAGE_ROWS
from settlebook.sources.warehouse import REPORT_CLUSTERING, Warehouse

log = logging.getLogger(__name__)

# The report's sort order within a day, and a baseline that gives no data skipping on merchant or status.
REPORT_SORT_ORDERS = {"clustered": REPORT_CLUSTERING, "plain": ("transaction_id",)}

# Target page count and minimum rows per page, for daily partitions too small for full-size pages.
_PAGES_PER_DAY, _LEAST_PAGE_ROWS = 12, 32


def compare_sort_orders(
    df: DataFrame,
    date_column: str,
    sort_orders: Mapping[str, Sequence[str]],
    filters: Mapping[str, Column],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Write a temporary copy of `df` per sort order, partitioned by `date_column`, and run every filter on each.

    Returns one row per `layout` and `filter_name`, with `stored_rows`, `matched_rows`, the `aggregates` of the
    matched rows, and the measured `rows_read`, `bytes_read` and `seconds`. The copies differ only in sort order.
    They use the standard page size, or a smaller one if an average day would not fill `_PAGES_PER_DAY` pages.
    `df` is scanned several times, so materialize it first if it is expensive.
    """
    spark = df.sparkSession
    scratch = Warehouse.temporary(df.sparkSession)
    avg_rows_per_day = (
        df.groupBy(date_column).count().agg(F.avg("count")).first()[0] or 0
    )
    page_rows = min(
        max(int(avg_rows_per_day / _PAGES_PER_DAY), _LEAST_PAGE_ROWS),
        CLUSTERED_PAGE_ROWS,
    )

    def write_copy(layout: str) -> tuple[DataFrame, int]:
        table = scratch.table(
            layout, date_column, cluster_by=sort_orders[layout], page_rows=page_rows
        )
        table.replace(df)
        return table.read(), table.read().count()

    def build_query(stored: DataFrame, condition: Column) -> DataFrame:
        return stored.filter(condition).agg(
            F.count("*").alias("matched_rows"), *aggregates
        )

    copies = dict(
        zip(
            sort_orders,
            run_concurrently(
                spark, [partial(write_copy, layout) for layout in sort_orders]
            ),
        )
    )
    cases = list(product(sort_orders, filters))
    results = []
    measured = measure_actions(
        spark,
        [build_query(copies[layout][0], filters[name]).first for layout, name in cases],
    )
    for (layout, name), (result_row, usage) in zip(cases, measured):
        cost = usage.rows_read, usage.bytes_read, usage.seconds
        log.info(
            "%s layout, %s filter: read %d rows and %d bytes in %.2f seconds",
            layout,
            name,
            *cost,
        )
        results.append((layout, name, copies[layout][1], *result_row, *cost))
    aggregates_ddl = build_query(df, F.lit(True)).schema.toNullable().toDDL()
    return create_literal_df(
        spark,
        results,
        f"""layout string, filter_name string, stored_rows long, {aggregates_ddl},
            rows_read long, bytes_read long, seconds double""",
    )


def report_filters(merchant_id: str | None, status: str) -> dict[str, Column]:
    """Return the filters that the report is clustered for: "merchant", "status" and "both"."""
    merchant_filter = F.col("merchant_id") == merchant_id
    status_filter = F.col("status") == status
    return {
        "merchant": merchant_filter,
        "status": status_filter,
        "both": merchant_filter & status_filter,
    }
