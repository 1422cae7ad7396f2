"""Ingestion job: overwrite the raw tables from CSV deliveries or from a typed extract."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.operators.frames import union_all
from settlebook.scratch import materialize
from settlebook.session import run_concurrently
from settlebook.sources.deliveries import (
    validate_records,
    find_header_problems,
    is_header_line,
    get_rejected_lines,
)
from settlebook.sources.extracts import FEEDS, Extract, Feed
from settlebook.sources.tables import Table
from settlebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Deliveries = Mapping[str, DataFrame]

_MAX_ERROR_EXAMPLES = 10


@dataclass(frozen=True)
class LoadReport:
    """File and row counts for one feed's load. `null_required` counts empty required fields."""

    table_name: str
    files_loaded: int
    files_refused: int
    row_count: int
    null_required: int


class SourceContractError(ValueError):
    """Raised when the headers of delivered files do not match the declared schema."""


def quarantine_rejects(
    warehouse: Warehouse,
    feed: Feed,
    lines: DataFrame,
    validated_records: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the feed's quarantine table with the rejected lines and return its contents.

    Pass `validated_records`, if available, to avoid parsing the lines again.
    """
    quarantine = warehouse.quarantine[feed.name]
    quarantine.replace(
        get_rejected_lines(
            lines,
            (
                validate_records(lines, feed)
                if validated_records is None
                else validated_records
            ),
            feed,
        )
    )
    return quarantine.read()


def load_feed(warehouse: Warehouse, feed: Feed, lines: DataFrame) -> LoadReport:
    """Overwrite the feed's raw table with the records from the files that pass validation.

    Loading is all-or-nothing per file; the quarantine table records the rejection reasons. Readers
    see the previous table version until the write completes.
    """
    validated_records = materialize(validate_records(lines, feed))
    rejects = quarantine_rejects(warehouse, feed, lines, validated_records)
    file_outcomes = materialize(get_file_outcomes(lines, rejects, feed))
    accepted_records = validated_records.join(
        file_outcomes.filter("refused"), "file_name", "left_anti"
    )
    row_count = _write_and_count(
        warehouse.raw[feed.name], accepted_records.select(*feed.schema.names)
    )

    files_loaded, files_rejected, null_required = file_outcomes.agg(
        F.count_if(~F.col("refused")),
        F.count_if("refused"),
        F.coalesce(F.sum("empty_required"), F.lit(0)),
    ).first()
    log.info("%s: stored %d rows from %d files", feed.name, row_count, files_loaded)
    if files_rejected:
        log.warning(
            "%s: refused %d files; see %s",
            feed.name,
            files_rejected,
            warehouse.quarantine[feed.name].path,
        )
    return LoadReport(feed.name, files_loaded, files_rejected, row_count, null_required)


def load_deliveries(warehouse: Warehouse, deliveries: Deliveries) -> list[LoadReport]:
    """Load all three feeds concurrently. `deliveries` maps each feed name to its CSV lines."""
    loads = [
        partial(load_feed, warehouse, feed, deliveries[feed.name]) for feed in FEEDS
    ]
    return run_concurrently(warehouse.spark, loads)


def store_extract(warehouse: Warehouse, extract: Extract) -> dict[str, int]:
    """Overwrite the raw tables with a typed extract and return the row count per feed."""
    writes = [
        partial(_write_and_count, warehouse.raw[feed.name], extract.table(feed))
        for feed in FEEDS
    ]
    return {
        feed.name: row_count
        for feed, row_count in zip(FEEDS, run_concurrently(warehouse.spark, writes))
    }


def get_file_outcomes(lines: DataFrame, rejects: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per delivered file, with its `refused` flag and `empty_required` field count."""
    is_readable = F.bool_or(is_header_line()) if feed.read_by_header else F.lit(True)
    files = lines.groupBy("file_name").agg(is_readable.alias("readable"))
    rejects_by_file = rejects.groupBy("file_name").agg(
        F.sum("empty_required").alias("empty_required")
    )
    return files.join(rejects_by_file, "file_name", "left").select(
        "file_name",
        (~F.col("readable") | F.col("empty_required").isNotNull()).alias("refused"),
        F.coalesce("empty_required", F.lit(0)).alias("empty_required"),
    )


def find_contract_violations(deliveries: Deliveries) -> DataFrame:
    """Return the header mismatches of all delivered files, tagged with their `feed`."""
    return union_all(
        find_header_problems(deliveries[feed.name], feed).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed in FEEDS
    )


def enforce_source_contract(violations: DataFrame) -> None:
    """Raise `SourceContractError` listing the first few violations, if there are any."""
    examples = violations.orderBy("feed", "file_name", "column_name").take(
        _MAX_ERROR_EXAMPLES
    )
    if examples:
        details = "; ".join(
            f"{row.file_name}: {row.column_name!r} is {row.problem}" for row in examples
        )
        raise SourceContractError(
            f"delivered files differ from the declared columns, such as {details}"
        )


def _write_and_count(table: Table, rows: DataFrame) -> int:
    table.replace(rows)
    return table.read().count()
