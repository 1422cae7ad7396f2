"""Parse CSV deliveries into typed records and report validation errors.

A delivery is a DataFrame of `file_name`, `line_no` and `line_text`. Line 1 of a file is its
header, empty lines are skipped and a record never spans lines, so file splits can be parsed
independently.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from settlebook.functions.text import csv_fields, is_quoted_soundly
from settlebook.operators.casting import safe_cast
from settlebook.scratch import materialize
from settlebook.sources.extracts import Feed

LINE_KEY = ("file_name", "line_no")


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files under `path` as a delivery; `file_name` is a file's full path.

    Large files are read in parallel blocks. A line's number is its position in its block plus the
    line count of the file's preceding blocks. The lines are materialized first, because a second
    scan may use different block boundaries if executors have been added or removed.
    """
    raw_lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    lines = materialize(raw_lines)
    blocks = lines.groupBy("file_name", "block").agg(
        F.min("place").alias("first_place"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offset = cumulative_lines - F.col("lines") - F.col("first_place") + 1
    block_offsets = materialize(
        blocks.select("file_name", "block", offset.alias("shift"))
    )
    return lines.join(block_offsets, ["file_name", "block"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line_text"
    )


def is_header_line() -> Column:
    return (F.col("line_no") == 1) & (F.col("line_text") != "")


def parse_text_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each data line into the feed's columns as unquoted strings, with a `well_formed` flag.

    For feeds read by header name, files without a valid header produce no rows.
    """
    records = _with_fields(
        lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
    )
    columns = feed.schema.names
    if feed.read_by_header:
        headers = (
            _parse_headers(lines, feed)
            .filter("usable")
            .select("file_name", "width", "positions")
        )
        # Materialize the headers so Spark knows they are small enough to broadcast, avoiding a shuffle.
        records = records.join(materialize(headers), "file_name")
        field_count, positions = F.col("width"), [
            F.col("positions")[i] for i in range(len(columns))
        ]
    else:
        field_count, positions = len(columns), range(len(columns))
    well_formed = F.col("is_sound") & (F.size("fields") == field_count)
    values = [
        F.get("fields", position).alias(name)
        for name, position in zip(columns, positions)
    ]
    return records.select(
        *LINE_KEY, "line_text", well_formed.alias("well_formed"), *values
    )


def parse_typed_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the well-formed records cast to the feed's schema. Values that fail to cast become null."""
    records = parse_text_records(lines, feed).filter("well_formed")
    return safe_cast(records, feed.schema).select(*LINE_KEY, *feed.schema.names)


def validate_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse and cast each data line, setting `reason` to its first validation error, or null if valid.

    The reasons are "malformed" (encoding, quoting or field count), "missing" and "type".
    For the last two, `column_name` is the first failing column. `empty_required` counts the
    empty required fields. Only invalid lines keep their `line_text`.
    """
    # Array columns are always valid: any string can be split, and an empty field becomes an empty array.
    scalars = [
        field
        for field in feed.schema.fields
        if not isinstance(field.dataType, ArrayType)
    ]
    records = parse_text_records(lines, feed).withColumns(
        {f"_empty_{f.name}": F.isnull(f.name) for f in scalars}
    )
    is_missing = {
        field.name: F.col(f"_empty_{field.name}")
        for field in scalars
        if not field.nullable
    }
    is_mistyped = {
        field.name: F.isnull(field.name) & ~F.col(f"_empty_{field.name}")
        for field in scalars
        if not isinstance(field.dataType, StringType)
    }
    missing = _first_matching_condition(is_missing)
    mistyped = _first_matching_condition(is_mistyped)
    well_formed = F.col("well_formed")
    reason = (
        F.when(~well_formed, "malformed")
        .when(missing.isNotNull(), "missing")
        .when(mistyped.isNotNull(), "type")
    )
    return safe_cast(records, feed.schema).select(
        *LINE_KEY,
        *feed.schema.names,
        reason.alias("reason"),
        F.when(well_formed, F.coalesce(missing, mistyped)).alias("column_name"),
        F.when(reason.isNotNull(), F.col("line_text")).alias("line_text"),
        sum(
            (well_formed & is_empty).cast("long") for is_empty in is_missing.values()
        ).alias("empty_required"),
    )


def get_invalid_records(validated_records: DataFrame) -> DataFrame:
    """Filter the output of `validate_records` to the rows to quarantine."""
    invalid_records = validated_records.filter(F.col("reason").isNotNull())
    return invalid_records.select(
        *LINE_KEY, "reason", "column_name", "line_text", "empty_required"
    )


def get_rejected_lines(
    lines: DataFrame, validated_records: DataFrame, feed: Feed
) -> DataFrame:
    """Return the lines that cause a file to be rejected: invalid records and invalid headers."""
    invalid_records = get_invalid_records(validated_records)
    if not feed.read_by_header:
        return invalid_records
    invalid_headers = _parse_headers(lines, feed).filter(~F.col("usable"))
    header_rejects = invalid_headers.select(
        *LINE_KEY,
        "line_text",
        F.lit("header").alias("reason"),
        F.lit(0).alias("empty_required"),
    )
    return invalid_records.unionByName(header_rejects, allowMissingColumns=True)


def find_header_problems(lines: DataFrame, feed: Feed) -> DataFrame:
    """Compare each file's header with the schema, returning `column_name` and `problem` per mismatch.

    This is stricter than loading. Names must match exactly, without quotes or padding, and
    appear in schema order unless the feed is read by header name.
    """
    header_line = F.max(F.when(is_header_line(), F.col("line_text")))
    headers = lines.groupBy("file_name").agg(F.split(header_line, ",").alias("names"))
    actual = F.coalesce("names", F.array().cast("array<string>"))
    name = F.col("column_name")
    expected = F.lit(feed.schema.names)
    occurrences = F.size(actual) - F.size(F.array_remove(actual, name))

    problem = (
        F.when(~F.array_contains(expected, name), "unexpected")
        .when(occurrences == 0, "missing")
        .when(occurrences > 1, "repeated")
    )
    if not feed.read_by_header:
        problem = problem.when(
            F.array_position(actual, name) != F.array_position(expected, name), "moved"
        )
    return (
        headers.withColumn("column_name", F.explode(F.array_union(expected, actual)))
        .select("file_name", "column_name", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    line = F.col("line_text")
    is_parseable = F.is_valid_utf8(line) & is_quoted_soundly(line)
    # Passing the fields through a generator stops the optimizer from duplicating the split
    # expression in every downstream filter that references a field.
    parsed = F.struct(csv_fields(line).alias("fields"), is_parseable.alias("is_sound"))
    return lines.select("*", F.inline(F.array(parsed)))


def _parse_headers(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each header into column positions and check that every schema column appears exactly once."""
    headers = _with_fields(lines.filter(is_header_line()))
    actual = F.col("fields")
    expected = F.lit(feed.schema.names)
    all_appear_once = F.forall(
        expected,
        lambda name: F.size(actual) - F.size(F.array_remove(actual, name)) == 1,
    )
    return headers.select(
        *LINE_KEY,
        "line_text",
        (F.col("is_sound") & all_appear_once).alias("usable"),
        F.size("fields").alias("width"),
        F.transform(
            expected, lambda name: F.array_position(actual, name).cast("int") - 1
        ).alias("positions"),
    )


def _first_matching_condition(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
