"""Data catalogue of the models, with the type and profile statistics of every column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StructField,
    TimestampType,
)

from settlebook.functions.dates import utc_day
from settlebook.operators.frames import create_literal_df, union_all
from settlebook.plans.runs import MODEL_DEPENDENCIES, read_model
from settlebook.sources.extracts import Extract
from settlebook.sources.warehouse import Warehouse


def store_catalog(warehouse: Warehouse, extract: Extract) -> DataFrame:
    """Profile the built models, replace the stored catalogue with the result and return it."""
    profiles = [
        profile_columns(read_model(warehouse, extract, model)).select(
            F.lit(model).alias("model"), "*"
        )
        for model in MODEL_DEPENDENCIES
    ]
    warehouse.catalog.replace(union_all(profiles).repartition(1))
    return warehouse.catalog.read()


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, exact counts and range, even if `df` is empty.

    Numeric columns get `min_number` and `max_number`; dates and timestamps get `first_day` and `last_day`
    in UTC. All columns share one scan, and value counts are partially aggregated before the shuffle. Each
    value is shuffled in a single encoding, from which its number and date are decoded afterwards.
    """
    fields = list(enumerate(df.schema.fields, 1))
    cells = df.select(
        F.inline(
            F.array(*[_encode_cell(position, field) for position, field in fields])
        )
    )
    value_counts = cells.groupBy(*cells.columns).agg(F.count("*").alias("rows"))
    has_value = F.col("text").isNotNull() | F.col("whole").isNotNull()
    for name, data_type, decode in (
        ("number", "double", _cell_to_number),
        ("day", "date", _cell_to_date),
    ):
        cases = [
            F.when(F.col("column_no") == position, decode(field))
            for position, field in fields
        ]
        value_counts = value_counts.withColumn(name, F.coalesce(*cases).cast(data_type))
    schema_rows = [
        (field.name, position, field.dataType.simpleString())
        for position, field in fields
    ]
    schema_df = create_literal_df(
        df.sparkSession,
        schema_rows,
        "column_name string, column_no int, data_type string",
    )
    stats = value_counts.groupBy("column_no").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(~has_value, F.col("rows"))).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    profiles = schema_df.join(stats, "column_no", "left").select(
        *schema_df.columns, *stats.columns[1:]
    )
    return profiles.fillna(0, ["row_count", "null_count", "distinct_count"])


def _encode_cell(position: int, field: StructField) -> Column:
    """Encode integers, dates and timestamps as `whole` and other types as `text`, preserving distinct values."""
    value = F.col(field.name)
    long_value = F.lit(None)
    string_value = F.lit(None)
    if isinstance(field.dataType, TimestampType):
        long_value = F.unix_micros(value)
    elif isinstance(field.dataType, DateType):
        long_value = F.unix_date(value)
    elif isinstance(field.dataType, IntegralType):
        long_value = value
    else:
        string_value = value
    return F.struct(
        F.lit(position).alias("column_no"),
        long_value.cast("long").alias("whole"),
        string_value.cast("string").alias("text"),
    )


def _cell_to_number(field: StructField) -> Column:
    """Decode an `_encode_cell` value as a double, or null if the field is not numeric."""
    if not isinstance(field.dataType, NumericType):
        return F.lit(None)
    value = F.col("whole" if isinstance(field.dataType, IntegralType) else "text")
    return value.try_cast(field.dataType).cast("double")


def _cell_to_date(field: StructField) -> Column:
    """Decode an `_encode_cell` value as a UTC date, or null if the field is not a date or timestamp."""
    if isinstance(field.dataType, TimestampType):
        return utc_day(F.timestamp_micros("whole"))
    if isinstance(field.dataType, DateType):
        return F.date_from_unix_date(F.col("whole").try_cast("int"))
    return F.lit(None)
