"""Cast to a declared schema without dropping rows, and count nulls in required columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from settlebook.functions.text import parse_text
from settlebook.schemas import required_columns


def safe_cast(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in `schema` to their declared types; other columns pass through.

    Values that cannot be cast become null, and no rows are dropped. Strings are parsed strictly,
    so "129.90" is not a valid integer amount in cents. Columns that already have the target type
    are left unchanged to preserve predicate pushdown.
    """
    source_types = {field.name: field.dataType for field in df.schema.fields}
    cast_exprs = {}
    for field in schema.fields:
        if source_types[field.name].simpleString() == field.dataType.simpleString():
            continue
        column = F.col(field.name)
        is_string = isinstance(source_types[field.name], StringType)
        cast_exprs[field.name] = (
            parse_text(column, field.dataType)
            if is_string
            else column.try_cast(field.dataType)
        )
    return df.withColumns(cast_exprs) if cast_exprs else df


def count_missing_required(df: DataFrame, schema: StructType) -> DataFrame:
    """Count nulls in a single scan, returning one (`column_name`, `null_rows`) row per required column."""
    null_counts = [
        F.count_if(F.col(name).isNull()).alias(name)
        for name in required_columns(schema)
    ]
    return df.agg(*null_counts).unpivot([], None, "column_name", "null_rows")
