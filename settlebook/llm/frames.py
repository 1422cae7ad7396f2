"""DataFrame helpers for expanding structs into columns and fingerprinting rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.operators.frames import unique_column_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row. A plain projection would be re-evaluated for each
    filter on its fields that the optimiser pushes down.
    """
    fields = df.select(struct).schema[0].dataType.names
    temp_names = [unique_column_name(df, field) for field in fields]
    expanded = df.select("*", F.inline(F.array(struct)).alias(*temp_names))
    return expanded.drop(*fields).withColumnsRenamed(dict(zip(temp_names, fields)))


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to make collisions unlikely across trillions of values."""
    return F.struct(
        *[F.xxhash64(F.lit(seed), *columns).alias(f"half_{seed}") for seed in (0, 1)]
    )
