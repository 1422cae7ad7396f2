"""Small helpers for building and joining DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literals, so evaluating it requires no Python workers."""
    fields = (DataType.fromDDL(schema) if isinstance(schema, str) else schema).fields

    def to_typed_literals(row: Sequence[object]) -> list:
        pairs = zip(row, fields, strict=True)
        return [
            F.lit(value).cast(field.dataType.simpleString()).alias(field.name)
            for value, field in pairs
        ]

    single_row_df = spark.range(1, numPartitions=1)
    structs = [F.struct(*to_typed_literals(row)) for row in rows]
    if not structs:
        return single_row_df.select(*to_typed_literals([None] * len(fields))).limit(0)
    return single_row_df.select(F.inline(F.array(*structs)))


def calendar_days(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Return one row per day in the inclusive range, or no rows if `end_date` precedes `start_date`."""
    offsets_df = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(date_col)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `pad` is set, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's join key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        [F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()],
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def prepare_skew_join_lookup(df: DataFrame) -> DataFrame:
    """Rebalance an aggregate for use as the lookup side (one row per key) of a potentially skewed join.

    Adaptive query execution splits skewed partitions only if both sides read directly from a
    shuffle. An aggregate on the join key would reuse its partitioning, so the hint forces a new shuffle.
    """
    return df.hint("rebalance")
