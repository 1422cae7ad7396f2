"""Comparing and merging keyed rows."""

from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from settlebook.operators.membership import KEY_HASH, probably_among

# Given the stored row and the offered row as structs, the row to keep.
OnMatch = Callable[[Column, Column], Column]

# JSON that loses nothing: nulls are written, and instants to the microsecond.
_EXACT_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# One sum counts the rows of two tables: those of the first count 1, and those of the second this much.
_AFTER = 1 << 31

# Among a trillion rows, two share this many bytes of their identity with a chance of about 1e-15.
_IDENTITY_BYTES = 16


class SchemaChange(NamedTuple):
    """A column, and whether it was "added", "removed" or "retyped"."""

    column_name: str
    change: str


class SchemaChangeError(ValueError):
    """Rows offered to a table do not have its columns and types."""

    def __init__(self, changes: list[SchemaChange]) -> None:
        self.changes = changes
        super().__init__(
            "schema changed: "
            + ", ".join(f"{name} was {change}" for name, change in changes)
        )


def schema_changes(stored: StructType, offered: StructType) -> list[SchemaChange]:
    """The columns that were "added", "removed" or "retyped". Order and nullability do not count."""
    before = {field.name: field.dataType.simpleString() for field in stored.fields}
    after = {field.name: field.dataType.simpleString() for field in offered.fields}
    return [
        SchemaChange(
            name,
            (
                "added"
                if name not in before
                else "removed" if name not in after else "retyped"
            ),
        )
        for name in {**before, **after}
        if before.get(name) != after.get(name)
    ]


def require_same_schema(stored: StructType, offered: StructType) -> None:
    """Raise `SchemaChangeError` if there are any `schema_changes`."""
    if changes := schema_changes(stored, offered):
        raise SchemaChangeError(changes)


def upsert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """`target` with the rows of `delta` replacing those of the same key, or added."""
    require_same_schema(target.schema, delta.schema)
    return (
        target.join(delta.select(key), key, "left_anti")
        .select(*target.columns)
        .unionByName(delta)
    )


def digested(
    rows: DataFrame, key: str, old_columns: Collection[str] | None = None
) -> DataFrame:
    """Stored rows as `changed_rows` compares them: the `key`, the `old` values that it needs, and `old_digest`."""
    carried, hashed = _carried_and_hashed(rows, old_columns)
    return rows.select(
        key,
        F.struct(*carried).alias("old"),
        _digest(map(F.col, hashed)).alias("old_digest"),
    )


def changed_rows(
    target: DataFrame,
    delta: DataFrame,
    key: str,
    on_match: OnMatch | None = None,
    old_columns: Collection[str] | None = None,
    digests: DataFrame | None = None,
) -> DataFrame:
    """What merging `delta`, which has one row per key, would alter: `key`, the `old` row or null, and the `new`.

    With `old_columns`, `old` holds just those and any nested ones. The other stored values reach
    the comparison as one 64-bit digest, so a wide table is not shuffled at its full width. If the
    target is at hand `digested`, pass those `digests` and its rows are not read at all.
    """
    carried, hashed = _carried_and_hashed(target, old_columns)
    old, new = F.col("old"), F.col("new")
    stored = digested(target, key, old_columns) if digests is None else digests
    paired = delta.select(key, F.struct(*target.columns).alias("new")).join(
        stored, key, "left"
    )
    if on_match is not None:
        # As a plain column, the choice would be copied into the filter once per compared value.
        chosen = F.explode(
            F.array(F.when(old.isNull(), new).otherwise(on_match(old, new)))
        )
        paired = paired.select(key, "old", "old_digest", chosen.alias("new"))
    is_same = F.struct(*[new[name].alias(name) for name in carried]).eqNullSafe(old)
    is_same &= _digest(new[name] for name in hashed) == F.col("old_digest")
    return paired.filter(~is_same).select(key, "old", "new")


def doubtful_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The `KEY_HASH` of every key but those that have one row in each table, the same in both. Null is always there.

    The tables have the same columns, none of them nested. Just two hashes of each row are shuffled.
    """

    def hashes(df: DataFrame, count: int) -> DataFrame:
        # A null key matches nothing, so it never counts as exactly one row.
        rows = (
            F.when(F.col(key).isNull(), 2 * count)
            .otherwise(count)
            .cast("long")
            .alias("rows")
        )
        return df.select(
            F.xxhash64(key).alias(KEY_HASH),
            _digest(map(F.col, before.columns)).alias("digest"),
            rows,
        )

    keys = hashes(before, 1).union(hashes(after, _AFTER)).groupBy(KEY_HASH)
    totals = keys.agg(F.bit_xor("digest").alias("digest"), F.sum("rows").alias("rows"))
    return totals.filter((F.col("digest") != 0) | (F.col("rows") != 1 + _AFTER)).select(
        KEY_HASH
    )


def differences(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The keys on which two tables disagree, with each side's row as `old` and `new` or null.

    Both are read twice, so that only the rows of `doubtful_keys` are shuffled whole. Store a costly one first.
    """
    is_flat = all(isinstance(field.dataType, AtomicType) for field in before.schema)
    if is_flat and not schema_changes(before.schema, after.schema):
        doubtful = doubtful_keys(before, after, key)
        before, after = (
            probably_among(side, doubtful, key) for side in (before, after)
        )
    row = F.struct(*before.columns)
    paired = before.select(key, row.alias("old")).join(
        after.select(key, row.alias("new")), key, "full"
    )
    return paired.filter(~F.col("new").eqNullSafe(F.col("old")))


def count_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: the `rows_added` and `rows_removed` between tables that need have no key. Repeats count."""

    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            F.substring(row_identity(df), 1, _IDENTITY_BYTES).alias("row"),
            F.lit(sign).alias("sign"),
        )

    balances = (
        signed(before, -1)
        .union(signed(after, 1))
        .groupBy("row")
        .agg(F.sum("sign").alias("balance"))
    )
    surpluses = {"rows_added": F.col("balance"), "rows_removed": -F.col("balance")}
    sums = [
        F.sum(F.greatest(surplus, F.lit(0))).alias(name)
        for name, surplus in surpluses.items()
    ]
    return balances.agg(*sums).fillna(0)


def row_identity(df: DataFrame) -> Column:
    """The SHA-256 of a row's column names and values, so that rows can be compared without being moved."""
    return F.unhex(F.sha2(F.to_json(F.struct(*sorted(df.columns)), _EXACT_JSON), 256))


def _carried_and_hashed(
    rows: DataFrame, old_columns: Collection[str] | None
) -> tuple[list[str], list[str]]:
    flat = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    hashed = (
        []
        if old_columns is None
        else [name for name in flat if name not in old_columns]
    )
    return [name for name in rows.columns if name not in hashed], hashed


def _digest(values: Iterable[Column]) -> Column:
    # The hash skips nulls, so each value is preceded by whether it is one.
    return F.xxhash64(
        F.lit(0), *[part for value in values for part in (value.isNull(), value)]
    )
