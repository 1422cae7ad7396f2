"""Lossless row packing to reduce shuffle size.

Spark shuffles each string and high-precision decimal with its own length and offset, which compress poorly.
Packing concatenates a row's strings into one value and narrows its decimals to a compact 64-bit form.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from settlebook.operators.frames import unique_column_name

# Maximum decimal precision that fits in 64 bits.
_SHORT_DIGITS = 18

# The field separator and escape character, then the escape sequences for null and for those two characters.
_SEPARATOR, _ESCAPE = "'\x1f'", "'\x1b'"
_NULL = "'\x1bn'"
_ESCAPED_SEPARATOR = "'\x1bs'"
_ESCAPED_ESCAPE = "'\x1be'"


class PackedTable:
    """A table with packed `rows`. The `keys` columns stay unpacked so they can be used for partitioning.

    Packing reads every column, so use it only when the result needs them all.
    """

    def __init__(self, df: DataFrame, keys: Collection[str] = ()) -> None:
        packed_column = unique_column_name(df, "texts")
        self._fields = df.schema.fields
        self._values = {}
        non_key_fields = [field for field in self._fields if field.name not in keys]
        string_fields = [
            field for field in non_key_fields if field.dataType == StringType()
        ]
        decimal_fields = [
            field
            for field in non_key_fields
            if isinstance(field.dataType, DecimalType)
            and field.dataType.scale <= _SHORT_DIGITS < field.dataType.precision
        ]
        select_exprs = {
            field.name: _quote_identifier(field.name) for field in self._fields
        }
        string_exprs = []
        for field in string_fields:
            string_exprs.append(_escape(select_exprs.pop(field.name)))
            self._values[field.name] = _unescape(
                _split_part(packed_column, len(string_exprs))
            )
        for field in decimal_fields:
            value = _quote_identifier(field.name)
            data_type = field.dataType.simpleString()
            narrowed = (
                f"try_cast({value} AS decimal({_SHORT_DIGITS}, {field.dataType.scale}))"
            )
            select_exprs[field.name] = f"{narrowed} AS {value}"
            # Fall back to a string for the rare value that overflows the narrowed decimal.
            string_exprs.append(
                f"if({narrowed} IS NULL AND {value} IS NOT NULL, cast({value} AS string), '')"
            )
            fallback = f"cast({_null_if(_split_part(packed_column, len(string_exprs)), "''")} AS {data_type})"
            self._values[field.name] = (
                f"coalesce(cast({value} AS {data_type}), {fallback})"
            )
        packed_expr = (
            f"concat_ws({_SEPARATOR}, {', '.join(string_exprs)}) AS {packed_column}"
        )
        self.rows = (
            df.selectExpr(*select_exprs.values(), packed_expr) if string_exprs else df
        )

    def column(self, name: str) -> Column:
        """Return an expression that reads one original column from packed rows."""
        return F.expr(self._values.get(name, _quote_identifier(name)))

    def unpack(self, packed_df: DataFrame) -> DataFrame:
        """Restore the original columns from `packed_df`."""
        original_columns = [
            (
                self.column(field.name).alias(field.name, metadata=field.metadata)
                if field.name in self._values
                else _quote_identifier(field.name)
            )
            for field in self._fields
        ]
        return packed_df.select(*original_columns)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _split_part(expr: str, position: int) -> str:
    # Unlike `split`, `substring_index` preserves bytes that are not valid UTF-8.
    return f"substring_index(substring_index({expr}, {_SEPARATOR}, {position}), {_SEPARATOR}, -1)"


def _null_if(expr: str, sentinel: str) -> str:
    # In a partitioning key, `nullif` would make Spark shuffle its argument as an extra column.
    return f"if({expr} = {sentinel}, NULL, {expr})"


def _escape(expr: str) -> str:
    expr = f"replace({expr}, {_ESCAPE}, {_ESCAPED_ESCAPE})"
    return f"coalesce(replace({expr}, {_SEPARATOR}, {_ESCAPED_SEPARATOR}), {_NULL})"


def _unescape(expr: str) -> str:
    expr = f"replace({_null_if(expr, _NULL)}, {_ESCAPED_SEPARATOR}, {_SEPARATOR})"
    return f"replace({expr}, {_ESCAPED_ESCAPE}, {_ESCAPE})"
