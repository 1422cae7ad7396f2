"""Strict parsing of source text: CSV fields, numbers, dates, timestamps and id lists.

Spark's CSV reader and casts are permissive: they repair malformed quoting, trim padding and accept
partial dates. A payments load must reject such input, so the text is validated against its exact
format first. Invalid text yields null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    StringType,
    TimestampType,
)

# Value formats used by the source systems.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    LongType(): r"\A[+-]?[0-9]+\z",
    DateType(): rf"\A{_DATE_PATTERN}\z",
    TimestampType(): rf"\A{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} UTC\z",
}

# RFC 4180 fields. Possessive quantifiers keep matching time linear and stack depth constant,
# regardless of field length.
_UNQUOTED_PATTERN = r'[^",]*+'
_QUOTED_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"|{_UNQUOTED_PATTERN})'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
_CSV_FIELD_CAPTURE_PATTERN = rf',"?+((?<="){_QUOTED_PATTERN}|{_UNQUOTED_PATTERN})"?'

# One item of a pipe-delimited list, excluding surrounding whitespace.
_LIST_ITEM_PATTERN = r"(?U)[^|\s](?:[^|]*[^|\s])?"


def is_quoted_soundly(line: Column) -> Column:
    """Check whether every quote in a CSV line opens or closes a field, or is escaped by doubling inside one."""
    return ~line.contains('"') | line.rlike(_CSV_RECORD_PATTERN)


def csv_fields(line: Column) -> Column:
    """Split a correctly quoted CSV line into values. Empty fields, quoted or not, become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_CAPTURE_PATTERN), 1
    )
    return F.transform(
        raw_fields,
        lambda text: F.when(text != "", F.replace(text, F.lit('""'), F.lit('"'))),
    )


def split_id_list(text: Column) -> Column:
    """Split a pipe-delimited list into an array of trimmed, non-empty items, preserving order."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_LIST_ITEM_PATTERN), 0
    )


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null unless it is a valid value in the source format."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, ArrayType):
        return split_id_list(text)
    if data_type in _PATTERNS_BY_TYPE:
        return F.when(
            text.rlike(_PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type)
        )
    return text.try_cast(data_type)
