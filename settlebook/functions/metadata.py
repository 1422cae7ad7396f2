"""Extract typed fields from the JSON string in a transaction's `metadata` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Top-level keys sent by the gateway, mapped to (required JSON type, column type).
METADATA_FIELDS = {
    "channel": ("STRING", "string"),
    "installments": ("BIGINT", "int"),
    "device": ("STRING", "string"),
}


def with_metadata_fields(transactions: DataFrame, *field_names: str) -> DataFrame:
    """Add the given metadata fields as columns, parsing each JSON string once.

    A value is null unless the string is exactly one valid JSON object and the field has the
    expected JSON type: "3" is not an integer and 3 is not a string.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the string
    is parsed as the first element of a two-element array. The second element is a checksum of
    the string, which is only parsed intact if the string was exactly one JSON value.
    """
    raw_json = F.col("metadata")
    checksum = F.xxhash64(raw_json)
    wrapped_json = F.concat(
        F.lit("["),
        raw_json,
        F.lit(',{"checksum":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    fields_ddl = ", ".join(f"{name}: variant" for name in (*field_names, "checksum"))
    parsed = F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )

    document = F.get("_parsed", 0)
    trailer = F.get("_parsed", 1)
    is_valid_json = (F.size("_parsed") == 2) & (
        trailer["checksum"].try_cast("long") == checksum
    )
    field_columns = {
        name: F.when(is_valid_json, _cast_metadata_field(document[name], name))
        for name in field_names
    }
    return (
        transactions.withColumn("_parsed", parsed)
        .withColumns(field_columns)
        .drop("_parsed")
    )


def _cast_metadata_field(value: Column, field_name: str) -> Column:
    json_type, column_type = METADATA_FIELDS[field_name]
    return F.when(F.schema_of_variant(value) == json_type, value.try_cast(column_type))
