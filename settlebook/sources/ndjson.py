"""Read and write newline-delimited JSON, the exchange format for data with array columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlebook.schemas import required_columns

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}


class MissingValueError(ValueError):
    """Raised when required columns contain nulls."""


def write_ndjson(df: DataFrame, path: str) -> None:
    """Write one JSON object per row to the new directory `path`, including null fields."""
    df.write.options(**_JSON_OPTIONS, ignoreNullFields="false").json(path)


def read_ndjson(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read NDJSON with `schema`, failing on a malformed line or a missing required field.

    Every column is parsed once up front, so a bad file fails here rather than in a downstream job.
    """
    df = spark.read.schema(schema).options(**_JSON_OPTIONS, mode="FAILFAST").json(path)
    null_counts = df.agg(
        *[F.count_if(F.col(name).isNull()).alias(name) for name in schema.names]
    ).first()
    missing = [
        f"{name} ({null_counts[name]} rows)"
        for name in required_columns(schema)
        if null_counts[name]
    ]
    if missing:
        raise MissingValueError(
            f"required fields are missing in {path}: {', '.join(missing)}"
        )
    return df
