"""Small synthetic corpora and shared helpers for the tests."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ly".split(),
    "de": "sch ung keit ein ch be ver lich ü ß pf tz".split(),
    "es": "ción ñ ado que ll rr os as mente í ja ez".split(),
}

# Output and intermediate column names used by the operators that could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "id row path tokens ticket _plan _slot _shard _found _stay _lines _score _word place line key version count "
    "label fold features rules tree hub digest component_id kept n_shingles"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing fields with null."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_cols)
            if name not in df.columns
        }
    )


def words(rng: Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(rng: Random, word_count: int, lang: str = "en") -> str:
    """Generate random text with about ten words per sentence and a few sentences per line."""
    remaining = words(rng, word_count, lang)
    sentences = []
    while remaining:
        length = rng.randint(5, 15)
        sentences.append(
            " ".join(remaining[:length]).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        remaining = remaining[length:]
    return "".join(sentences).strip()


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node in executed_plan(df) for node in ("EvalPython", "InPandas", "InArrow")
    )
