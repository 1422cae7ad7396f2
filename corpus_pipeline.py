"""Five-stage pipeline that builds a sharded training corpus from raw documents.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py /data/corpus /data/shards

Each stage consumes the previous stage's output and is materialized to shared storage before the
next one starts. All stages accept an empty DataFrame, and all but the last preserve their input
columns, regardless of name. See the operator docstrings for null and duplicate handling.
"""

import argparse
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.llm.corpus import read_corpus_table
from settlebook.llm.decontamination import drop_contaminated
from settlebook.llm.language import has_letter, filter_by_language, train_language_model
from settlebook.llm.mixing import mix_sources
from settlebook.llm.queries import MIXTURE, SHARDS, source_domain
from settlebook.llm.sharding import assign_shards, write_shards
from settlebook.llm.text_dedup import drop_near_duplicates
from settlebook.scratch import materialize
from settlebook.session import ARROW_BATCH_SETTINGS, build_session, default_settings

log = logging.getLogger(__name__)

# A document is dropped unless a single language accounts for at least this fraction of it.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, and fill in missing `lang` values.

    The model is trained on the documents that have a `lang` label. If there are none, language
    filtering is skipped: every document containing a letter is kept and a warning is logged.
    """
    _ensure_batch_size(spark)
    model = train_language_model(docs)
    if model is None:
        log.warning(
            "no document has both a letter and a language to learn from, so no language is rejected"
        )
        return docs.filter(has_letter())
    return filter_by_language(docs, model, MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    _ensure_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    _ensure_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the mixture in one epoch to avoid reintroducing duplicates. Documents with no words are dropped."""
    packed_docs = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("row")
    )
    return mix_sources(
        packed_docs, [source_domain(), "lang", "source"], replace(MIXTURE, max_epochs=1)
    ).select("row.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a `slot` and `shard`, overwriting any existing columns with those names."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, which must also contain the `benchmark` table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with default_settings(spark, ARROW_BATCH_SETTINGS):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _ensure_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size if unset, since a stage called outside `run` is evaluated after it returns."""
    for key, default_size in ARROW_BATCH_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, default_size))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the shards")
    folders = parser.parse_args()
    write_shards(run(build_session(), folders.corpus), folders.shards)
