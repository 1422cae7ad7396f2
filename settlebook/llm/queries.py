"""Predefined corpus jobs with the signature `job(spark, folder)`, configured with production parameters."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.llm.collocations import mine_collocations
from settlebook.llm.corpus import in_fold, read_corpus_table
from settlebook.llm.decontamination import find_contamination
from settlebook.llm.embedding_dedup import group_similar_vectors
from settlebook.llm.language import identify_languages, train_language_model
from settlebook.llm.line_dedup import dedup_lines
from settlebook.llm.mixing import WILDCARD, MixtureConfig, mix_sources
from settlebook.llm.packing import pack_pieces
from settlebook.llm.page_labels import label_pages, on_held_out_host
from settlebook.llm.quality import score_quality, train_quality_model
from settlebook.llm.sharding import assign_shards, write_shards
from settlebook.llm.text_dedup import group_near_duplicates
from settlebook.llm.texts import limit_arrow_batch_size
from settlebook.llm.tokens import Vocabulary, tokenize_and_chunk
from settlebook.llm.toxicity import score_toxicity, train_toxicity_model
from settlebook.llm.urls import (
    ALLOW,
    BLOCK,
    evaluate_url_model,
    classify_urls,
    train_url_model,
)
from settlebook.operators.frames import create_literal_df
from settlebook.scratch import materialize, new_scratch_path

# Sources by domain. Unlisted sources are treated as general web text.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
    "encyclopedias": ("src9", "src10"),
}

MIXTURE = MixtureConfig(
    weights={
        ("web",): 45,
        ("news",): 20,
        ("books",): 20,
        ("encyclopedias",): 15,
        (WILDCARD, "en"): 4,
        (WILDCARD, "de"): 1.25,
        (WILDCARD, "fr"): 1.25,
        ("web", WILDCARD, "src0"): 3,
    },
    share=0.8,
    max_epochs=2,
)

SHARDS = range(64)

# Scores at or above this threshold are classified as label 1.
DECISION_THRESHOLD = 0.3

# Allow and block rules for the crawl, as (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]

# Hosts are split into this many folds, one of which is held out to evaluate the URL model.
HOST_FOLDS = 5

# The model's tokenizer file, end-of-document token ID and training sequence length.
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def _with_small_batches(
    job: Callable[[SparkSession, str], DataFrame],
) -> Callable[[SparkSession, str], DataFrame]:
    """Materialize a job's narrow result using small Arrow batches, so the session's batch size can be restored."""

    @wraps(job)
    def wrapper(spark: SparkSession, folder: str) -> DataFrame:
        with limit_arrow_batch_size(spark):
            return materialize(job(spark, folder))

    return wrapper


def source_domain() -> Column:
    """Map a document's source to its domain using `DOMAIN_SOURCES`, defaulting to web."""
    domain_cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return F.coalesce(*domain_cases, F.lit("web"))


@_with_small_batches
def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with 20% of documents `held_out` from training."""
    docs_df = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = train_language_model(docs_df.filter(~held_out))
    return identify_languages(docs_df, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


@_with_small_batches
def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, with the labels of 20% of documents `held_out` from training."""
    docs_df = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = train_quality_model(
        docs_df, _read_labels(spark, folder, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs_df, model), held_out)


@_with_small_batches
def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with the labels of 25% of documents `held_out` from training."""
    docs_df = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = train_toxicity_model(
        docs_df, _read_labels(spark, folder, "toxic").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs_df, model), held_out)


@_with_small_batches
def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a 75% similarity threshold on five-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbour count and group, using a 0.93 cosine threshold within each label."""
    return group_similar_vectors(read_corpus_table(spark, folder, "embeddings"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training mixture, with one row per document for each epoch in which it is sampled."""
    docs_df = read_corpus_table(spark, folder, "documents").withColumn(
        "domain", source_domain()
    )
    return mix_sources(docs_df, ["domain", "lang", "source"], MIXTURE)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to shard files and read them back with their slot and shard assignments."""
    sharded_df = assign_shards(read_corpus_table(spark, folder, "documents"), SHARDS)
    return write_shards(sharded_df, new_scratch_path(spark, "shards"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate document lines, removing those that match an earlier line exactly or within one edit."""
    return dedup_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )


@_with_small_batches
def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matching benchmark item IDs."""
    docs_df = read_corpus_table(spark, folder, "documents")
    return find_contamination(
        docs_df, read_corpus_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, matched rule and verdict. The URL model is trained on page quality labels."""
    pages_df = read_corpus_table(spark, folder, "pages")
    model = train_url_model(label_pages(pages_df.filter(~on_held_out_host(HOST_FOLDS))))
    rules_df = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    classified_df = classify_urls(pages_df.select("page_id", "url"), rules_df, model)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def url_filter_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the precision and recall of the `url_verdicts` tree model on held-out hosts."""
    labelled_df = label_pages(read_corpus_table(spark, folder, "pages"))
    held_out = on_held_out_host(HOST_FOLDS)
    return evaluate_url_model(
        labelled_df.filter(held_out), train_url_model(labelled_df.filter(~held_out))
    )


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document chunk with a checksum of its token IDs and its position in a training sequence."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, END_ID, tokenizer_folder)
    chunks_df = tokenize_and_chunk(
        read_corpus_table(spark, folder, "documents"), vocabulary, SEQUENCE_TOKENS
    )
    with limit_arrow_batch_size(spark):
        return pack_pieces(
            chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
            SEQUENCE_TOKENS,
        )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts, and `n` is the total word count.
    """
    collocations_df = mine_collocations(read_corpus_table(spark, folder, "documents"))
    count_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "total_words": "n",
    }
    return collocations_df.select(
        "lang", "rank", "phrase", *count_aliases, "score"
    ).withColumnsRenamed(count_aliases)


def _read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, folder, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
