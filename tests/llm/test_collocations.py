import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlebook.llm import duckdb_sql, phrases, queries, suffixes
from settlebook.llm.collocations import mine_collocations, score_phrases
from settlebook.llm.phrases import count_phrases
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpora import (
    make_documents,
    executed_plan,
    table,
    with_conflicting_columns,
    words,
)

COUNTS_SCHEMA = "lang string, phrase string, words int, count long"
RANKING_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "total_words",
    "score",
)


def reference_ngram_counts(input_rows: list[tuple], max_words: int) -> Counter:
    """Count n-grams per language. The count for the empty n-gram is the total word count."""
    counts = Counter()
    for _, text, lang in input_rows:
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            tokens = re.findall("[^ \t]+", clause)
            for i in range(len(tokens)):
                sizes = range(min(max_words, len(tokens) - i) + 1)
                counts.update(
                    ("und" if lang is None else lang, tuple(tokens[i : i + size]))
                    for size in sizes
                )
    return counts


def reference_collocations(
    input_rows: list[tuple], min_count: int, absorbed_percent: int, top_k: int
) -> list[tuple]:
    counts = reference_ngram_counts(input_rows, 5)
    scored = []
    ranking = []
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, ngram), count in candidates.items()
        for subphrase in (
            ngram[i : i + size]
            for size in range(2, len(ngram))
            for i in range(len(ngram) - size + 1)
        )
        if 100 * count >= absorbed_percent * counts[lang, subphrase]
    }
    for lang, phrase in candidates.keys() - subsumed:
        count, total = counts[lang, phrase], counts[lang, ()]
        split_counts = [
            (counts[lang, phrase[:i]], counts[lang, phrase[i:]])
            for i in range(1, len(phrase))
        ]
        score, _, left, right = min(
            (1000 * count * total // (a * b), i, a, b)
            for i, (a, b) in enumerate(split_counts)
        )
        scored.append((lang, " ".join(phrase), count, left, right, total, score))
    for lang in sorted({row[0] for row in scored}):
        ranked = sorted(
            (row for row in scored if row[0] == lang),
            key=lambda row: (-row[6], -row[2], row[1].encode()),
        )
        ranking += [
            (lang, rank, *row[1:]) for rank, row in enumerate(ranked[:top_k], 1)
        ]
    return ranking


@pytest.fixture(scope="module")
def given() -> list[tuple]:
    """Build a small-vocabulary corpus with special characters, fixed phrases, duplicates, nulls and a skewed word."""
    rng = Random(0)
    vocab = [
        *"aabcAÉé😀￮\x00",
        "a\xa0b",
        "x\x1cy",
        "New\tYork",
        "over the hills and far away",
        *words(rng, 30),
    ]
    separators = [*" " * 20, "  ", "\t", *".,;:!?\n\v\f\r", " . "]
    sizes = rng.choices(range(90), k=300)
    texts = [
        "".join(rng.choice(vocab) + rng.choice(separators) for _ in range(size))
        for size in sizes
    ]
    docs = [
        (doc_id, text, rng.choice(["en", "en", "de", "", "und", None]))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *docs,
        *docs[:1] * 40,
        (None, None, "fr"),
        (1, "", None),
        (2, " ., ", "es"),
        (3, "la " * 20_000, "it"),
    ]


@pytest.mark.parametrize(
    "max_words, min_count, bucket_bytes", [(5, 4, 1 << 20), (3, 1, 3000), (1, 30, 3000)]
)
def test_counts_match_reference_across_bucket_sizes(
    spark, monkeypatch, given, max_words, min_count, bucket_bytes
):
    monkeypatch.setattr(suffixes, "_SUFFIXES_AT_ONCE", 999)
    monkeypatch.setattr(phrases, "_SUFFIXES_BETWEEN_MERGES", 50)
    result = count_phrases(
        make_documents(spark, given).repartition(3), max_words, min_count, bucket_bytes
    )
    assert rows(result) == sorted(
        (lang, " ".join(phrase), len(phrase), count)
        for (lang, phrase), count in reference_ngram_counts(given, max_words).items()
        if count >= min_count or not phrase
    )


@pytest.mark.parametrize("percent, top", [(100, 2000), (60, 25)])
def test_ranking_matches_reference(spark, given, percent, top):
    docs = with_conflicting_columns(
        make_documents(spark, given), "phrase", "words", "score", "bucket"
    )
    result = mine_collocations(docs, min_count=4, absorbed_percent=percent, top=top)
    assert (
        rows(result, *RANKING_COLUMNS)
        == reference_collocations(given, 4, percent, top)
        != []
    )


def test_frequent_bigram_does_not_skew_buckets(spark):
    rng = Random(1)
    texts = [
        " ".join(
            f"of the {rng.random()} {rng.random()}".replace(".", "")
            for _ in range(20_000)
        )
    ]
    docs = make_documents(spark, [(0, texts[0], "en")]).select(
        "lang", F.col("text").cast("binary")
    )
    partitioner = phrases._plan_partitions(docs, 5, len(texts[0]) // 40)
    [suffix_batch] = suffixes.iter_suffixes([texts[0].encode()], 5)
    bucket_sizes = np.bincount(partitioner.route(suffix_batch, "en")[0])
    assert len(bucket_sizes) >= 40 and bucket_sizes.max() < 1.5 * bucket_sizes.mean()


def test_suffixes_are_shuffled_once_with_bucket_as_partition_id(
    spark, monkeypatch, given
):
    monkeypatch.setattr(phrases, "materialize", lambda counts: counts)
    plan = executed_plan(count_phrases(make_documents(spark, given), 5, 4))
    assert re.findall(r"Exchange (\w+)\([^\n]*bucket", plan) == [
        "shufflepartitionidpassthrough"
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**12 + 1
    left = 7 * 10**12 + 3
    right = 9 * 10**12 + 7
    total = 10**17 + 9
    counts = [
        ("en", "", 0, total),
        ("en", "a", 1, left),
        ("en", "b", 1, right),
        ("en", "a b", 2, count),
    ]
    assert rows(score_phrases(table(spark, counts, COUNTS_SCHEMA)), "score") == [
        (1000 * count * total // (left * right),)
    ]


def test_empty_input_returns_no_collocations(spark):
    assert mine_collocations(make_documents(spark, [])).isEmpty()


def test_top_collocations_query_matches_sql(spark, corpus_folder):
    result = queries.top_collocations(spark, corpus_folder)
    assert_matches_sql(result, corpus_folder, duckdb_sql.TOP_COLLOCATIONS)
    assert not result.isEmpty()
