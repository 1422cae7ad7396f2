from itertools import combinations
from random import Random

import numpy as np
import pytest

from settlebook.llm import hyperminhash, queries
from settlebook.llm.duckdb_sql import NEAR_DUPLICATE_DOCUMENTS
from settlebook.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpora import (
    reference_connected_components,
    make_documents,
    with_conflicting_columns,
)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def reference_text_dedup(texts: list[str]) -> list[tuple]:
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    components = reference_connected_components(range(len(texts)), edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("size", [8, 200, 20_000])
def test_jaccard_estimate_is_unbiased_across_set_sizes(size):
    def estimate_similarity(start: int, shift: int) -> float:
        left, right = (
            hyperminhash.shingle_hashes(
                make_numbered_words(offset, offset + size).encode(), 1
            )
            for offset in (start, start + shift)
        )
        sketches = (
            hyperminhash.compute_registers(left),
            hyperminhash.compute_registers(right)[None],
        )
        return hyperminhash.estimate_jaccard(
            sketches[0], size, sketches[1], np.array([size])
        )[0]

    starts = range(0, 60 * size, 2 * size)
    assert np.mean(
        [estimate_similarity(start, size // 4) for start in starts]
    ) == pytest.approx(0.6, abs=0.03)
    assert np.mean(
        [estimate_similarity(start, size) for start in starts]
    ) == pytest.approx(0, abs=0.001)


@pytest.mark.parametrize("block_documents", [500, 6])
def test_matches_brute_force_near_similarity_threshold(spark, block_documents):
    rng, texts = Random(11), []
    for cluster, (length, num_copies, max_edits) in enumerate(
        [(12, 6, 1), (60, 40, 2), (150, 60, 4), (300, 30, 1)]
    ):
        for _ in range(num_copies):
            words = make_numbered_words(1000 * cluster, 1000 * cluster + length).split()
            for _ in range(rng.randint(max_edits - 1, max_edits)):
                words[rng.randrange(length)] = f"x{rng.random()}"
            texts.append(" ".join(words))
    overlapping_texts = [
        make_numbered_words(5000 + 10 * step, 5100 + 10 * step) for step in range(25)
    ]
    shared_prefix_texts = [
        f"{make_numbered_words(7000, 7080)} {make_numbered_words(8000 + 30 * n, 8008 + 30 * n + n % 9)}"
        for n in range(40)
    ]
    texts += overlapping_texts + shared_prefix_texts
    rng.shuffle(texts)
    actual = group_near_duplicates(
        make_documents(spark, enumerate(texts)),
        SimilarityConfig(block_documents=block_documents),
    )
    assert rows(actual) == reference_text_dedup(texts)


def test_groups_small_shingle_sets_exactly_at_threshold(spark):
    input_rows = [
        (2 * n + trim, make_numbered_words(10 * n, 10 * n + 8 - trim))
        for n in range(4000)
        for trim in (0, 1)
    ]
    assert (
        group_near_duplicates(make_documents(spark, input_rows)).filter("kept").count()
        == 4000
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    input_rows = [
        (None, make_numbered_words(0, 12)),
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "Two  words"),
        (5, "two\tWORDS\n"),
        (6, "Éa"),
        (7, "éa"),
        (8, make_numbered_words(0, 12)),
        (9, make_numbered_words(0, 10)),
        (10, make_numbered_words(100, 111)),
        (11, make_numbered_words(100, 109)),
        (12, make_numbered_words(1000, 101_000)),
        (13, make_numbered_words(1000, 100_000)),
        (14, "repeated row"),
        (14, "repeated row"),
    ]
    docs = with_conflicting_columns(make_documents(spark, input_rows))
    assert rows(group_near_duplicates(docs)) == [
        (None, 8, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 8, 8, True),
        (9, 6, 8, False),
        (10, 7, 10, True),
        (11, 5, 11, True),
        (12, 99_996, 12, True),
        (13, 98_996, 12, False),
        (14, 1, 14, True),
        (14, 1, 14, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated) == rows(
        docs.distinct().filter("doc_id IS NULL OR doc_id NOT IN (5, 9, 13)")
    )


def test_empty_input_produces_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_near_duplicate_documents_query_matches_reference_sql(spark, corpus_folder):
    assert_matches_sql(
        queries.near_duplicate_documents(spark, corpus_folder),
        corpus_folder,
        NEAR_DUPLICATE_DOCUMENTS,
    )


def test_doc_id_with_two_texts_merges_components_and_keeps_one_row(spark):
    input_rows = [
        (1, make_numbered_words(0, 40)),
        (1, make_numbered_words(100, 140)),
        (2, make_numbered_words(0, 41)),
        (3, make_numbered_words(100, 141)),
    ]
    docs = with_conflicting_columns(make_documents(spark, input_rows), "back`tick")
    assert rows(group_near_duplicates(docs), "component_id") == [(1,)] * 4
    deduplicated = drop_near_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns
        and rows(deduplicated, "doc_id", "text") == input_rows[:1]
    )
