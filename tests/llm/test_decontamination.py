import re
from random import Random

import pytest

from settlebook.llm import queries
from settlebook.llm.decontamination import drop_contaminated, find_contamination
from settlebook.llm.duckdb_sql import BENCHMARK_CONTAMINATION
from tests.comparing import assert_matches_sql, rows
from tests.llm.corpora import (
    make_documents,
    executed_plan,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def reference_contamination(text: str, items: list[tuple], ngram_size: int) -> tuple:
    words = re.findall("[a-z]+", text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = item.split()
        size = min(ngram_size, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(str(item_id))
    return len(words), len(matched_positions), tuple(sorted(matched_ids))


@pytest.mark.parametrize("max_benchmark_bytes", [1 << 20, 150])
def test_contamination_matches_reference_on_small_vocabulary(
    spark, max_benchmark_bytes
):
    rng = Random(3)

    def generate_text(length: int) -> str:
        return " ".join(rng.choices(["a", "b", "ab"], k=length))

    items = [
        (i, generate_text(length))
        for i, length in enumerate([5, 6, 7, 8, 9, 10, 11, 30, 30, 30, 30])
    ]
    texts = [generate_text(rng.randint(0, 300)) for _ in range(200)]
    docs = make_documents(spark, enumerate(texts))
    result = find_contamination(
        docs, table(spark, items, BENCHMARK_SCHEMA), 8, max_benchmark_bytes
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 8))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(result, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_handles_edge_cases_and_reports_match_spans(spark):
    items = [
        (10, TWELVE_WORDS),
        (10, TWELVE_WORDS),
        (9, "Ärger é"),
        (None, "nameless item"),
        (3, None),
        (4, " ... "),
    ]
    input_rows = [
        (1, None),
        (2, ""),
        (3, "x ONE,two;three_four five six seven eight nine ten x Ärger\né"),
        (4, "one two three four five six seven eight nine ärger é"),
        (5, "filler " * 300_000 + TWELVE_WORDS),
        (6, "a nameless item"),
        (6, "a nameless item"),
        (None, "Ärger é"),
    ]
    docs = with_conflicting_columns(make_documents(spark, input_rows), "n_hit")
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    result = find_contamination(docs, benchmark)
    assert rows(result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated") == [
        (None, 2, 2, ("9",), True),
        (1, 0, 0, (), False),
        (2, 0, 0, (), False),
        (3, 14, 12, ("10", "9"), True),
        (4, 11, 0, (), False),
        (5, 300_012, 12, ("10",), True),
        (6, 3, 2, (), True),
        (6, 3, 2, (), True),
    ]
    assert rows(result.filter("doc_id = 3").selectExpr("inline(spans)")) == [
        (1, 11),
        (12, 14),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert (
        rows(clean_docs) == rows(docs.filter("doc_id IN (1, 2, 4)"))
        and clean_docs.columns == docs.columns
    )
    assert executed_plan(clean_docs).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in executed_plan(clean_docs)


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        make_documents(spark, []), table(spark, [(1, TWELVE_WORDS)], BENCHMARK_SCHEMA)
    ).isEmpty()
    result = find_contamination(
        make_documents(spark, [(1, TWELVE_WORDS)]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert rows(result, "n_words", "contaminated") == [(12, False)]


def test_benchmark_contamination_query_matches_sql(spark, corpus_folder):
    assert_matches_sql(
        queries.benchmark_contamination(spark, corpus_folder),
        corpus_folder,
        BENCHMARK_CONTAMINATION,
    )
