from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from settlebook.llm import queries
from settlebook.llm.corpus import read_corpus_table
from settlebook.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    compute_leaf_quotas,
    mix_sources,
)
from tests.comparing import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    uses_python_udf,
    table,
    with_conflicting_columns,
)

LEVELS = ["lang", "source"]


def collect_quotas(
    spark, supply: dict[tuple, int], config: MixtureConfig
) -> dict[tuple, int]:
    leaves = table(
        spark,
        [(list(path), tokens) for path, tokens in supply.items()],
        "path array<string>, supply long",
    )
    return dict(
        rows(
            compute_leaf_quotas(leaves, len(next(iter(supply))), config),
            "path",
            "quota",
        )
    )


@pytest.mark.usefixtures("either_path")
def test_redistributes_unfilled_quota_to_siblings_before_ancestors(spark):
    supply = {
        ("web", "en", "small"): 50,
        ("web", "en", "large"): 5000,
        ("web", "en", "favoured"): 5000,
        ("web", "de", "small"): 100,
        ("books", "en", "only"): 300,
        ("news", "en", "only"): 5000,
    }
    # Books fill only 300 of a 500-token quota, so web and news split the other 1,700 2:1. German fills 100 of web's 1,133.
    weights = {("web",): 2, (WILDCARD, WILDCARD, "favoured"): 3}
    assert collect_quotas(spark, supply, MixtureConfig(weights, tokens=2000)) == {
        ("web", "en", "small"): 50,
        ("web", "en", "large"): 246,
        ("web", "en", "favoured"): 738,
        ("web", "de", "small"): 100,
        ("books", "en", "only"): 300,
        ("news", "en", "only"): 567,
    }


def test_most_specific_path_takes_precedence_and_zero_weight_excludes_branch(spark):
    supply = {
        ("en", "a"): 1000,
        ("en", "b"): 1000,
        ("de", "a"): 1000,
        ("de", "b"): 1000,
        ("fr", "b"): 1000,
    }
    weights = {(WILDCARD, "b"): 0, ("en", "b"): 3}
    assert collect_quotas(spark, supply, MixtureConfig(weights, tokens=800)) == {
        ("en", "a"): 100,
        ("en", "b"): 300,
        ("de", "a"): 400,
        ("de", "b"): 0,
        ("fr", "b"): 0,
    }


def test_each_leaf_samples_full_epochs_then_prefix_of_seeded_order(spark):
    rng = Random(1)
    sources = ["hot"] * 600 + ["rare"] * 30 + [None] * 100
    docs = make_documents(
        spark,
        [
            (i, "w " * rng.randint(1, 40), "en", source)
            for i, source in enumerate(sources)
        ],
    )
    config = MixtureConfig(tokens=4500, max_epochs=3, seed=5)
    mixed = mix_sources(docs, LEVELS, config)

    expected = []
    for source in ("hot", "rare", None):
        leaf_docs = docs.filter(F.col("source").eqNullSafe(source))
        remaining_quota = 1500
        for epoch in range(3):
            sort_key = F.shiftrightunsigned(
                F.xxhash64(F.lit(5), F.lit(epoch), F.xxhash64("doc_id", "text")), 2
            )
            for _, doc_id, text in rows(leaf_docs.select(sort_key, "doc_id", "text")):
                tokens = len(text.split())
                expected += (
                    [(doc_id, epoch, tokens)] if 2 * remaining_quota >= tokens else []
                )
                remaining_quota -= tokens
    assert rows(mixed, "doc_id", "epoch", "n_tokens") == sorted(expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2} and not uses_python_udf(
        mixed
    )


def test_handles_edge_cases_when_budget_exceeds_available_tokens(spark):
    input_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "w " * 200_000),
        (5, "a b"),
        (5, "a b"),
        (None, "c", "en", "x"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, input_rows), "epoch", "n_tokens"
    )
    mixed = mix_sources(docs, LEVELS, MixtureConfig(share=10, max_epochs=2))
    expected = [(4, 200_000), (5, 2), (5, 2), (None, 1)]
    assert Counter(rows(mixed, "doc_id", "n_tokens", "epoch")) == Counter(
        (*row, e) for row in expected for e in (0, 1)
    )
    assert set(rows(mixed, *CONFLICTING_COLUMN_NAMES)) == {
        ("mine",) * len(CONFLICTING_COLUMN_NAMES)
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents(spark, []), LEVELS, MixtureConfig()).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"weights": {("a",): -1}}, {"share": float("nan")}, {"max_epochs": 0}]
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)


def test_mixed_documents_query_meets_token_budget_within_max_epochs(
    spark, corpus_folder
):
    sampled = rows(queries.mixed_documents(spark, corpus_folder), "doc_id", "n_tokens")
    total_tokens = sum(
        len(text.split())
        for (text,) in rows(
            read_corpus_table(spark, corpus_folder, "documents"), "text"
        )
    )
    assert sum(tokens for _, tokens in sampled) == pytest.approx(
        queries.MIXTURE.share * total_tokens, rel=0.03
    )
    assert max(Counter(sampled).values()) <= queries.MIXTURE.max_epochs
