from collections import Counter
from dataclasses import astuple, replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlebook.llm import language, queries
from settlebook.llm.corpus import read_corpus_table
from settlebook.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.comparing import rows
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    executed_plan,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    labelled = [
        (i, generate_prose(rng, 80, lang), lang)
        for i, lang in enumerate(["en"] * 90 + ["de", "es"] * 15)
    ]
    edge_cases = [
        (200, None, "fr"),
        (201, "123", "fr"),
        (202, generate_prose(rng, 80, "de"), None),
    ]
    return train_language_model(make_documents(spark, labelled + edge_cases))


def test_identifies_unseen_short_texts_case_insensitively(spark, model):
    rng = Random(1)
    texts = [
        (generate_prose(rng, 6, lang), lang) for lang in SYLLABLES for _ in range(50)
    ]
    docs = make_documents(
        spark,
        [
            (i, text.upper() if i % 2 else text, lang)
            for i, (text, lang) in enumerate(texts)
        ],
    )
    assert model.languages == ["de", "en", "es"]
    assert identify_languages(docs, model).filter(
        "lang = lang_pred"
    ).count() >= 0.97 * len(texts)


def test_probabilities_use_full_text_and_are_batch_independent(model):
    rng = Random(2)
    text = (
        generate_prose(rng, 3000, "de") + " " + generate_prose(rng, 12_000, "es")
    ).encode()
    unbatched = model.probabilities([text])[0]
    batched = model.probabilities([b"", b"the end", text, b"x"])[2]
    assert unbatched == pytest.approx([0.2, 0, 0.8], abs=0.05) and np.allclose(
        unbatched, batched, atol=1e-6
    )


def test_duplicate_texts_do_not_skew_training_sample(spark):
    rng = Random(4)
    german = [(i, chr(ord("a") + i) * 500, "de") for i in range(20)]
    english = [(i, generate_prose(rng, 80), "en") for i in range(2000)]
    duplicates = spark.range(200_000).selectExpr(
        "id", "repeat('z', 500)", "'de'", "NULL"
    )
    sample = language._sample_windows(
        make_documents(spark, german + english).union(duplicates), 2100, 0
    ).to_pylist()
    window_counts = Counter(row["window"][:1] for row in sample if row["lang"] == "de")
    assert (
        len(window_counts) == 21
        and min(window_counts.values()) >= 40
        and 2000 < len(sample) <= 2100
    )


def test_forward_pass_matches_reference(model):
    text = generate_prose(Random(5), 6, "de").lower().encode()[:60]
    embedded = model.embedding[list((b" " + text).ljust(68))]
    pooled = []
    for weights, width in zip(model.kernel.T, language._FILTER_WIDTHS):
        weights = weights.reshape(-1, embedded.shape[1])
        pooled.append(
            max(
                sum(embedded[i + offset] @ weights[offset] for offset in range(width))
                for i in range(64)
            )
        )
    exp_logits = np.exp(
        np.maximum(pooled + model.filter_bias, 0) @ model.output + model.output_bias
    )
    assert np.allclose(
        model.probabilities([text])[0], exp_logits / exp_logits.sum(), rtol=1e-3, atol=0
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.3, values.shape) for values in astuple(model)[1:]]
    windows = rng.integers(256, size=(6, 68), dtype=np.uint8)
    labels = np.arange(6) % 3

    def compute_loss(i: int, delta: np.ndarray) -> float:
        perturbed = LanguageModel(
            model.languages, *weights[:i], weights[i] + delta, *weights[i + 1 :]
        )
        return -np.log(
            perturbed.classify(perturbed.convolve(windows)[1].max(axis=0))[1][
                range(6), labels
            ]
        ).mean()

    for i, gradient in enumerate(
        language._compute_gradients(
            LanguageModel(model.languages, *weights), windows, labels
        )
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (compute_loss(i, delta) - compute_loss(i, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_breaks_ties_alphabetically_by_language(spark, model):
    uniform_model = replace(
        model, output=0 * model.output, output_bias=0 * model.output_bias
    )
    assert rows(
        identify_languages(make_documents(spark, [(1, "the")]), uniform_model),
        "lang_pred",
    ) == [("de",)]


def test_handles_edge_cases(spark, model):
    rng = Random(3)
    german = generate_prose(rng, 40, "de")
    mixed = " ".join(generate_prose(rng, 300, lang) for lang in SYLLABLES)
    input_rows = [
        (1, None, "en"),
        (2, ""),
        (3, "1 + 2 😀"),
        (4, german),
        (4, german),
        (None, german, "xx"),
        (5, mixed),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, input_rows), "score", "lang_pred"
    )
    predictions = rows(
        identify_languages(docs, model).filter("doc_id IS DISTINCT FROM 5"),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[:2] for row in predictions] == [
        (None, "de"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "de"),
        (4, "de"),
    ]
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1
        for _, lang, score in predictions
    )

    filtered_docs = filter_by_language(docs, model, min_score=0.5)
    assert (
        filtered_docs.columns == docs.columns
        and executed_plan(filtered_docs).count("ArrowEvalPython") == 1
    )
    assert rows(filtered_docs, "doc_id", "lang", "score") == [
        (None, "xx", "mine"),
        (4, "de", "mine"),
        (4, "de", "mine"),
    ]
    assert filter_by_language(docs, model, 0.5, languages=["en"]).isEmpty()


def test_handles_empty_input_or_training_set(spark, model):
    assert identify_languages(make_documents(spark, []), model).isEmpty()
    predictions = identify_languages(
        make_documents(spark, [(1, "word")]),
        train_language_model(make_documents(spark, [])),
    )
    assert rows(predictions, "lang_pred", "score") == [("und", 0)]


def test_document_languages_query_is_accurate_on_held_out_documents(
    spark, corpus_folder
):
    predictions = queries.document_languages(spark, corpus_folder).filter("held_out")
    predictions = predictions.join(
        read_corpus_table(spark, corpus_folder, "documents"), "doc_id"
    )
    assert (
        predictions.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
