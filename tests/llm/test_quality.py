from random import Random

import numpy as np
import pytest

from settlebook.llm import quality, queries
from settlebook.llm.corpus import read_corpus_table
from settlebook.llm.quality import (
    FourierFeatures,
    fit_isotonic_regression,
    score_quality,
    train_quality_model,
)
from tests.comparing import rows
from tests.llm.corpora import (
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs of synthetic prose (label 1) and four kinds of low-quality text (label 0)."""
    rng = Random(seed)
    low_quality_generators = [
        lambda size: "!! ".join(words(rng, size)).upper(),
        lambda size: " | ".join(words(rng, size)),
        lambda size: " ".join(words(rng, 2) * size),
        lambda size: (generate_prose(rng, 8) + "\n") * size,
    ]
    sizes = [rng.randint(20, 300) for _ in range(count)]
    return [
        (
            (generate_prose(rng, size), 1)
            if i % 3
            else (rng.choice(low_quality_generators)(size), 0)
        )
        for i, size in enumerate(sizes)
    ]


def train(spark, examples: list[tuple], partitions: int):
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    ).repartition(partitions)
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return train_quality_model(
        docs,
        table(
            spark, [*labels, *labels[:5], (0, None), (None, 1), (-1, 0)], LABELS_SCHEMA
        ),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, [*generate_labelled_texts(0, 400), (None, 0)], partitions=3)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    feature_map = FourierFeatures(
        np.zeros(3), rng.normal(size=(3, 20_000)), rng.uniform(0, 2 * np.pi, 20_000)
    )
    points = rng.normal(size=(10, 3))
    features = feature_map(points)[:, :-1]
    assert np.allclose(
        features @ features.T,
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2),
        atol=0.03,
    )


def test_aggregated_normal_equations_match_direct_ridge_fit(model):
    texts, labels = zip(*generate_labelled_texts(0, 400), ("", 0))
    features = model.features(
        np.array([quality.compute_document_statistics(text.encode()) for text in texts])
    )

    def fit_ridge(penalty: float) -> np.ndarray:
        augmented = np.vstack([features, np.sqrt(penalty) * np.eye(features.shape[1])])
        return np.linalg.lstsq(augmented, np.pad(labels, (0, features.shape[1])))[0]

    assert any(
        np.allclose(model.weights, fit_ridge(penalty), atol=1e-6)
        for penalty in quality._RIDGE_PENALTIES
    )


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    fitted = fit_isotonic_regression(
        np.array([0.1, 0.6, 0.2, 0.1, 0.9]), np.array([1, 1, 2, 1, 1])
    )
    assert fitted == pytest.approx([0.1, 0.275, 0.275, 0.275, 0.9])


def test_separates_unseen_low_quality_text_from_prose(spark, model):
    examples = generate_labelled_texts(1, 200)
    scored = score_quality(
        make_documents(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
        ),
        model,
    )
    assert (
        np.mean(
            [
                (score >= 0.3) == examples[doc_id][1]
                for doc_id, score in rows(scored, "doc_id", "score")
            ]
        )
        > 0.98
    )


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = Random(2)
    noisy_examples = [
        (text, int(rng.random() < (0.8 if label else 0.1)))
        for text, label in generate_labelled_texts(3, 1500)
    ]
    held_out = generate_labelled_texts(4, 300)
    docs = make_documents(spark, [(label, text) for text, label in held_out])
    mean_scores = dict(
        rows(
            score_quality(docs, train(spark, noisy_examples, partitions=4))
            .groupBy("doc_id")
            .avg("score")
        )
    )
    assert mean_scores == pytest.approx({0: 0.1, 1: 0.8}, abs=0.06)


def test_handles_edge_case_rows(spark, model):
    prose = generate_prose(Random(5), 100)
    input_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, prose),
        (4, prose),
        (None, prose),
        (5, "spam " * 300_000),
        (6, "é"),
    ]
    scored = score_quality(
        with_conflicting_columns(make_documents(spark, input_rows), "score"), model
    )
    scores = dict(rows(scored, "doc_id", "score"))
    assert scored.count() == len(input_rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[1] == scores[2] == scores[3] == 0
        and scores[4] == pytest.approx(scores[None])
        and scores[4] > 0.9
    )


def test_handles_empty_inputs_and_single_class_labels(spark, model):
    docs = make_documents(spark, [(1, "Some words."), (2, None)])
    assert score_quality(make_documents(spark, []), model).isEmpty()
    assert rows(
        score_quality(docs, train_quality_model(docs, table(spark, [], LABELS_SCHEMA))),
        "score",
    ) == [(0,), (0.5,)]
    assert rows(
        score_quality(
            docs, train_quality_model(docs, table(spark, [(1, 1)], LABELS_SCHEMA))
        ),
        "score",
    ) == [(0,), (1,)]


def test_document_quality_query_is_accurate_on_held_out_documents(spark, corpus_folder):
    predictions = queries.document_quality(spark, corpus_folder).filter("held_out")
    outcomes = rows(
        predictions.join(read_corpus_table(spark, corpus_folder, "labels"), "doc_id"),
        "predicted",
        "quality",
    )
    assert np.mean([predicted == label for predicted, label in outcomes]) > 0.95
