"""Score document quality from text statistics using kernel ridge regression and isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a linear model.
Each partition accumulates the normal equations for its labelled rows, so training uses every row and
only has to solve a small linear system. The sums are kept per fold, which provides cross-validation for
the ridge penalty and out-of-fold scores for calibration at no extra cost.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.llm.corpus import aggregate_labels
from settlebook.llm.frames import with_struct_fields
from settlebook.llm.texts import matrix_to_list_array, list_array_to_matrix, map_texts
from settlebook.operators.membership import bloom_semi_join
from settlebook.scratch import materialize

# Character classes whose relative frequencies are used as document statistics.
_CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"-()",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in char_class for char_class in _CHARACTER_CLASSES] for byte in range(256)],
    float,
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 9

_NUM_FOLDS = 3
_RIDGE_PENALTIES = (0.001, 0.01, 0.1, 1.0)

# Bin width for ridge scores during calibration. Binning bounds the number of rows collected to the driver.
_SCORE_STEP = 0.01


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map: cosines of random projections of the standardised statistics, plus an intercept."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and a non-decreasing calibration curve from `ridge_scores` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights,
            self.ridge_scores,
            self.probabilities,
        )


def compute_document_statistics(text: bytes) -> list[float]:
    """Compute character class frequencies, byte entropy, length, and word, trigram and line repetition metrics."""
    words = text.lower().split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    if not words:
        return [0.0] * _NUM_STATISTICS
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    word_counts = Counter(words)
    return [
        *np.sqrt(byte_freqs @ _BYTE_CLASS_MATRIX),
        -nonzero_freqs @ np.log2(nonzero_freqs),
        np.log(len(words)),
        np.log(len(text) / len(words)),
        len(word_counts) / len(words),
        np.sqrt(max(word_counts.values()) / len(words)),
        (
            len(set(zip(words, words[1:], words[2:]))) / (len(words) - 2)
            if len(words) > 2
            else 1.0
        ),
        len(set(lines)) / len(lines),
        np.log(len(words) / len(lines)),
        sum(line.rstrip()[-1] in b".?!" for line in lines) / len(lines),
    ]


def train_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, num_features: int = 256, seed: int = 0
) -> QualityModel | None:
    """Train on all documents labelled in `labels_df` (doc_id, label), where 1 is good and 0 is bad.

    Null labels are ignored and multiple labels per document are averaged. Returns None if no document is labelled.
    """
    statistics = map_texts(
        lambda texts: matrix_to_list_array(_build_statistics_matrix(texts)),
        "array<double>",
    )
    statistics_df = bloom_semi_join(
        docs_df.select("doc_id", "text"), labels_df, "doc_id"
    ).withColumn("statistics", statistics)
    labelled_df = statistics_df.join(aggregate_labels(labels_df), "doc_id")
    fold = F.pmod(F.xxhash64(F.lit(seed), "statistics"), F.lit(_NUM_FOLDS))
    train_df = materialize(
        labelled_df.select("statistics", "label", fold.alias("fold"))
    )
    feature_map = _sample_fourier_features(train_df, num_features, seed)
    if feature_map is None:
        return None
    fold_grams = _compute_gram_matrices(train_df, feature_map)
    total_gram = fold_grams.sum(axis=0)

    def compute_cv_error(penalty: float) -> float:
        residual_coefs = [
            np.append(_solve_ridge(total_gram - gram, penalty), -1)
            for gram in fold_grams
        ]
        return sum(
            coefs @ gram @ coefs for coefs, gram in zip(residual_coefs, fold_grams)
        )

    penalty = min(_RIDGE_PENALTIES, key=compute_cv_error)
    out_of_fold_weights = np.array(
        [_solve_ridge(total_gram - gram, penalty) for gram in fold_grams]
    )
    return QualityModel(
        feature_map,
        _solve_ridge(total_gram, penalty),
        *_calibrate(train_df, feature_map, out_of_fold_weights)
    )


def score_quality(docs_df: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add a `score` column with the probability that each document's full text would be labelled good.

    Null or blank text scores 0. If `model` is None, all other text scores 0.5. Rows are scored independently
    using only their text, so duplicates get the same score and empty input returns an empty DataFrame.
    An existing `score` column is overwritten, and all other columns are preserved.
    """
    score = (
        map_texts(
            lambda texts: pa.array(model.score(_build_statistics_matrix(texts))),
            "double",
        )
        if model
        else F.lit(0.5)
    )
    return with_struct_fields(
        docs_df,
        F.struct(
            F.when(F.col("text").rlike(r"\S"), score).otherwise(0.0).alias("score")
        ),
    )


def fit_isotonic_regression(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit the closest non-decreasing sequence using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(means, weights):
        size = 1
        while pools and pools[-1][0] > mean:
            last_mean, last_weight, last_size = pools.pop()
            mean = (mean * weight + last_mean * last_weight) / (weight + last_weight)
            weight, size = weight + last_weight, size + last_size
        pools.append((mean, weight, size))
    return np.repeat([mean for mean, _, _ in pools], [size for _, _, size in pools])


def _build_statistics_matrix(texts: list[bytes]) -> np.ndarray:
    return np.array([compute_document_statistics(text) for text in texts]).reshape(
        -1, _NUM_STATISTICS
    )


def _sample_fourier_features(
    train_df: DataFrame, num_features: int, seed: int
) -> FourierFeatures | None:
    """Sample a feature map whose kernel bandwidth is the typical distance between standardised documents."""
    stat_cols = [F.col("statistics")[i] for i in range(_NUM_STATISTICS)]
    means, stddevs = train_df.agg(
        F.array(*map(F.avg, stat_cols)), F.array(*map(F.stddev_pop, stat_cols))
    ).first()
    if means[0] is None:
        return None
    rng = np.random.default_rng(seed)
    bandwidths = np.maximum(stddevs, 0.01) * np.sqrt(_NUM_STATISTICS)
    frequencies = rng.normal(size=(_NUM_STATISTICS, num_features)) / bandwidths[:, None]
    return FourierFeatures(
        np.array(means), frequencies, rng.uniform(0, 2 * np.pi, num_features)
    )


def _compute_gram_matrices(
    train_df: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Compute each fold's Gram matrix over the features, with the label appended as the last column."""
    dim = len(feature_map.phases) + 2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((_NUM_FOLDS, dim, dim))
        for batch in filter(len, batches):
            rows = np.column_stack(
                [
                    feature_map(list_array_to_matrix(batch["statistics"])),
                    batch["label"].to_numpy(),
                ]
            )
            for fold, gram in enumerate(grams):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                gram += fold_rows.T @ fold_rows
        if grams.any():
            yield pa.record_batch(
                {
                    "row": np.arange(_NUM_FOLDS * dim),
                    "sums": matrix_to_list_array(grams.reshape(-1, dim)),
                }
            )

    partial_sums_df = train_df.mapInArrow(sum_partition, "row long, sums array<double>")
    totals_df = partial_sums_df.groupBy("row").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    )
    return list_array_to_matrix(totals_df.toArrow().sort_by("row")["sums"]).reshape(
        _NUM_FOLDS, dim, dim
    )


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _calibrate(
    train_df: DataFrame, feature_map: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit an isotonic calibration curve from out-of-fold ridge scores to the positive label rate."""

    @F.arrow_udf("double")
    def ridge_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            (
                feature_map(list_array_to_matrix(statistics))
                * out_of_fold_weights[folds.to_numpy()]
            )
            .sum(axis=1)
            .clip(-1, 2)
        )

    grouped = train_df.groupBy(
        F.round(ridge_score("statistics", "fold") / _SCORE_STEP).alias("step")
    )
    bins, positive_rates, counts = np.array(
        sorted(grouped.agg(F.avg("label"), F.count("*")).collect())
    ).T
    return bins * _SCORE_STEP, fit_isotonic_regression(positive_rates, counts).clip(
        0, 1
    )
