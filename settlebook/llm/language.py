"""Language identification using a small byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved over a window's
byte embeddings, followed by max pooling and a softmax over languages. Probabilities are averaged
across windows, so every byte of the text contributes to the prediction.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.llm.frames import with_struct_fields
from settlebook.llm.texts import map_texts, text_bytes

UNDETERMINED_LANGUAGE = "und"

# Limits on the labelled windows held in memory for training and on the number of distinct languages.
MAX_TRAINING_WINDOWS = 60_000
MAX_LANGUAGES = 1000

_FILTER_WIDTHS = np.repeat([2, 3, 5], 16)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_EMBEDDING_SIZE = 8

# Distance between window starts. Windows overlap so that no byte n-gram is lost at a boundary.
_STRIDE = 64
_WINDOW_SIZE = _STRIDE + _MAX_FILTER_WIDTH - 1

_BATCH_SIZE = 64
_TRAINING_STEPS = 1500
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """Network weights. All filters are stored in one `kernel`, with the narrower ones zero-padded."""

    languages: Sequence[str]
    embedding: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return a (texts, languages) probability matrix. A partial final window is weighted by its length."""
        texts = [b" " + _lowercase_utf8(text) for text in texts]
        lengths = np.array([len(text) for text in texts])
        window_counts = -(-lengths // _STRIDE)
        padded_sizes = window_counts * _STRIDE + _MAX_FILTER_WIDTH - 1
        padded = np.frombuffer(
            b"".join(text.ljust(size) for text, size in zip(texts, padded_sizes)),
            np.uint8,
        )
        text_ids = np.repeat(np.arange(len(texts)), window_counts)
        first_windows = np.cumsum(window_counts) - window_counts
        offsets = (np.arange(len(text_ids)) - first_windows[text_ids]) * _STRIDE
        starts = (np.cumsum(padded_sizes) - padded_sizes)[text_ids] + offsets
        windows = sliding_window_view(padded, _WINDOW_SIZE)
        batches = (
            windows[starts[i : i + _BATCH_SIZE]]
            for i in range(0, len(starts), _BATCH_SIZE)
        )
        window_probs = np.concatenate(
            [self.classify(self.convolve(batch)[1].max(axis=0))[1] for batch in batches]
        )
        window_weights = (
            np.minimum(lengths[text_ids] - offsets, _STRIDE) / lengths[text_ids]
        )
        return np.add.reduceat(window_probs * window_weights[:, None], first_windows)

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, both indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.kernel), axis=1)[
            :, ::_EMBEDDING_SIZE
        ].swapaxes(0, 1)
        patches = np.ascontiguousarray(patches)
        return patches, (patches.reshape(-1, len(self.kernel)) @ self.kernel).reshape(
            _STRIDE, len(windows), -1
        )

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and softmax probabilities for max-pooled features."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled: DataFrame, max_windows: int = MAX_TRAINING_WINDOWS, seed: int = 0
) -> LanguageModel | None:
    """Train on the `text` and `lang` columns of `labelled`, sampling at most `max_windows` windows.

    The sample is balanced across languages. If a language has fewer texts than its window quota, every text
    is sampled. Rows with a null language or no letters are ignored, and duplicates count once. Returns None
    if there is no training data. Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    sample = _sample_windows(labelled, max_windows, seed)
    if not sample.num_rows:
        return None
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    padded = b"".join(
        _lowercase_utf8(window)[:_WINDOW_SIZE].ljust(_WINDOW_SIZE)
        for window in sample["window"].to_pylist()
    )
    return _fit(
        languages.tolist(),
        np.frombuffer(padded, np.uint8).reshape(-1, _WINDOW_SIZE),
        labels,
        seed,
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add the most likely language of each full text as `lang_pred` and its probability as `score`.

    The result is "und" with a score of 0 if the text is null or has no letters, or if `model` is None.
    Ties are broken by language sort order. Each row is scored independently on its text alone, so
    duplicate rows get the same result and empty input produces empty output. Other columns are
    preserved unless an output column has the same name.
    """
    unknown = F.struct(
        F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model is None:
        return with_struct_fields(docs, unknown)

    def predict(texts: list[bytes]) -> pa.Array:
        probabilities = model.probabilities(texts)
        labels = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, probabilities.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )

    predicted = map_texts(predict, "lang_pred string, score double")
    return with_struct_fields(docs, F.when(has_letter(), predicted).otherwise(unknown))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel | None,
    min_score: float,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in `languages` (any known language if None) with at least `min_score`.

    The input columns are returned unchanged, except that a null `lang` is filled with the prediction.
    """
    scored = identify_languages(docs.select("text", F.struct("*").alias("row")), model)
    predicted = F.col("lang_pred")
    is_allowed = (
        predicted != UNDETERMINED_LANGUAGE
        if languages is None
        else predicted.isin(*languages)
    )
    filled = F.col("row").withField("lang", F.coalesce("row.lang", predicted))
    return (
        scored.filter(is_allowed & (F.col("score") >= min_score))
        .select(filled.alias("row"))
        .select("row.*")
    )


def has_letter() -> Column:
    """Return whether `text` contains a letter in any script, which language identification requires."""
    return F.col("text").rlike(r"\p{L}")


def _sample_windows(labelled: DataFrame, max_windows: int, seed: int) -> pa.Table:
    """Sample windows from any position in the texts, using text hashes so the sample is deterministic.

    Each sampled text is first trimmed to an excerpt long enough for its windows, which keeps deduplication cheap.
    """
    text_hash = F.col("ticket")
    num_samples = F.col("draws")
    valid = labelled.filter(F.col("lang").isNotNull() & has_letter()).select(
        F.col("lang").cast("string"),
        text_bytes().alias("text"),
        F.xxhash64(F.lit(seed), "text").alias("ticket"),
    )
    lang_counts = (
        valid.groupBy("lang")
        .agg(F.count_distinct(text_hash))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    rate_entries = [
        F.lit(value)
        for lang, count in lang_counts
        for value in (lang, max_windows / len(lang_counts) / count)
    ]
    windows_per_text = (
        F.create_map(*rate_entries)[F.col("lang")] if lang_counts else F.lit(0)
    )
    sampled = valid.withColumn(
        "draws",
        F.floor(windows_per_text + F.pmod(text_hash, F.lit(1 << 40)) / (1 << 40)),
    )

    num_offsets = F.greatest(F.length("text") - _STRIDE // 2, F.lit(1))
    span = F.least(num_samples * _STRIDE, num_offsets).cast("int")
    excerpt = F.substring(
        "text",
        F.pmod(F.xxhash64(text_hash), num_offsets - span + 1).cast("int") + 1,
        span + _WINDOW_SIZE,
    )
    excerpts = sampled.filter(num_samples > 0).select(
        "lang", text_hash, num_samples, span.alias("span"), excerpt.alias("excerpt")
    )
    exploded = excerpts.distinct().withColumn(
        "draw", F.explode(F.sequence(F.lit(1), num_samples))
    )
    sample_hash = F.xxhash64(text_hash, "draw")
    window = F.substring(
        "excerpt", F.pmod(sample_hash, "span").cast("int") + 1, _WINDOW_SIZE
    )
    windows = exploded.select(
        "lang", window.alias("window"), sample_hash.alias("order")
    )
    return windows.orderBy("order", "lang").limit(max_windows).toArrow()


def _fit(
    languages: list[str], windows: np.ndarray, labels: np.ndarray, seed: int
) -> LanguageModel:
    """Minimise cross-entropy loss with Adam. Windows are randomly truncated to simulate the end of a text."""
    rng = np.random.default_rng(seed)
    num_filters = len(_FILTER_WIDTHS)
    kernel_mask = (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None]
        < _FILTER_WIDTHS * _EMBEDDING_SIZE
    )
    weights = [
        rng.normal(0, 0.3, (256, _EMBEDDING_SIZE)),
        rng.normal(0, 0.2, kernel_mask.shape) * kernel_mask,
        np.zeros(num_filters),
        rng.normal(0, 0.1, (num_filters, len(languages))),
        np.zeros(len(languages)),
    ]
    weights = [param.astype(np.float32) for param in weights]
    model = LanguageModel(languages, *weights)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(windows), size=_BATCH_SIZE)
        lengths = rng.integers(_STRIDE // 8, 3 * _STRIDE, size=(_BATCH_SIZE, 1))
        batch = np.where(
            np.arange(_WINDOW_SIZE) < lengths, windows[batch_indices], ord(" ")
        )
        gradients = _compute_gradients(model, batch, labels[batch_indices])
        gradients[1] *= kernel_mask
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute gradients by backpropagation. Max pooling passes them only to each filter's argmax position."""
    patches, feature_maps = model.convolve(windows)
    max_positions = feature_maps.argmax(axis=0)
    rows = np.arange(len(windows))[:, None]
    hidden, grad_logits = model.classify(feature_maps.max(axis=0))
    grad_logits[rows[:, 0], labels] -= 1
    grad_logits /= len(windows)
    grad_pooled = (grad_logits @ model.output.T) * (hidden > 0)
    byte_ids = windows[
        rows[:, :, None], max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
    ].astype(np.int64)
    flat_indices = byte_ids[..., None] * _EMBEDDING_SIZE + np.arange(_EMBEDDING_SIZE)
    grad_embedding = np.bincount(
        flat_indices.ravel(),
        (grad_pooled[:, :, None] * model.kernel.T).ravel(),
        model.embedding.size,
    )
    return [
        grad_embedding.reshape(model.embedding.shape),
        np.einsum("wfp,wf->pf", patches[max_positions, rows], grad_pooled),
        grad_pooled.sum(axis=0),
        hidden.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]


def _lowercase_utf8(text: bytes) -> bytes:
    return text.decode(errors="ignore").lower().encode()
