"""Toxicity scoring on deobfuscated text.

A single insult makes a document toxic regardless of length, so the score is a noisy-OR over the cues
in the deobfuscated text. Cues are whole words and word prefixes, which generalize to inflections
not seen in training. They are learned only from labelled documents, without a predefined word list.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache
from math import prod

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.llm.corpus import aggregate_labels
from settlebook.llm.deobfuscation import CharacterModel, train_character_model
from settlebook.llm.frames import with_struct_fields
from settlebook.llm.texts import TextBatchFunction, map_texts_per_task
from settlebook.scratch import materialize

# Maximum number of labelled documents used to learn cues. Every cue in those documents is considered.
MAX_EXAMPLES = 20_000

_PREFIX_LENGTHS = range(3, 9)

# Appended to cues that must match a whole word.
_WORD_END_MARKER = " "

# Thresholds on the log-likelihood ratio against a cue being harmless: one to select it, one for high confidence.
_MIN_EVIDENCE, _PROOF = 5.0, 12.0

# Subtracted from the toxic document count attributed to each low-confidence cue, so spurious cues shrink to 0.
_DISCOUNT = 1.0
_FIT_ITERATIONS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with a toxicity probability per cue and a `leak` probability for texts with no cues."""

    characters: CharacterModel
    cues: Mapping[str, float]
    leak: float

    def scorer(self) -> Callable[[str], tuple[float, list[str]]]:
        """Return a function that maps a text to its toxicity score and matched cues."""
        restore = self.characters.restorer()
        automaton = ahocorasick.Automaton()
        for pattern in {cue.rstrip(_WORD_END_MARKER) for cue in self.cues}:
            automaton.add_word(pattern, pattern)
        automaton.make_automaton()

        def score_text(text: str) -> tuple[float, list[str]]:
            restored, matches = f" {restore(text)} ", set()
            for end_index, pattern in automaton.iter(restored) if self.cues else ():
                if not restored[end_index - len(pattern)].isalpha():
                    matches.update(
                        [pattern]
                        if restored[end_index + 1].isalpha()
                        else [pattern, pattern + _WORD_END_MARKER]
                    )
            cues = sorted(matches & self.cues.keys())
            return 1 - (1 - self.leak) * prod(1 - self.cues[cue] for cue in cues), cues

        return score_text


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train the character model on all `docs` and learn cues from `labels` (doc_id, label; 1 is toxic).

    Cues are learned from at most `max_examples` labelled documents, sampled by hash. Null labels are ignored,
    duplicate labels are averaged, and texts with the same words are deduplicated. Without labels there are no cues.
    """
    character_model = train_character_model(docs)
    sampled_labels = materialize(
        aggregate_labels(labels).orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    words = F.array_distinct(
        F.regexp_extract_all("restored", F.lit(r"\p{L}+"), 0)
    ).alias("words")
    deduplicated = (
        restore_texts(labelled_docs, character_model)
        .groupBy(words)
        .agg((F.avg("label") >= 0.5).alias("toxic"))
    )
    examples = materialize(
        deduplicated.select(
            F.xxhash64("words").alias("example"), "toxic", _extract_cues("words")
        )
    )
    class_counts = dict(examples.groupBy("toxic").count().collect())
    n_toxic = class_counts.get(True, 0)
    n_clean = class_counts.get(False, 0)
    occurrences = examples.select("example", "toxic", F.explode("cues").alias("cue"))
    predictive_cues = materialize(
        _select_predictive_cues(occurrences, (n_toxic + 1) / (n_toxic + n_clean + 2))
    )
    predictive_occurrences = occurrences.join(predictive_cues, "cue").select(
        "example", "toxic", "number"
    )
    return ToxicityModel(
        character_model,
        *_fit_noisy_or(
            predictive_cues.toArrow(),
            predictive_occurrences.toArrow(),
            n_toxic,
            n_clean,
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full text is toxic, and the matched `cues`.

    Null or empty texts have no cues and get the minimum score. Each row is scored independently using
    only its text, so duplicate rows get the same score and empty input gives empty output. Other columns
    are preserved unless an output column replaces them.
    """

    def build_batch_scorer() -> TextBatchFunction:
        score_text = model.scorer()
        result_type = pa.struct(
            [("score", pa.float64()), ("cues", pa.list_(pa.string()))]
        )
        return lambda texts: pa.array(
            [score_text(text.decode(errors="replace")) for text in texts], result_type
        )

    return with_struct_fields(
        docs, map_texts_per_task(build_batch_scorer, "score double, cues array<string>")
    )


def restore_texts(docs: DataFrame, character_model: CharacterModel) -> DataFrame:
    """Add `restored`, the deobfuscated, lowercased text used for scoring. Null texts become empty strings."""

    def build_batch_restorer() -> TextBatchFunction:
        restore = character_model.restorer()
        return lambda texts: pa.array(
            [restore(text.decode(errors="replace")) for text in texts], pa.string()
        )

    return docs.withColumn(
        "restored", map_texts_per_task(build_batch_restorer, "string")
    )


def _fit_noisy_or(
    predictive_cues: pa.Table, occurrences: pa.Table, n_toxic: int, n_clean: int
) -> tuple[dict[str, float], float]:
    """Fit cue and leak probabilities from `occurrences` of the predictive cues. `n_toxic` and `n_clean` count all examples.

    A high-confidence cue that also occurs in toxic documents without its top co-occurring cue is fixed at its
    smoothed precision, excluding the toxic documents they share. The rest are fitted by expectation maximisation,
    which shrinks cues that only occur alongside a stronger cue, or in duplicates of one document, towards zero.
    """
    predictive_cues = predictive_cues.sort_by("number")
    occurrences = occurrences.sort_by(
        [("example", "ascending"), ("number", "ascending")]
    )
    cues = predictive_cues["cue"].to_pylist()
    cue_indices = (
        predictive_cues["number"]
        .to_numpy()
        .searchsorted(occurrences["number"].to_numpy())
    )
    _, first_rows, doc_indices = np.unique(
        occurrences["example"].to_numpy(), return_index=True, return_inverse=True
    )
    is_toxic = occurrences["toxic"].to_numpy()[first_rows].astype(bool)
    doc_counts = np.bincount(cue_indices)
    toxic_counts = np.bincount(cue_indices, is_toxic[doc_indices])

    has_strong_evidence = predictive_cues["evidence"].to_numpy() > _PROOF
    in_toxic_doc = is_toxic[doc_indices]
    standalone_counts = toxic_counts - _max_cooccurrence_counts(
        cues,
        has_strong_evidence,
        cue_indices[in_toxic_doc],
        is_toxic.cumsum()[doc_indices[in_toxic_doc]],
    )
    precision = (standalone_counts + 0.5) / (
        standalone_counts + doc_counts - toxic_counts + 1
    )
    is_fixed = (
        has_strong_evidence
        & (precision > 0.8)
        & (standalone_counts > 0.1 * toxic_counts)
    )

    cue_probs, leak = np.where(is_fixed, precision, 0.5), 0.01
    for _ in range(_FIT_ITERATIONS):
        no_activation_probs = np.exp(
            np.bincount(doc_indices, np.log1p(-cue_probs)[cue_indices])
        )
        posterior_scale = is_toxic / (1 - (1 - leak) * no_activation_probs)
        expected_counts = cue_probs * np.bincount(
            cue_indices, posterior_scale[doc_indices]
        )
        cue_probs = np.where(
            is_fixed, precision, np.maximum(expected_counts - _DISCOUNT, 0) / doc_counts
        )
        leak = (leak * posterior_scale.sum() + n_toxic - is_toxic.sum() + 0.1) / (
            n_toxic + n_clean + 1
        )
    return {cue: float(prob) for cue, prob in zip(cues, cue_probs) if prob > 0}, float(
        leak
    )


def _max_cooccurrence_counts(
    cues: list[str],
    is_selected: np.ndarray,
    cue_indices: np.ndarray,
    doc_indices: np.ndarray,
) -> np.ndarray:
    """Return each selected cue's maximum document co-occurrence count with any cue that is not a prefix of it.

    All cues are checked for co-occurrence. Each cue's documents are stored as a bitset, and counts are cached per bitset.
    """
    doc_bitsets = np.zeros((doc_indices.max(initial=0) // 64 + 1, len(cues)), np.uint64)
    np.bitwise_or.at(
        doc_bitsets,
        (doc_indices // 64, cue_indices),
        np.uint64(1) << (doc_indices % 64).astype(np.uint64),
    )

    @cache
    def get_top_cooccurrences(bitset_bytes: bytes) -> list[tuple[str, int]]:
        bitset = np.frombuffer(bitset_bytes, np.uint64)
        counts = np.bitwise_count(
            doc_bitsets[bitset > 0] & bitset[bitset > 0, None]
        ).sum(axis=0)
        # A cue's prefixes are itself and at most one cue per prefix length, so taking one more guarantees a non-prefix.
        top_indices = counts.argpartition(max(len(cues) - len(_PREFIX_LENGTHS) - 2, 0))[
            -len(_PREFIX_LENGTHS) - 2 :
        ]
        return [(cues[index], counts[index]) for index in top_indices]

    max_counts = np.zeros(len(cues))
    for cue_index in np.flatnonzero(is_selected):
        cooccurrences = get_top_cooccurrences(doc_bitsets[:, cue_index].tobytes())
        max_counts[cue_index] = max(
            (
                count
                for other, count in cooccurrences
                if not cues[cue_index].startswith(other)
            ),
            default=0,
        )
    return max_counts


def _extract_cues(words_col: str) -> Column:
    """Extract the distinct prefix and whole-word `cues` from an array column of words."""

    def extract_word_cues(word: Column) -> Column:
        prefixes = F.array(
            *[F.substring(word, 1, length) for length in _PREFIX_LENGTHS]
        )
        valid_prefixes = F.slice(
            prefixes,
            1,
            F.greatest(F.length(word) - _PREFIX_LENGTHS.start + 1, F.lit(0)),
        )
        return F.array_append(valid_prefixes, F.concat(word, F.lit(_WORD_END_MARKER)))

    return F.array_distinct(F.flatten(F.transform(words_col, extract_word_cues))).alias(
        "cues"
    )


def _select_predictive_cues(occurrences: DataFrame, toxic_prior: float) -> DataFrame:
    """Return each `cue` found mostly in toxic documents, with its hash (`number`) and log-likelihood ratio (`evidence`)."""
    n_toxic = F.col("in_toxic")
    n_clean = F.col("in_clean")
    cue_counts = occurrences.groupBy("cue").agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    )
    precision = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    log_likelihood_ratio = n_toxic * F.log(precision / toxic_prior) + n_clean * F.log(
        (1 - precision) / (1 - toxic_prior)
    )
    predictive_cues = cue_counts.filter(
        (precision > (1 + toxic_prior) / 2) & (log_likelihood_ratio > _MIN_EVIDENCE)
    )
    return predictive_cues.select(
        "cue", F.xxhash64("cue").alias("number"), log_likelihood_ratio.alias("evidence")
    )
