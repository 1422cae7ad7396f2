"""Task-local suffix extraction, prefix hashing and sorting.

A suffix is a word plus the following words in its clause, up to a maximum depth. Whitespace is
normalized to one space after each word, so a phrase has the same bytes regardless of its original spacing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from settlebook.llm.texts import binary_array_from_buffers

# Phrases never span these characters.
CLAUSE_DELIMITERS = ".,;:!?\n\v\f\r"

_SPACE, _END = b" \n"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{CLAUSE_DELIMITERS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(CLAUSE_DELIMITERS),
)

# Maximum number of suffixes a task materializes per batch, regardless of text length.
_SUFFIXES_AT_ONCE = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Suffixes:
    """A batch of suffixes: `edges` holds word offsets into `text`, and suffix i spans `sizes[i]` words from word i."""

    text: np.ndarray
    edges: np.ndarray
    sizes: np.ndarray

    def prefix_hashes(self, seed: int) -> Iterator[np.ndarray]:
        """Yield hashes of each suffix's first word, first two words, and so on. Exhausted suffixes keep their hash."""
        words = binary_array_from_buffers(self.text, self.edges).dictionary_encode()
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
        )[words.indices]
        hashes = np.full(len(self.sizes), seed, np.uint64)
        for depth in range(self.sizes.max()):
            mixed = (
                hashes ^ np.roll(word_hashes, -depth)[: len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes = np.where(depth < self.sizes, mixed ^ mixed >> 32, hashes)
            yield hashes

    def spelled(self) -> tuple[np.ndarray, pa.Array]:
        """Return suffix indices and their bytes in matching order. Non-overlapping suffixes are extracted together."""
        stride = int(self.sizes.max())
        index_groups = [
            np.arange(start, len(self.sizes), stride)
            for start in range(min(stride, len(self.sizes)))
        ]
        spans = [
            self.edges[
                np.stack([indices, indices + self.sizes[indices]], axis=1).ravel()
            ]
            for indices in index_groups
        ]
        suffix_arrays = [
            binary_array_from_buffers(self.text, span).take(np.arange(0, len(span), 2))
            for span in spans
        ]
        return np.concatenate(index_groups), pa.concat_arrays(suffix_arrays)


def iter_suffixes(texts: list[bytes], max_depth: int) -> Iterator[Suffixes]:
    """Yield batches of suffixes, one suffix per word. Lowercases A-Z and splits on spaces, tabs and clause delimiters."""
    text_buffer = np.frombuffer(
        b"\n".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = (text_buffer != _SPACE) & (text_buffer != _END)
    clause_ids = np.flatnonzero(text_buffer == _END).searchsorted(
        np.flatnonzero(in_word[:-1] & ~in_word[1:])
    )
    sizes = np.minimum(
        np.bincount(clause_ids).cumsum()[clause_ids] - np.arange(len(clause_ids)),
        max_depth,
    ).astype(np.uint8)
    text = text_buffer[1:][in_word[1:] | in_word[:-1]]
    text[text == _END] = _SPACE
    word_offsets = find_word_boundaries(text)
    for start in range(0, len(sizes), _SUFFIXES_AT_ONCE):
        stop = start + _SUFFIXES_AT_ONCE
        yield Suffixes(text, word_offsets[start : stop + max_depth], sizes[start:stop])


def find_word_boundaries(text: np.ndarray) -> np.ndarray:
    """Return each word's start offset plus the final end offset. Every word must be followed by one space."""
    return np.append(0, np.flatnonzero(text == _SPACE) + 1)


def count_frequent_prefixes(
    words: np.ndarray,
    is_suffix_end: np.ndarray,
    weights: np.ndarray,
    is_required: np.ndarray,
    min_count: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Count frequent prefixes of the suffixes using multikey quicksort (Bentley and Sedgewick, 1997).

    `words` holds the concatenated suffixes. For each word, the other arrays give whether it ends its suffix,
    that suffix's occurrence count, and whether the prefix ending there is required regardless of frequency.
    Yields the index of each prefix's last word, its length in words and its count.

    A partition holds pointers to suffixes with a common prefix and is split three ways around a pivot word.
    The equal part represents a prefix, its total weight is the count, and its pointers advance by one word.
    Parts with fewer than `min_count` occurrences cannot contain a frequent prefix and are pruned unless required.
    Each vectorized pass splits all partitions at once, so no recursion is needed.
    """
    rng = np.random.default_rng(0)
    pruning_weights = np.where(is_required, min_count, weights)
    pointers = np.flatnonzero(np.roll(is_suffix_end, 1))
    sizes, depths = np.array([len(pointers)]), np.array([1])
    while len(pointers):
        starts = sizes.cumsum() - sizes
        pivots = pointers[starts + rng.integers(sizes)]
        pivot_diff = words[pointers] - words[pivots].repeat(sizes)
        is_equal = pivot_diff == 0
        counts = np.add.reduceat(weights[pointers] * is_equal, starts)
        should_emit = (counts >= min_count) | is_required[pivots]
        yield pivots[should_emit], depths[should_emit], counts[should_emit]

        partitions = [
            (pivot_diff < 0, 0),
            (is_equal & ~is_suffix_end[pointers], 1),
            (pivot_diff > 0, 0),
        ]
        pointers = np.concatenate([pointers[mask] + step for mask, step in partitions])
        sizes = np.concatenate(
            [np.add.reduceat(mask, starts) for mask, _ in partitions]
        )
        depths = np.concatenate([depths + step for _, step in partitions])[sizes > 0]
        sizes = sizes[sizes > 0]
        is_active = (
            np.add.reduceat(pruning_weights[pointers], sizes.cumsum() - sizes)
            >= min_count
        )
        pointers, sizes, depths = (
            pointers[is_active.repeat(sizes)],
            sizes[is_active],
            depths[is_active],
        )
