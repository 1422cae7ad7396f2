"""Detect benchmark contamination in documents using word-level Wu-Manber search.

Based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The patterns are the
word n-grams of the benchmark items. The search hashes a block of words, and a shift table gives the
minimum distance to the end of the next possible match, so most words in a clean document are never hashed.
At a candidate match, the block's hash selects a bucket whose n-grams are compared directly.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.llm.frames import fingerprint, with_struct_fields
from settlebook.llm.texts import map_texts, text_bytes
from settlebook.operators.frames import unique_column_name, union_all
from settlebook.scratch import materialize

WINDOW_WORDS = 10

# Approximate amount of benchmark text whose search tables are sent to the executors at once.
MAX_BENCHMARK_BYTES = 8 << 20

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_MATCH_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hit_words", pa.list_(pa.int32())),
        ("item_ids", pa.list_(pa.string())),
    ]
)

BenchmarkItem = tuple[str | None, list[bytes]]


class NgramMatcher:
    """Wu-Manber shift table and suffix buckets for all n-grams of `width` words in the given items."""

    def __init__(self, items: Sequence[BenchmarkItem], width: int) -> None:
        self.width = width
        self.block = min(width, 2 if width < 8 else 3)
        self.item_ids = [item_id for item_id, _ in items]
        self.texts = [b" ".join(words) + b" " for _, words in items]
        self.mask = (1 << (8 * sum(len(words) for _, words in items)).bit_length()) - 1
        self.shifts = bytearray([min(width - self.block + 1, 255)]) * (self.mask + 1)
        ngrams = np.empty(
            (sum(len(words) - width + 1 for _, words in items), 3), np.int64
        )
        ngram_index = 0
        for item_index, (_, words) in enumerate(items):
            offsets = [0, *accumulate(len(word) + 1 for word in words)]
            for end in range(self.block, len(words) + 1):
                suffix_hash = crc32(b" ".join(words[end - self.block : end]))
                self.shifts[suffix_hash & self.mask] = min(
                    self.shifts[suffix_hash & self.mask], max(width - end, 0)
                )
                if end >= width:
                    ngrams[ngram_index] = (
                        self._bucket(suffix_hash, words[end - width]),
                        item_index,
                        offsets[end - width],
                    )
                    ngram_index += 1
        self.buckets, self.items, self.offsets = ngrams[
            np.argsort(ngrams[:, 0])
        ].T.copy()

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, str | None]]:
        """Yield the starting word index and benchmark item ID of each n-gram match."""
        shifts = self.shifts
        mask = self.mask
        block_size = self.block
        end = self.width
        while end <= len(words):
            suffix_hash = crc32(b" ".join(words[end - block_size : end]))
            shift = shifts[suffix_hash & mask]
            if not shift:
                start = end - self.width
                bucket = self._bucket(suffix_hash, words[start])
                ngram = b" ".join(words[start:end]) + b" "
                for i in range(*self.buckets.searchsorted([bucket, bucket + 1])):
                    if self.texts[self.items[i]].startswith(ngram, self.offsets[i]):
                        yield start, self.item_ids[self.items[i]]
            end += shift or 1

    @staticmethod
    def _bucket(suffix_hash: int, first_word: bytes) -> int:
        """Compute the bucket key. Including the first word keeps buckets small for common suffixes."""
        return suffix_hash << 16 | crc32(first_word) & 0xFFFF


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram matches against `benchmark` (item_id, text).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. An n-gram
    is `window_words` consecutive words of an item; a shorter item is a single n-gram. Adds
    `n_words`, `n_hit` (the number of words covered by a match), `spans` (those words as zero-based
    [`start`, `end`) ranges), `item_ids` (sorted strings) and `contaminated`. Existing columns with
    these names are overwritten; all others are preserved.

    Null and empty texts have no words in either input. Each row is checked independently on its full text.
    Duplicate items count once. Items with a null ID still match but are omitted from `item_ids`.

    Documents are not shuffled if the benchmark fits in `max_benchmark_bytes`. A larger benchmark is
    searched in chunks, and matches from the additional chunks are joined back to the documents.
    """
    chunks = _chunk_benchmark(benchmark, max_benchmark_bytes)
    first_chunk, chunk_hits = next(chunks), []
    for chunk in chunks:
        hits = with_struct_fields(
            docs.select("text"), _find_matches(chunk, window_words)
        ).filter(F.size("hit_words") > 0)
        chunk_hits.append(
            materialize(
                hits.select(
                    fingerprint("text").alias("text"), "hit_words", "item_ids"
                ).distinct()
            )
        )

    hits_col = unique_column_name(docs, "found")
    prior_hits_col = unique_column_name(docs, "before")
    annotated = with_struct_fields(
        docs, F.struct(_find_matches(first_chunk, window_words).alias(hits_col))
    )
    hit_words = F.col(hits_col)["hit_words"]
    item_ids = F.col(hits_col)["item_ids"]
    if chunk_hits:
        agg_exprs = [
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("hit_words", "item_ids")
        ]
        merged = materialize(
            union_all(chunk_hits).groupBy("text").agg(*agg_exprs)
        ).select(F.struct("*").alias(prior_hits_col))
        annotated = annotated.join(
            merged, fingerprint("text") == F.col(prior_hits_col)["text"], "left"
        )
        hit_words = F.array_union(
            hit_words, F.coalesce(F.col(prior_hits_col)["hit_words"], F.array())
        )
        item_ids = F.array_union(
            item_ids, F.coalesce(F.col(prior_hits_col)["item_ids"], F.array())
        )
    result_columns = {
        "n_words": F.col(hits_col)["n_words"],
        "n_hit": F.size(hit_words).cast("long"),
        "spans": _positions_to_ranges(hit_words),
        "item_ids": F.sort_array(item_ids),
        "contaminated": F.size(hit_words) > 0,
    }
    return annotated.withColumns(result_columns).drop(hits_col, prior_hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` finds no match."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, window_words
    )
    return annotated.filter(~F.col("contaminated")).select("row.*")


def _chunk_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield at least one chunk of items. Only a single-item chunk may exceed `max_bytes`."""
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes()).distinct()
    chunk, chunk_bytes = [], 0
    for item_id, text in materialize(items.hint("rebalance")).toLocalIterator():
        if chunk and chunk_bytes + len(text) > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, _tokenize(bytes(text))))
        chunk_bytes += len(text) + 1
    yield chunk


def _find_matches(items: list[BenchmarkItem], window_words: int) -> Column:
    """Match texts against `items`, with one matcher per n-gram length so a short item does not reduce every shift."""
    items_by_width = defaultdict(list)
    for item_id, words in items:
        items_by_width[min(len(words), window_words)].append((item_id, words))
    matchers = [
        NgramMatcher(group, width) for width, group in items_by_width.items() if width
    ]

    def search(text: bytes) -> tuple[int, list[int], list[str]]:
        words = _tokenize(text)
        hit_words = set()
        item_ids = set()
        for matcher in matchers:
            for start, item_id in matcher.occurrences(words):
                hit_words.update(range(start, start + matcher.width))
                item_ids.add(item_id)
        return len(words), sorted(hit_words), sorted(item_ids - {None})

    result_schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return map_texts(
        lambda texts: pa.array([search(text) for text in texts], _MATCH_RESULT_TYPE),
        result_schema,
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _positions_to_ranges(positions: Column) -> Column:
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.arrays_zip(
        F.sort_array(starts).alias("start"), F.sort_array(ends).alias("end")
    )
