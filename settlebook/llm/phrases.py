"""Compute exact counts of all frequent phrases in a corpus by partitioning and sorting suffixes.

The suffix starting at each word is bucketed by its first word. Each bucket then holds all occurrences
of its phrases, so rare phrases can be pruned during the sort and only frequent ones are emitted as rows.

A first word that would skew a bucket is a *hot prefix*: its suffixes are bucketed by two words, or three
if the pair is also hot, and so on. Buckets emit partial counts for hot prefixes, however small, and Spark
sums them. Hot prefixes are estimated from a sample of word positions across all texts. The estimate only
affects load balancing, never the counts.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from settlebook.llm.suffixes import (
    Suffixes,
    count_frequent_prefixes,
    iter_suffixes,
    find_word_boundaries,
)
from settlebook.llm.texts import (
    binary_array_to_buffers,
    binary_array_from_buffers,
    limit_arrow_batch_size,
    text_bytes,
)
from settlebook.scratch import materialize

UNKNOWN_LANGUAGE = "und"

# Target amount of input text per bucket.
BUCKET_BYTES = 8 << 20

# Use one sort task per bucket up to this limit. Above it, each task sorts several buckets sequentially.
_MAX_TASKS = 1 << 18

# Word positions sampled per bucket, and the sample count at which a prefix is considered hot.
_SAMPLES_PER_BUCKET, _SAMPLES_OF_A_CROWD = 256, 16

# Size of the hot prefix bitmap in 64-bit cells per bucket, capped at 16 MB in total.
_CELLS_PER_BUCKET, _MAX_CELLS = 64, 1 << 21

# Number of new suffixes a bucket buffers before merging duplicates.
_SUFFIXES_BETWEEN_MERGES = 1 << 21

# Metadata shuffled with each suffix: word count, hot prefix length in words, and occurrence count.
_SUFFIX_METADATA_DTYPE = np.dtype([("size", "u1"), ("spread", "u1"), ("copies", "<u4")])


@dataclass(frozen=True)
class _PartitionPlan:
    """The number of `buckets` and a bitmap of hot prefix hashes. A collision only marks an extra prefix as hot."""

    buckets: int
    cells: np.ndarray

    def route(self, suffixes: Suffixes, lang: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's bucket ID and the length of its hot prefix in words."""
        keys = np.zeros(len(suffixes.sizes), np.uint64)
        hot_lengths = np.zeros_like(suffixes.sizes)
        for depth, hashes in enumerate(
            suffixes.prefix_hashes(xxh3_64_intdigest(lang.encode()))
        ):
            pending = np.flatnonzero((hot_lengths == depth) & (suffixes.sizes > depth))
            keys[pending] = hashes = hashes[pending]
            hot_lengths[pending] += (
                self.cells[(hashes >> 6) % len(self.cells)] >> (hashes & 63) & 1 == 1
            )
        return (keys % self.buckets).astype(np.int32), hot_lengths


def count_phrases(
    docs_df: DataFrame, max_words: int, min_count: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Count the phrases of up to `max_words` words that occur at least `min_count` times in a language.

    Returns (lang, phrase, words, count) rows. Text is lowercased (A-Z only), then split into clauses on
    `CLAUSE_DELIMITERS` and into words on spaces and tabs. A phrase is a space-joined n-gram within a clause,
    and its occurrences may overlap. The empty phrase (zero words) is always included and holds the total
    word count of its language.

    A null language becomes "und", and null text has no words. Duplicate rows are each counted, and text may
    be of any length. Other columns are ignored regardless of name. Empty input returns an empty DataFrame.
    """
    if (
        not 1 <= max_words <= np.iinfo(_SUFFIX_METADATA_DTYPE["size"]).max
        or min_count < 1
    ):
        raise ValueError(
            f"cannot count phrases of up to {max_words} words that occur {min_count} times"
        )
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts_df = docs_df.select(lang.alias("lang"), text_bytes().alias("text"))

    def emit_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_suffixes(lang, suffixes, plan)
            for lang, suffixes in _iter_suffixes_by_language(batches, max_words)
        )

    def count_group(
        key: tuple[pa.Scalar, ...], packed_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = _count_bucket(_unpack_suffixes(packed_batches), min_count)
        yield counts.add_column(0, "lang", pa.repeat(key[0], len(counts)))

    with limit_arrow_batch_size(docs_df.sparkSession):
        plan = _plan_partitions(texts_df, max_words, bucket_bytes)
        packed_df = texts_df.mapInArrow(
            emit_suffixes, "lang string, bucket int, suffixes binary, marks binary"
        )
        # Partition directly by ID: hash partitioning would give some tasks several buckets and others none.
        grouped = packed_df.repartitionById(
            min(plan.buckets, _MAX_TASKS), "bucket"
        ).groupBy("lang", "bucket")
        partial_counts_df = grouped.applyInArrow(
            count_group, "lang string, phrase binary, words int, count long"
        )
        totals_df = partial_counts_df.groupBy(
            "lang", F.col("phrase").cast("string"), "words"
        ).agg(F.sum("count").alias("count"))
        return materialize(
            totals_df.filter((F.col("count") >= min_count) | (F.col("words") == 0))
        )


def _plan_partitions(
    texts_df: DataFrame, max_words: int, bucket_bytes: int
) -> _PartitionPlan:
    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 1
    num_buckets = max(
        ceil(total_bytes / bucket_bytes),
        int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    bitmap = np.zeros(min(num_buckets * _CELLS_PER_BUCKET, _MAX_CELLS), np.uint64)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for lang, suffixes in _iter_suffixes_by_language(batches, max_words):
            target_samples = (
                _SAMPLES_PER_BUCKET
                * num_buckets
                * (np.ptp(suffixes.edges) / total_bytes)
            )
            sampled = np.flatnonzero(
                rng.random(len(suffixes.sizes)) * len(suffixes.sizes) < target_samples
            )
            for depth, hashes in enumerate(
                suffixes.prefix_hashes(xxh3_64_intdigest(lang.encode()))
            ):
                yield pa.record_batch(
                    {
                        "prefix": hashes[sampled[suffixes.sizes[sampled] > depth]].view(
                            np.int64
                        )
                    }
                )

    sample_counts_df = (
        texts_df.mapInArrow(sample_prefixes, "prefix long").groupBy("prefix").count()
    )
    cell = (F.shiftrightunsigned("prefix", 6) % len(bitmap)).alias("cell")
    bits = F.bit_or(F.expr("shiftleft(1L, int(prefix & 63))")).alias("bits")
    nonzero_cells = (
        sample_counts_df.filter(F.col("count") >= _SAMPLES_OF_A_CROWD)
        .groupBy(cell)
        .agg(bits)
        .toArrow()
    )
    bitmap[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return _PartitionPlan(num_buckets, bitmap)


def _iter_suffixes_by_language(
    batches: Iterable[pa.RecordBatch], max_words: int
) -> Iterator[tuple[str, Suffixes]]:
    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang[lang].append(text)
        yield from (
            (lang, suffixes)
            for lang in texts_by_lang
            for suffixes in iter_suffixes(texts_by_lang[lang], max_words)
        )


def _pack_suffixes(
    lang: str, suffixes: Suffixes, plan: _PartitionPlan
) -> pa.RecordBatch:
    """Serialize distinct suffixes into one row per bucket, to avoid a Spark row for every word in the corpus."""
    (bucket_ids, hot_lengths), (order, suffix_bytes) = (
        plan.route(suffixes, lang),
        suffixes.spelled(),
    )
    metadata = {
        "size": suffixes.sizes[order],
        "spread": hot_lengths[order],
        "copies": np.ones(len(order), np.int64),
    }
    distinct = _merge_duplicate_suffixes(
        pa.table({"bucket": bucket_ids[order], "suffix": suffix_bytes, **metadata})
    ).sort_by("bucket")
    text, offsets = binary_array_to_buffers(distinct["suffix"].combine_chunks())
    packed_metadata = np.rec.fromarrays(
        [distinct[name].to_numpy() for name in _SUFFIX_METADATA_DTYPE.names],
        _SUFFIX_METADATA_DTYPE,
    )
    boundaries = np.flatnonzero(
        np.diff(distinct["bucket"].to_numpy(), prepend=-1, append=-1)
    )
    columns = {
        "lang": pa.repeat(lang, len(boundaries) - 1),
        "bucket": distinct["bucket"].to_numpy()[boundaries[:-1]],
        "suffixes": binary_array_from_buffers(text, offsets[boundaries]),
        "marks": binary_array_from_buffers(
            np.frombuffer(packed_metadata, np.uint8),
            boundaries * _SUFFIX_METADATA_DTYPE.itemsize,
        ),
    }
    return pa.record_batch(columns)


def _unpack_suffixes(packed_batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Deserialize a bucket's suffixes, merging duplicates periodically since every mapper emits the common ones."""
    tables, num_unmerged = [], 0
    for batch in packed_batches:
        text, metadata = binary_array_to_buffers(batch["suffixes"])[
            0
        ], binary_array_to_buffers(batch["marks"])[0].view(_SUFFIX_METADATA_DTYPE)
        suffix_bytes = binary_array_from_buffers(
            text,
            find_word_boundaries(text)[
                np.append(0, metadata["size"].cumsum(dtype=np.int64))
            ],
        )
        tables.append(
            pa.table(
                {
                    "suffix": suffix_bytes,
                    **{
                        name: metadata[name].astype(np.int64)
                        for name in _SUFFIX_METADATA_DTYPE.names
                    },
                }
            )
        )
        num_unmerged += len(metadata)
        if num_unmerged > _SUFFIXES_BETWEEN_MERGES:
            tables = [_merge_duplicate_suffixes(pa.concat_tables(tables))]
            num_unmerged = 0
    return pa.concat_tables(tables)


def _merge_duplicate_suffixes(suffixes: pa.Table) -> pa.Table:
    """Merge duplicate rows by summing `copies`, which must be the last column."""
    grouped = suffixes.group_by(suffixes.column_names[:-1], use_threads=False)
    return grouped.aggregate([("copies", "sum")]).rename_columns(
        {"copies_sum": "copies"}
    )


def _count_bucket(suffixes: pa.Table, min_count: int) -> pa.RecordBatch:
    """Return (phrase, words, count) rows for a bucket's frequent phrases, hot prefixes and the empty phrase."""
    text, _ = binary_array_to_buffers(suffixes["suffix"].combine_chunks())
    sizes, hot_lengths, occurrences = (
        suffixes[name].to_numpy() for name in _SUFFIX_METADATA_DTYPE.names
    )
    boundaries = find_word_boundaries(text)
    ends = sizes.cumsum()
    word_ids = (
        binary_array_from_buffers(text, boundaries)
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_last = np.zeros(len(word_ids), bool)
    is_last[ends - 1] = True
    is_hot = np.arange(len(word_ids)) < (ends - sizes + hot_lengths).repeat(sizes)
    prefixes = count_frequent_prefixes(
        word_ids, is_last, occurrences.repeat(sizes), is_hot, min_count
    )
    last_indices, depths, counts = map(np.concatenate, zip(*prefixes))
    phrases = [
        text[start : stop - 1].tobytes()
        for start, stop in zip(
            boundaries[last_indices + 1 - depths], boundaries[last_indices + 1]
        )
    ]
    columns = {
        "phrase": pa.array([b"", *phrases], pa.binary()),
        "words": np.append(0, depths).astype(np.int32),
        "count": np.append(occurrences.sum(), counts),
    }
    return pa.record_batch(columns)
