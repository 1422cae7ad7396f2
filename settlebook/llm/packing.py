"""Pack document chunks into as few training sequences as possible.

Chunks of equal length are interchangeable, so the corpus is a single bin-packing instance described by
a histogram of at most `capacity` lengths. The Martello-Toth reduction (1990) first fixes the sequences
guaranteed to appear in some optimal packing, and best-fit decreasing packs the remainder. Both operate
on counts rather than individual chunks and return a few layouts, each with a sequence count.

Spark then ranks the chunks of each length and assigns the nth chunk to the nth slot of that length.
The result matches a single-machine packing, regardless of how the corpus is partitioned.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.operators.frames import unique_column_name
from settlebook.operators.groups import SlicedGroups
from settlebook.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


class SequenceLayout(NamedTuple):
    """A layout of (chunk length, chunk count) `runs` and the number of `sequences` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def pack_pieces(chunks_df: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each (doc_id, piece, length) row a zero-based `sequence_id` and an `offset` within that sequence.

    A sequence holds at most `capacity` tokens and has no gaps. Chunks of equal length are assigned to
    slots in a pseudorandom order based on `seed`, to avoid packing neighbouring documents together.

    Duplicate rows and rows with a null `doc_id` or `piece` are packed normally. Raises ValueError if a
    length is null or outside [1, `capacity`]. Existing `sequence_id` and `offset` columns are overwritten,
    and all other columns are preserved. Empty input returns an empty DataFrame.
    """
    row_id_col = unique_column_name(chunks_df, "row")
    indexed_df = materialize(
        chunks_df.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    length = F.col("length").cast("long")
    counts = dict(
        indexed_df.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    # Safe to broadcast: each length adds at most a few layouts, so the table size depends only on the capacity.
    slots_df = F.broadcast(
        chunks_df.sparkSession.createDataFrame(
            _build_slot_table(plan_layouts(counts, capacity))
        )
    )
    hashed_df = indexed_df.select(
        row_id_col, length, F.xxhash64(F.lit(seed), "doc_id", "piece").alias("ticket")
    )
    ranked_df = SlicedGroups(["length"]).running(
        hashed_df, ["ticket", row_id_col], sums={"rank": F.lit(1)}
    )
    slot_index = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    assigned_df = ranked_df.join(slots_df, "length").filter(
        F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    )
    assigned_df = assigned_df.select(
        row_id_col,
        (
            F.col("first_sequence") + F.call_function("div", slot_index, per_sequence)
        ).alias("sequence_id"),
        (F.col("first_offset") + slot_index % per_sequence * F.col("length")).alias(
            "offset"
        ),
    )
    return indexed_df.join(assigned_df, row_id_col).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with `ids`, `length` and `pieces` sorted by offset.

    `pieces` gives the trainer the attention boundaries and the source document of each token.
    """
    chunk = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(chunk)).alias("pieces"),
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        "length",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Plan layouts for a chunk length histogram using dominance reduction, then best-fit decreasing."""
    fixed_layouts, remaining = fix_dominant_sets(counts, capacity)
    return fixed_layouts + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[SequenceLayout], Counter[int]]:
    """Return layouts of up to three chunks that belong to an optimal packing, and the remaining chunk counts.

    A dominant set stays dominant when other chunks are removed, so all its copies are fixed at once.
    Removing chunks can make other sets dominant, so the scan repeats until no more are found.
    """
    remaining = +Counter(counts)
    fixed_layouts = []
    changed = True
    lengths = sorted(remaining)
    while changed:
        changed = False
        for length in lengths[::-1]:
            while remaining[length] and (
                dominant_set := Counter(
                    _find_dominant_set(length, remaining, lengths, capacity)
                )
            ):
                num_sequences = min(
                    remaining[member] // count for member, count in dominant_set.items()
                )
                fixed_layouts.append(
                    SequenceLayout(tuple(dominant_set.items()), num_sequences)
                )
                for member, count in dominant_set.items():
                    remaining[member] -= num_sequences * count
                    if not remaining[member]:
                        del remaining[member], lengths[bisect_left(lengths, member)]
                changed = True
    return fixed_layouts, remaining


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Assign each chunk, longest first, to the fullest sequence with enough free space.

    A sequence that receives a chunk remains the best fit until another of that length no longer fits.
    Identical sequences can therefore be filled in bulk, and each length splits at most one group into three.
    """
    layouts_by_space = [(capacity, SequenceLayout((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, (runs, num_sequences) = layouts_by_space.pop(
                bisect_left(layouts_by_space, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            remaining -= num_filled * per_sequence
            insort(
                layouts_by_space,
                (
                    free_space - per_sequence * length,
                    SequenceLayout((*runs, (length, per_sequence)), num_filled),
                ),
            )
            if num_filled < num_sequences:
                insort(
                    layouts_by_space,
                    (free_space, SequenceLayout(runs, num_sequences - num_filled)),
                )
    return [layout for _, layout in layouts_by_space if layout.runs]


def _find_dominant_set(
    length: int, remaining: Counter[int], lengths: Sequence[int], capacity: int
) -> list[int]:
    """Return the chunk lengths of a dominant set containing `length`, or an empty list if none is found.

    A set is dominant if any other feasible choice of additional chunks fits into the slots of those chosen.
    """

    def iter_ascending(above: int) -> Iterator[int]:
        for i in range(bisect_right(lengths, above), len(lengths)):
            yield from repeat(
                lengths[i], min(remaining[lengths[i]] - (lengths[i] == length), 3)
            )

    def find_longest(limit: int, *used: int) -> int:
        candidates = (lengths[i] for i in reversed(range(bisect_right(lengths, limit))))
        return next(
            (
                other
                for other in candidates
                if remaining[other] > (length, *used).count(other)
            ),
            0,
        )

    def can_fit(count: int, above: int) -> bool:
        shortest = list(islice(iter_ascending(above), count))
        return len(shortest) == count and sum(shortest) <= free_space

    free_space = capacity - length
    first = find_longest(free_space)
    if not first:
        return [length]
    if first == free_space:
        return [length, first]
    if can_fit(3, above=0):
        return []
    short_lengths = (
        size
        for size in lengths[: bisect_right(lengths, free_space // 2)]
        if remaining[size] > (size == length)
    )
    if all(
        size + find_longest(free_space - size, size) <= first for size in short_lengths
    ):
        return [length, first]
    second = find_longest(free_space - first, first)
    return [length, first, second] if second and not can_fit(2, above=second) else []


def _build_slot_table(layouts: Sequence[SequenceLayout]) -> pa.Table:
    """Build one row per layout run, with its range of one-based chunk ranks and the position of its first chunk."""
    slots, assigned, first_sequence = [], Counter(), 0
    for runs, num_sequences in layouts:
        offset = 0
        for length, count in runs:
            slots.append(
                (
                    length,
                    assigned[length] + 1,
                    assigned[length] + count * num_sequences,
                    first_sequence,
                    count,
                    offset,
                )
            )
            assigned[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    return pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, slot)) for slot in slots], schema
    )
