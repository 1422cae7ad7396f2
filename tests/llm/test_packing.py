import os
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from settlebook.llm import queries
from settlebook.llm.corpus import read_corpus_table
from settlebook.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    fix_dominant_sets,
    pack_pieces,
    plan_layouts,
)
from settlebook.llm.tokens import Vocabulary, tokenize_and_chunk
from tests.comparing import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def load(filename: str) -> Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return Vocabulary.load(filename, end_id=2)


@pytest.fixture(scope="module")
def vocabulary():
    return load(queries.TOKENIZER_FILE)


def reference_token_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]


@cache
def fewest_sequences(lengths: tuple[int, ...], capacity: int) -> int:
    """Return the optimal sequence count by trying every subset that can be packed with the first piece."""
    if not lengths:
        return 0
    first, *rest = lengths
    subsets = {
        subset for size in range(len(lengths)) for subset in combinations(rest, size)
    }
    remainders = (
        Counter(rest) - Counter(subset)
        for subset in subsets
        if first + sum(subset) <= capacity
    )
    return 1 + min(
        fewest_sequences(tuple(sorted(remainder.elements())), capacity)
        for remainder in remainders
    )


def packed_sequence_lengths(layouts: list) -> list[int]:
    return sorted(
        sum(length * count for length, count in runs)
        for runs, copies in layouts
        for _ in range(copies)
    )


def assert_contiguous(placements: list[tuple], capacity: int) -> int:
    """Assert that sorted (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in placements:
        assert offset == next_offsets[sequence_id] <= capacity - length
        next_offsets[sequence_id] += length
    assert list(next_offsets) == list(range(len(next_offsets)))
    return len(next_offsets)


@pytest.mark.parametrize("file", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(file):
    vocabulary, rng = load(file), Random(0)
    fragments = [
        *"  \n\n\t\r.,'aZ9é😀\x00\x1c\x85\xa0\u2003",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "...",
        "日本",
    ]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)),
        "",
    ]
    tokens = [
        token.decode(errors="ignore") for token in load(queries.TOKENIZER_FILE).ranks
    ]
    texts += [
        *tokens,
        *("".join(rng.choices(tokens, k=50)) for _ in range(1000)),
        "a" * 300_000,
        " " * 300_000,
    ]
    ids, sizes = vocabulary.encoder()([text.encode() for text in texts])
    assert [
        token_ids.tolist()
        for token_ids in np.split(ids.view("<u4"), sizes.cumsum()[:-1])
    ] == reference_token_ids(vocabulary, texts)
    assert bool(vocabulary.ranks) == (file == queries.TOKENIZER_FILE)


def test_encodes_long_runs_of_unicode_whitespace(vocabulary):
    texts = ["start" + "\xa0 " * 600_000 + "end", "\n\u3000" * 2000]
    ids, sizes = vocabulary.encoder()([text.encode() for text in texts])
    assert [
        token_ids.tolist()
        for token_ids in np.split(ids.view("<u4"), sizes.cumsum()[:-1])
    ] == reference_token_ids(vocabulary, texts)


def test_token_ids_are_independent_of_segment_boundaries(vocabulary, monkeypatch):
    monkeypatch.setattr("settlebook.llm.tokens._STRETCH_BYTES", 0)
    fragments = [
        *"   \n\n\t\r\v.'aZ9é😀\xa0",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "x" * 1000,
    ]
    text = "".join(Random(5).choices(fragments, k=20_000))
    ids, _ = vocabulary.encoder()([text.encode()])
    assert [ids.view("<u4").tolist()] == reference_token_ids(vocabulary, [text])


def test_fixing_dominant_sets_preserves_optimal_sequence_count():
    rng, set_sizes = Random(1), set()
    for _ in range(600):
        lengths = sorted(
            rng.randint(rng.choice([1, 5, 7]), rng.choice([12, 16, 30]))
            for _ in range(9)
        )
        fixed, remaining_counts = fix_dominant_sets(Counter(lengths), 30)
        remainder = tuple(sorted(remaining_counts.elements()))
        assert len(packed_sequence_lengths(fixed)) + fewest_sequences(
            remainder, 30
        ) == fewest_sequences(tuple(lengths), 30)
        assert (
            sum(packed_sequence_lengths(fixed)) + sum(remainder) == sum(lengths)
            and max(packed_sequence_lengths(fixed), default=0) <= 30
        )
        set_sizes |= {sum(count for _, count in runs) for runs, _ in fixed}
    assert set_sizes == {1, 2, 3}


def test_histogram_best_fit_matches_per_piece_best_fit():
    rng = Random(2)
    for _ in range(200):
        lengths, bin_loads = (
            rng.choices(rng.sample(range(1, 51), rng.randint(1, 12)), k=80),
            [],
        )
        for length in sorted(lengths, reverse=True):
            best_load = max(
                (bin_load for bin_load in bin_loads if bin_load + length <= 50),
                default=0,
            )
            bin_loads = [
                *(Counter(bin_loads) - Counter([best_load])).elements(),
                best_load + length,
            ]
        assert packed_sequence_lengths(
            best_fit_decreasing(Counter(lengths), 50)
        ) == sorted(bin_loads)


def test_layout_plan_is_compact_and_complete_for_trillions_of_pieces():
    rng = Random(3)
    counts = {
        length: rng.randrange(1, 10**13 // (length + 100)) for length in range(1, 1025)
    }
    layouts = plan_layouts(counts, 1024)
    packed_counts = Counter()
    for runs, num_sequences in layouts:
        packed_counts.update({length: count * num_sequences for length, count in runs})
    assert packed_counts == counts and len(layouts) <= 4 * 1024


def test_packing_round_trips_documents_including_edge_cases(spark, vocabulary):
    rng = Random(4)
    input_rows = [
        (doc_id, generate_prose(rng, rng.choice([1, 5, 12, 40])))
        for doc_id in range(200)
    ]
    input_rows += [
        (200, None),
        (201, ""),
        (202, generate_prose(rng, 20_000)),
        (203, " a" * 63),
        (204, " a" * 64),
        (None, "x"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*input_rows, input_rows[-1]]), "piece", "length", "ids"
    ).repartition(3)
    packed = pack_pieces(tokenize_and_chunk(docs, vocabulary, 64), 64)

    actual = Counter()
    for ids, length, pieces in assemble_sequences(packed).drop("sequence_id").collect():
        ids = np.frombuffer(ids, "<u4").tolist()
        assert len(ids) == length <= 64
        actual.update(
            (piece.doc_id, piece.start, *ids[piece.offset :][: piece.length])
            for piece in pieces
        )
    expected = Counter()
    for (doc_id, _), ids in zip(
        input_rows, reference_token_ids(vocabulary, [text for _, text in input_rows])
    ):
        bounds = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected.update(
            {
                (doc_id, start, *ids[start:end]): 2 if doc_id is None else 1
                for start, end in zip(bounds, bounds[1:])
            }
        )
    assert actual == expected


def test_skewed_lengths_pack_fully_and_identically_across_partition_counts(spark):
    lengths = [7] * 3000 + [3] * 2000 + [1] * 1000 + [2] * 1000 + [10] * 5
    pieces = table(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    packings = [
        pack_pieces(pieces.repartition(partitions), 10) for partitions in (1, 5)
    ]
    first, second = (
        rows(packed, "sequence_id", "offset", "length", "doc_id") for packed in packings
    )
    assert (
        first == second
        and assert_contiguous([row[:3] for row in first], 10) == sum(lengths) // 10
    )


def test_packing_preserves_duplicates_and_extra_columns(spark):
    pieces = table(spark, [(1, 0, 3)] * 10 + [(None, None, 1)], PIECES_SCHEMA)
    packed = pack_pieces(with_conflicting_columns(pieces, "_row", "rank", "offset"), 10)
    assert (
        assert_contiguous(rows(packed, "sequence_id", "offset", "length"), 10) == 4
        and packed.count() == 11
    )
    assert set(rows(packed, "_row", "rank", *CONFLICTING_COLUMN_NAMES)) == {
        ("mine",) * (len(CONFLICTING_COLUMN_NAMES) + 2)
    }


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(table(spark, [(1, 0, 5), (2, 0, length)], PIECES_SCHEMA), 10)


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert assemble_sequences(
        pack_pieces(tokenize_and_chunk(make_documents(spark, []), vocabulary, 8), 8)
    ).isEmpty()


def test_packed_documents_query_packs_all_tokens_with_little_padding(
    spark, vocabulary, corpus_folder
):
    packed = queries.packed_documents(spark, corpus_folder).cache()
    doc_ids, texts = zip(
        *rows(read_corpus_table(spark, corpus_folder, "documents"), "doc_id", "text")
    )
    tokens_by_doc = dict(zip(doc_ids, reference_token_ids(vocabulary, texts)))
    packed_counts = Counter()
    for doc_id, piece, start, length, checksum in rows(
        packed, "doc_id", "piece", "start", "length", "ids_crc32"
    ):
        assert start == packed_counts[doc_id] and (piece == 0 or length == 1024)
        assert checksum == crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        assert_contiguous(rows(packed, "sequence_id", "offset", "length"), 1024)
        <= 1.01 * packed_counts.total() / 1024
    )
