"""Restore words obfuscated by leetspeak, spacing or repeated letters.

Text is modeled as the output of a character language model passed through a noisy channel, which
may replace a letter with a look-alike, insert a separator between letters, or repeat a letter. Each
suspicious span becomes a lattice of candidates, and Viterbi decoding finds the most likely source
text under the language model and the channel. Plain words have a single candidate.

Three characters of context cannot distinguish "worthles" from "worthless" or find the end of a spelled-out
word, so the model can also emit a common word as a unit, with a probability based on its corpus frequency.
"""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from io import StringIO
from itertools import chain, groupby, product
from math import inf, log
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.llm.texts import iter_text_chunks, limit_arrow_batch_size, text_bytes
from settlebook.scratch import materialize

# Maps each leetspeak character to the letters it can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}

# Characters that can separate the letters of a spelled-out word.
SEPARATORS = " ._*-"

# Channel log-probabilities of a look-alike, a separator, a repetition, and a specific digit or mark within its class.
_LOG_LOOK_ALIKE = log(0.05)
_LOG_SEPARATOR = log(0.3)
_LOG_REPETITION = log(0.05)
_LOG_ONE_OF_KIND = log(0.1)

# Log-probability that a word is spelled out.
_SPELLED_OUT_LOG_PROB = log(0.001)

# The alphabet is a-z plus four character classes. Each symbol is predicted from the previous three.
_OTHER_LETTER, _DIGIT, _MARK, _SPACE = range(26, 30)
_SYMBOLS, _ORDER = 30, 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)

# The vocabulary keeps the most frequent corpus words. All others are scored character by character.
MAX_VOCAB_SIZE = 100_000

# A task flushes its partial word counts when it has buffered more than this many.
_MAX_WORDS_IN_MEMORY = 1 << 20

_LETTER = r"[^\W\d_]"
_LETTER_OR_LOOK_ALIKE = r"(?:[^\W_]|[@$!|+])"
_SPELLED_OUT_RE = re.compile(
    rf"(?<!{_LETTER_OR_LOOK_ALIKE})(?:{_LETTER_OR_LOOK_ALIKE}[{SEPARATORS}]++){{2,}}{_LETTER_OR_LOOK_ALIKE}(?![^\W_])"
)
_OBFUSCATION_RE = re.compile(
    rf"(?P<double>{_LETTER})(?P=double){_LETTER}*+|{_SPELLED_OUT_RE.pattern}"
    rf"|[\d@$!|+](?:(?={_LETTER})|(?<={_LETTER}[\d@$]))"
)
_REPEATS = re.compile(r"(.)(?=\1)")
_TRIPLE = re.compile(r"(.)\1\1")
_REST_OF_WORD_RE = re.compile(r"\S*")

# A possible source text at one lattice position, and its channel log-probability.
Candidate = tuple[str, float]

# A path's decoded text as a linked list: the last piece and the previous backpointer.
Backpointer = tuple[str, "Trail"] | None

# Decoder state: the symbol context and the current vocabulary word prefix (None when scoring by character).
State = tuple[int, str | None]


@dataclass(frozen=True)
class CharacterModel:
    """Language model with log-probabilities for each symbol given its context and for each vocabulary word."""

    log_probabilities: np.ndarray
    words: Mapping[str, float]

    def restorer(self) -> Callable[[str], str]:
        """Return a function that lowercases a text and restores its obfuscated words."""
        decode = lru_cache(1 << 16)(
            lambda span: _viterbi_decode(_build_lattice(span), self)
        )
        collapsed_vocab = set(_REPEATS.sub("", "\n".join(self.words)).split())

        def is_unobfuscated(text: str, match: re.Match) -> bool:
            """Check that a word has no triple letter and is either known or unknown even with repeats collapsed."""
            start = match.start()
            while start and text[start - 1].isalpha():
                start -= 1
            word = text[start : match.end()]
            return (
                word in self.words or _REPEATS.sub("", word) not in collapsed_vocab
            ) and not _TRIPLE.search(word)

        def restore(text: str) -> str:
            text = text.lower()
            pieces = []
            last_end = 0
            search_pos = 0
            while match := _OBFUSCATION_RE.search(text, search_pos):
                start, search_pos = match.span()
                if match["double"] and is_unobfuscated(text, match):
                    continue
                while start > last_end and not text[start - 1].isspace():
                    start -= 1
                search_pos = _REST_OF_WORD_RE.match(text, search_pos).end()
                pieces += text[last_end:start], decode(text[start:search_pos])
                last_end = search_pos
            return "".join([*pieces, text[last_end:]])

        return restore

    def continuations(self, state: State, text: str) -> Iterator[tuple[State, float]]:
        """Yield (next state, log-probability) for emitting `text`. Vocabulary word scores include a trailing space."""
        (context, word), char_log_prob = state, 0.0
        for symbol in _encode_symbols(text.encode()):
            ngram = context * _SYMBOLS + symbol
            char_log_prob = char_log_prob + self.log_probabilities.item(ngram)
            context = ngram % _NUM_CONTEXTS
        if not text:
            yield state, 0.0
        elif text.isalpha():
            if not word:
                yield (context, None), char_log_prob
            if word is not None and self._begins_a_word(word + text):
                yield (context, word + text), 0.0
        elif not word:
            yield (context, ""), char_log_prob
        elif word in self.words:
            yield (context, ""), self.words[word] + (
                0.0 if text == " " else char_log_prob
            )

    def _begins_a_word(self, prefix: str) -> bool:
        index = bisect_left(self._sorted_words, prefix)
        return index < len(self.words) and self._sorted_words[index].startswith(prefix)

    @cached_property
    def _sorted_words(self) -> list[str]:
        return sorted(self.words)


def train_character_model(
    docs: DataFrame, max_vocab_size: int = MAX_VOCAB_SIZE
) -> CharacterModel:
    """Train a model from character 4-gram and word counts. Both tables are bounded regardless of corpus size."""
    texts = docs.select(text_bytes().alias("text"))
    with limit_arrow_batch_size(docs.sparkSession):
        return CharacterModel(
            _compute_ngram_log_probs(texts),
            _compute_word_log_probs(texts, max_vocab_size),
        )


def _compute_word_log_probs(texts: DataFrame, max_vocab_size: int) -> dict[str, float]:
    """Return log-probabilities of the most frequent words that occur more than once, sorted by word."""

    def merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(counts)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return totals.rename_columns(
            {"values": "word", "counts_sum": "seen"}
        ).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = []
        for chunk in chain.from_iterable(
            iter_text_chunks(batch["text"]) for batch in batches
        ):
            normalized = pa.array([b" ".join(chunk).translate(_LETTERS_ONLY_TABLE)])
            counts.append(
                pa.RecordBatch.from_struct_array(
                    pc.split_pattern(normalized, " ").flatten().value_counts()
                )
            )
            if sum(map(len, counts)) > _MAX_WORDS_IN_MEMORY:
                yield from merge_counts(counts)
                counts = []
        yield from merge_counts(counts) if counts else ()

    partial_counts = texts.mapInArrow(count_partition, "word binary, seen long").filter(
        F.length("word") > 0
    )
    word = F.lower(F.make_valid_utf8(F.col("word").cast("string"))).alias("word")
    counts = materialize(
        partial_counts.groupBy(word)
        .agg(F.sum("seen").alias("seen"))
        .filter(F.col("seen") > 1)
    )
    total = counts.agg(F.sum("seen")).first()[0]
    top_words = counts.orderBy(F.desc("seen"), "word").limit(max_vocab_size)
    return {
        row["word"]: log(row["seen"] / total)
        for row in top_words.toArrow().sort_by("word").to_pylist()
    }


def _compute_ngram_log_probs(texts: DataFrame) -> np.ndarray:
    """Compute character n-gram log-probabilities with interpolated Witten-Bell smoothing."""
    num_ngrams = _NUM_CONTEXTS * _SYMBOLS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_ngrams, np.int64)
        for batch in filter(len, batches):
            for chunk in iter_text_chunks(batch["text"]):
                symbols = np.frombuffer(
                    _encode_symbols(b"   ".join([b"", *chunk]) + b" "), np.uint8
                )
                ngrams = symbols[: 1 - _ORDER].astype(np.int32)
                for offset in range(1, _ORDER):
                    ngrams = ngrams * _SYMBOLS + symbols[offset : offset + len(ngrams)]
                counts += np.bincount(ngrams, minlength=num_ngrams)
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_partition, "gram long, seen long")
    totals = partial_counts.groupBy("gram").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.bincount(
        totals["gram"].to_numpy(), totals["seen"].to_numpy(), num_ngrams
    ).reshape([_SYMBOLS] * _ORDER)
    counts_by_order = [
        counts.sum(axis=tuple(range(num_axes))) for num_axes in reversed(range(_ORDER))
    ]
    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order_counts in counts_by_order:
        num_types = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probabilities = (order_counts + num_types * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + num_types
        )
    return np.log(probabilities).astype(np.float32)


def _build_lattice(span: str) -> Iterator[list[Candidate]]:
    """Yield candidates per position. Separators in spelled-out words can be kept, replaced by a space or dropped.

    The first and last letters may be one-letter words. Any other break is penalized as a second spelled-out word.
    """
    last_end = 0
    for match in _SPELLED_OUT_RE.finditer(span):
        yield from _iter_run_candidates(span[last_end : match.start()])
        letters = re.findall(f"(.)([{SEPARATORS}]*)", match[0])
        for i, (character, separator) in enumerate(letters):
            yield from _iter_run_candidates(character)
            if separator:
                break_log_prob = (
                    _SPELLED_OUT_LOG_PROB if 0 < i < len(letters) - 2 else 0.0
                )
                literal_log_prob = _LOG_ONE_OF_KIND * (
                    len(separator) - separator.count(" ")
                )
                yield [
                    (separator, break_log_prob + literal_log_prob),
                    (" ", break_log_prob + _LOG_SEPARATOR),
                    ("", _LOG_SEPARATOR),
                ]
        last_end = match.end()
    yield from _iter_run_candidates(span[last_end:])


def _iter_run_candidates(text: str) -> Iterator[list[Candidate]]:
    """Yield candidates for each run of identical characters. A run may represent one or two letters."""
    for character, run in groupby(text):
        run_length = len(list(run))
        letters = [(character, 0.0)] if character.isalpha() else []
        letters += [
            (letter, _LOG_LOOK_ALIKE) for letter in LOOK_ALIKES.get(character, "")
        ]
        candidates = [
            (
                letter * source_length,
                log_prob + (_LOG_REPETITION if source_length < run_length else 0.0),
            )
            for letter, log_prob in letters
            for source_length in range(1, min(run_length, 2) + 1)
        ]
        if run_length > 2 or not character.isalpha():
            candidates.append(
                (
                    character * run_length,
                    (
                        0.0
                        if character.isalpha() or character == " "
                        else _LOG_ONE_OF_KIND
                    ),
                )
            )
        yield candidates


def _viterbi_decode(lattice: Iterable[list[Candidate]], model: CharacterModel) -> str:
    """Decode the most likely text, assuming a space on each side. Paths ending in the same state are merged.

    Whenever only one path remains, its text is final and is flushed to the output. This lets a long span,
    such as an encoded image, be decoded without keeping its full lattice or backpointer chain in memory.
    """
    paths = {(_NUM_CONTEXTS - 1, ""): (0.0, None)}
    output = StringIO()
    for candidates in chain(lattice, [[(" ", 0.0)]]):
        next_paths = {}
        for (text, channel_log_prob), (state, (score, backpointer)) in product(
            candidates, paths.items()
        ):
            for next_state, model_log_prob in model.continuations(state, text):
                if (
                    score + channel_log_prob + model_log_prob
                    > next_paths.get(next_state, (-inf,))[0]
                ):
                    next_paths[next_state] = (
                        score + channel_log_prob + model_log_prob,
                        (text, backpointer),
                    )
        paths = next_paths
        if len(paths) == 1:
            [(state, (score, backpointer))] = paths.items()
            output.write(_backtrack_text(backpointer))
            paths = {state: (score, None)}
    output.write(_backtrack_text(max(paths.values(), key=lambda path: path[0])[1]))
    return output.getvalue()[:-1]


def _backtrack_text(backpointer: Backpointer) -> str:
    pieces = []
    while backpointer:
        piece, backpointer = backpointer
        pieces.append(piece)
    return "".join(reversed(pieces))


def _byte_to_symbol(byte: int) -> int:
    character = chr(byte).lower()
    if byte > 127:
        return _OTHER_LETTER
    if character.isalpha():
        return ascii_lowercase.index(character)
    return _DIGIT if character.isdigit() else _SPACE if character.isspace() else _MARK


_BYTE_TO_SYMBOL_TABLE = bytes(map(_byte_to_symbol, range(256)))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LETTERS_ONLY_TABLE = bytes(
    byte if _byte_to_symbol(byte) < _DIGIT else ord(" ") for byte in range(256)
).lower()


def _encode_symbols(text: bytes) -> bytes:
    """Encode UTF-8 text as one model symbol per character."""
    return text.translate(_BYTE_TO_SYMBOL_TABLE, _CONTINUATION_BYTES)
