"""Tokenize documents and split the token ids into chunks that fit a training sequence.

Token ids are packed as 4-byte little-endian integers, which Spark handles as opaque binary data.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from settlebook.llm.texts import binary_array_from_buffers, iter_text_chunks, text_bytes

ID_BYTES = 4

# Pre-tokenization regex used by byte-level tokenizers.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken is slow on very long words and overflows on very long whitespace, so runs of this length bypass it.
_LONG_RUN = b"\1" * 1000
_WHITESPACE_BYTES = "".join(filter(str.isspace, map(chr, range(0x10000)))).encode()
_SPACE_BYTE_MASK = bytes(byte in _WHITESPACE_BYTES for byte in range(256))
_WORD_BYTE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))

# Long texts are encoded in segments of about this many bytes, split only at guaranteed pre-tokenizer boundaries.
_STRETCH_BYTES = 1 << 16
_WORD_END = re.compile(rb"[!-~](?=\s)")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition`, which is serialized with the tasks, and its end-of-document token id.

    Plain byte-level BPE tokenizers also have merge `ranks`, which let `tiktoken` produce the same ids as
    the `tokenizers` library five times as fast.
    """

    definition: str
    end_id: int
    ranks: Mapping[bytes, int] | None
    special_ids: Mapping[str, int]

    @classmethod
    def load(
        cls, filename: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Load a `tokenizers` JSON file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        definition = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            "utf-8"
        )
        config = json.loads(definition)
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(
            definition,
            end_id,
            _mergeable_ranks(config["model"]) if _is_plain_bpe(config) else None,
            special_ids,
        )

    def encoder(self) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
        """Return a function that maps texts to packed token ids, including `end_id`, and per-text token counts."""
        tiktoken_encoding = self.ranks and tiktoken.Encoding(
            "ranks",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special_ids,
        )

        @cache
        def get_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode_segment(segment: bytes) -> bytes:
            text = segment.decode(errors="replace")
            if tiktoken_encoding and not any(
                _LONG_RUN in segment.translate(mask)
                for mask in (_WORD_BYTE_MASK, _SPACE_BYTE_MASK)
            ):
                token_ids = tiktoken_encoding.encode_to_numpy(
                    text, allowed_special="all", disallowed_special=()
                )
            else:
                token_ids = get_tokenizer().encode(text, add_special_tokens=False).ids
            return np.asarray(token_ids, "<u4").tobytes()

        def encode_document(text: bytes) -> bytes:
            segments = _split_around_long_runs(text) if tiktoken_encoding else [text]
            return b"".join(
                [
                    *map(encode_segment, segments),
                    self.end_id.to_bytes(ID_BYTES, "little"),
                ]
            )

        def encode_batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            encoded_docs = list(map(encode_document, texts))
            return (
                np.frombuffer(b"".join(encoded_docs), np.uint8),
                np.array(list(map(len, encoded_docs))) // ID_BYTES,
            )

        return encode_batch


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Return one row per token chunk: `doc_id`, `piece` (zero-based index), `start` (token offset), `length` and `ids`.

    Each document is tokenized in full and followed by the end-of-document token. Documents longer than
    `max_length` tokens are split into chunks of that length; only the first chunk may be shorter.

    A null or empty text produces only the end-of-document token. Every row is a separate document, even if it is
    a duplicate or has a null id. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    if max_length < 1:
        raise ValueError(f"a sequence must hold at least one token, not {max_length}")

    def split_into_chunks(packed_ids: np.ndarray, token_counts: np.ndarray) -> pa.Array:
        chunk_counts = -(-token_counts // max_length)
        list_offsets = np.cumsum([0, *chunk_counts])
        doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
        chunk_indices = np.arange(len(doc_indices)) - list_offsets[doc_indices]
        stops = (
            token_counts[doc_indices]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_length
        )
        lengths = np.minimum(stops, max_length)
        fields = {
            "piece": chunk_indices.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "ids": binary_array_from_buffers(
                packed_ids, np.append(0, np.cumsum(lengths)) * ID_BYTES
            ),
        }
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
        )

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids: binary>>")
    def tokenize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = vocabulary.encoder()
        for texts in batches:
            yield from (
                split_into_chunks(*encode(text_chunk))
                for text_chunk in iter_text_chunks(texts)
            )

    return docs.select("doc_id", F.inline(tokenize_udf(text_bytes())))


def _split_around_long_runs(text: bytes) -> Iterator[bytes]:
    """Split a text without changing its tokenization, so only segments with long runs use the slower tokenizer."""
    start = 0
    while word_end := _WORD_END.search(text, start + _STRETCH_BYTES):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


def _is_plain_bpe(config: dict) -> bool:
    """Return whether the tokenizer applies only byte-level pre-tokenization and BPE merges."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_features = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *[
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        ],
        *[
            _WORD_END.search(token["content"].encode())
            for token in config["added_tokens"]
        ],
    ]
    return (pre_tokenizer.get("type"), model.get("type")) == (
        "ByteLevel",
        "BPE",
    ) and not any(unsupported_features)


def _mergeable_ranks(model: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless every byte has an id and ids increase in merge order."""
    # Byte-level vocabularies map visible bytes to themselves and the rest to code points starting at 256.
    remapped_bytes = [
        byte
        for byte in range(256)
        if chr(byte).isspace() or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    token_ids = [model["vocab"][token] for token in merged_tokens]
    if (
        token_ids != sorted(set(token_ids))
        or not char_to_byte.keys() <= model["vocab"].keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged_tokens)
    }
