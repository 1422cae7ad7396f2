"""Helpers for applying NumPy code to a text column in bounded-size chunks."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from settlebook.session import ARROW_BATCH_SETTINGS, default_settings

# Approximate number of text bytes converted to Python objects at a time. A longer text starts a new chunk.
CHUNK_BYTES = 1 << 20

TextBatchFunction = Callable[[list[bytes]], pa.Array]


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty. Binary values also tolerate invalid encodings."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches to a few megabytes, unless the session already sets a size."""
    return default_settings(spark, ARROW_BATCH_SETTINGS)


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts of an Arrow batch in chunks, preserving order."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    boundaries = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield texts[start:stop].to_pylist()


def map_texts(
    batch_fn: TextBatchFunction, return_type: str, column: str = "text"
) -> Column:
    """Apply `batch_fn` to chunks of a text column. It must return one `return_type` value per text."""
    return map_texts_per_task(lambda: batch_fn, return_type, column)


def map_texts_per_task(
    batch_fn_factory: Callable[[], TextBatchFunction],
    return_type: str,
    column: str = "text",
) -> Column:
    """Like `map_texts`, but build the function once per task. Use when it is expensive to build or holds a cache."""

    @F.arrow_udf(return_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [batch_fn(chunk) for chunk in iter_text_chunks(texts)]
            )

    return map_texts_udf(text_bytes(column))


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def binary_array_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive `offsets`, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_array_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of an Arrow array without nulls. Inverse of `binary_array_from_buffers`."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
