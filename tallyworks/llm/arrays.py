"""Executor-side array helpers for Arrow/NumPy conversion, runs, ranges and hashing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

# Process text in batches of about this size to bound the memory used by intermediate arrays.
BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size, unless it is already configured, and return ``df`` unchanged.

    Spark's default 64 MB batches are buffered off-heap several times, in the executor and in each Python worker.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    return df


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the text encoded by :func:`encode_utf8`, ready for Python workers."""
    return limit_arrow_batch_size(docs_df).select(
        col("doc_id").cast("bigint"), encode_utf8()
    )


def encode_utf8(text_col: Column | str = "text") -> Column:
    """Encode text as a UTF-8 binary column named ``text``, replacing nulls with empty bytes."""
    column = col(text_col) if isinstance(text_col, str) else text_col
    return coalesce(column.cast("binary"), lit(b"")).alias("text")


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``batch_bytes`` bytes each. A single text is never split."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    bounds = run_bounds(lengths_to_offsets(lengths)[:-1] // batch_bytes)
    return map(slice, bounds[:-1].tolist(), bounds[1:].tolist())


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``batch_bytes`` bytes in its ``text`` column."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], batch_bytes):
            yield batch[batch_slice]


def flatten(
    binary: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a binary column to a flat array of ``dtype`` and its row offsets."""
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.cast(pa.large_binary()).combine_chunks()
    binary = binary.cast(pa.large_binary())
    if len(binary) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat ``values`` and row ``offsets``."""
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    bytes_per_value = len(data) // max(len(values), 1)
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * bytes_per_value),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.typing.ArrayLike) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key differs from its previous value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the total length."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def rank_in_run(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    bounds = run_bounds(keys)
    return np.arange(len(keys)) - np.repeat(bounds[:-1], np.diff(bounds))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values, axis=None)
    return values[is_run_start(values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
