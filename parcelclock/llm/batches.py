"""Helpers for processing Arrow batches within tasks, in slices that bound worker memory.

Ragged lists are stored as one flat array plus the ``sizes`` of its consecutive runs, one per list.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parcelclock.runtime import set_defaults

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6_000_000
SLICE_SIZE = 1 << 20
_ROW_OVERHEAD_BYTES = 16


def iter_slices(values: pa.Array, limit: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about ``limit`` string bytes or list items, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = (
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    slice_starts = np.flatnonzero(is_run_start(starts_of(sizes) // limit))
    for start, stop in pairwise([*slice_starts, len(values)]):
        yield values[start:stop]


def make_batched_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that passes its column to ``func`` in batches of about ``BATCH_BYTES``.

    Several copies of each batch are held off-heap, and Spark's default limit suits short rows
    rather than full documents. This therefore sets ``BATCH_BYTES_CONF`` on the active session,
    unless it is already configured.
    """
    set_defaults(SparkSession.active(), {BATCH_BYTES_CONF: str(BATCH_BYTES)})
    return F.arrow_udf(func, return_type)


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_SIZE
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to its column one slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, limit))
            release_memory()

    return make_batched_udf(apply, return_type)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def count_sorted_values(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    starts = np.flatnonzero(is_run_start(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def starts_of(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run."""
    return run_offsets(sizes)[:-1]


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    return np.arange(sizes.sum()) - np.repeat(starts_of(sizes), sizes)


def run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the sum of each run of integers or booleans."""
    return np.diff(run_offsets(values)[run_offsets(sizes)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(sizes), pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per matrix row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array with one value per run of bytes."""
    buffers = [None, pa.py_buffer(run_offsets(sizes)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary values, and the size of each value.

    Nulls are treated as empty values.
    """
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
