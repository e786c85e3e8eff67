"""Process Arrow columns in blocks, so that task memory usage is independent of batch and partition size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose `sizes`, excluding each slice's first item, sum to less than `limit`."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate range(start, start + size) for each pair of start and size."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(sizes.sum())


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a null-free string or binary array, plus its offsets, including the end offset."""
    _, offsets, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `byte_view`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_blocks(
    values: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Apply a function to a string or binary column in blocks of a few megabytes.

    Each Python worker calls `func_factory` once to create the function, so later tasks reuse its memoized state.
    """
    # The broadcast acts as a per-worker cache: a worker keeps its copy while its tasks need it, then releases it.
    worker_cache = SparkSession.active().sparkContext.broadcast([])

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not worker_cache.value:
            worker_cache.value.append(func_factory())
        (func,) = worker_cache.value
        for batch in batches:
            for block in slice_by_size(
                pc.binary_length(batch).fill_null(0).to_numpy(), BLOCK_BYTES
            ):
                yield func(batch[block])

    return F.arrow_udf(apply, return_type)(values)
