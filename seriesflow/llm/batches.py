"""Helpers for processing Arrow batches of text with NumPy in bounded memory."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from seriesflow.session import apply_default_conf

SLICE_BYTES = 1 << 20

# Each task holds several off-heap copies of its Arrow batch, so lower Spark's 64 MB default limit.
_SESSION_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def text_udf(
    worker_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF whose first argument is a non-null text or token list column.

    Each task calls ``worker_factory`` once to create its worker. The worker receives the arguments
    in slices of about ``slice_bytes``, split on row boundaries, and returns one value per row. A
    small Arrow batch size is set on the session unless one is already configured.
    """
    apply_default_conf(SparkSession.active(), _SESSION_DEFAULTS)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _reuse_freed_memory():
            yield from process_batches(batches)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker = None
        for batch in batches:
            worker = worker or worker_factory()
            texts = batch.field(0)
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(texts.type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(length_fn(texts).to_numpy(), slice_bytes):
                yield worker(*batch[row_slice].flatten()).cast(arrow_type)

    # Marked nondeterministic only to stop the optimizer from duplicating the call in a filter on
    # its result.
    udf = arrow_udf(run, spark_type).asNondeterministic()
    return lambda *columns: udf(
        struct(*(c.alias(f"_{i}") for i, c in enumerate(columns)))
    )


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the boundary offsets of groups of consecutive rows with equal numeric ``keys``."""
    return np.unique(
        np.concatenate([run_bounds(batch[key].to_numpy()) for key in keys])
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted partition so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = group_bounds(batch, keys)[-2]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_size`` each. Oversized items are not split."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_bounds(lengths_to_offsets(sizes)[:-1] // target_size)
        )
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def tally(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct (row, 32-bit value) pair. Return rows, values and counts in pair order."""
    packed_pairs = np.sort(row_indices << 32 | values)
    bounds = run_bounds(packed_pairs)
    distinct_pairs = packed_pairs[bounds[:-1]]
    return distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF, np.diff(bounds)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


@contextmanager
def _reuse_freed_memory() -> Iterator[None]:
    """Reuse freed memory during a task and release it before the worker's next task.

    After a block of nearly 32 MB is freed, glibc retains smaller blocks for reuse. This avoids the
    page faults of allocating fresh memory for each slice.
    """
    np.empty(31 << 20, np.uint8)
    yield
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
