"""Run NumPy and Arrow kernels inside tasks, on slices of bounded size.

Kernels see the values of many rows in one flat array. ``bounds`` then says where each row starts, and ends with the
length of that array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A kernel's temporaries are some tens of times the size of its input.
SLICE_BYTES = 2 * 2**20


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """The bounds of consecutive rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries, none of them null, and their bounds."""
    bounds = lengths_to_offsets(pc.binary_length(texts))
    joined = pc.binary_join(
        to_list_array(np.array([0, len(texts)]), texts.cast(pa.binary())), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), bounds


def to_binary_array(bounds: np.ndarray, content: np.ndarray) -> pa.BinaryArray:
    """The inverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(np.int32(bounds)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def spans_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans: a prefix sum over +1 at each start and -1 at each stop."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return steps[:size].cumsum() > 0


def mask_to_spans(marked: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Per row, its stretches of marked values as ``start`` and exclusive ``stop``, counted within the row."""
    continues = np.concatenate([[False], marked[1:] & marked[:-1], [False]])[
        : len(marked) + 1
    ]
    continues[bounds] = False
    starts = np.flatnonzero(marked & ~continues[:-1])
    stops = np.flatnonzero(marked & ~continues[1:]) + 1
    span_bounds = np.searchsorted(starts, bounds)
    origin = bounds[offsets_to_row_indices(span_bounds)]
    return to_list_array(
        span_bounds,
        to_struct_array(start=np.int32(starts - origin), stop=np.int32(stops - origin)),
    )


def _byte_offsets(column: pa.Array, rows: np.ndarray) -> np.ndarray:
    """The size of the values that precede each of the ``rows``."""
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return lengths_to_offsets(pc.binary_length(column).fill_null(0))[rows]
    if pa.types.is_struct(column.type):
        return sum(_byte_offsets(field, rows) for field in column.flatten())
    if pa.types.is_list(column.type):
        return _byte_offsets(
            column.flatten(),
            lengths_to_offsets(column.value_lengths().fill_null(0))[rows],
        )
    return rows * column.nbytes // max(len(column), 1)


def slice_by_bytes(column: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Cut rows of texts or lists into even runs of at most ``limit`` bytes plus one row. No row is cut."""
    before = _byte_offsets(column, np.arange(len(column) + 1))
    shares = np.linspace(0, before[-1], before[-1] // limit + 1, endpoint=False)
    cuts = np.unique([*np.searchsorted(before, shares), len(column)])
    return [slice(start, stop) for start, stop in pairwise(cuts.tolist())]


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut rows that are sorted by whole-number ``keys``: a block ends at the first new key after ``n_rows`` rows."""
    pending = []
    for batch in batches:
        rows, done = pa.concat_batches([*pending, batch]), 0
        values = np.column_stack([rows[key].to_numpy() for key in keys])
        changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        while (change := np.searchsorted(changes, done + n_rows)) < len(changes):
            yield rows[done : changes[change]]
            done = changes[change]
        pending = [rows[done:]]
    yield from filter(len, pending)


def apply_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """``kernel`` of ``column``, a slice at a time. A row's other columns never leave the JVM."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_bytes(batch, limit):
                yield kernel(batch[rows])

    return F.arrow_udf(apply, result_type)(column)
