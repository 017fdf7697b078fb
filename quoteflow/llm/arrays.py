"""Vectorized conversion of variable-length values between Arrow and NumPy."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit the input size per call, as kernels need a few dozen bytes of working memory per input byte.
SLICE_BYTES = 2 << 20


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` over a string or binary array. No value is split."""
    if not len(values):
        return
    start_offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(start_offsets // target_bytes)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(values)]):
        yield slice(start, stop)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., length - 1`` for each length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def unpack(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null strings or binaries to a flat array of ``dtype`` and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return data, (byte_offsets - byte_offsets[0]) // data.itemsize


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per pair of adjacent offsets. Inverse of ``unpack``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
