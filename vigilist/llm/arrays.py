"""Shared NumPy and Arrow helpers that run inside the operators' Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of roughly this size to bound Python worker memory.
SLICE_BYTES = 1 << 20


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is at most ``limit``."""
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(start_offsets(sizes) // limit), len(sizes)])
    )


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return slices_by_size(blob_lengths(texts), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so each holds roughly ``limit`` bytes of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], limit)
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flattened array (an exclusive prefix sum)."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item index for each element of the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts whenever any key changes."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changed)


def ranks_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    starts = run_starts(keys)
    return np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists).fill_null(0))


def to_binary_array(lengths: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack values into byte strings of ``lengths`` values each, which Spark transfers much faster than lists."""
    offsets = np.append(0, np.cumsum(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def blob_lengths(blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.binary_length(blobs).fill_null(0))


def blob_bytes(blobs: pa.Array) -> np.ndarray:
    """Concatenate non-null strings into a single byte array."""
    joined = pc.binary_join(
        to_list_array(np.array([len(blobs)]), blobs.cast(pa.binary())), b""
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8)


def pack_by_address(addresses: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group small records into one row of arrays per ``address``, preserving their order.

    This minimizes per-row shuffle overhead. Shuffling one row per record would take several times
    as many bytes and several times as long.
    """
    min_dtype = np.min_scalar_type(addresses.max(initial=0))
    order = np.argsort(addresses.astype(min_dtype), kind="stable")
    group_starts = run_starts(addresses[order])
    lengths = np.diff(group_starts, append=len(order))
    list_columns = {
        name: to_list_array(lengths, values[order]) for name, values in columns.items()
    }
    return pa.record_batch(
        {"address": addresses[order[group_starts]].astype(np.int64), **list_columns}
    )
