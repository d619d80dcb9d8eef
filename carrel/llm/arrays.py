"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20

Columns = Mapping[str, np.ndarray]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split non-null texts into slices of about ``target_bytes`` each, to bound a task's memory usage."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = find_run_starts((np.cumsum(lengths) - lengths) // target_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_run_start = np.ones(len(keys[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def take(columns: Columns, indices: np.ndarray) -> Columns:
    """Select the rows at ``indices`` from every column."""
    return {name: values[indices] for name, values in columns.items()}


def pack_buckets(buckets: np.ndarray, columns: Columns) -> pa.RecordBatch:
    """Pack entries into one row of list columns per ``bucket``, which is much cheaper to shuffle than a row per entry."""
    order = np.argsort(buckets, kind="stable")
    starts = find_run_starts(buckets[order])
    offsets = np.append(starts, len(order)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in take(columns, order).items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), **list_columns}
    )


def unpack_bucket(bucket: pa.Table) -> Columns:
    """Flatten a bucket's packed rows into one NumPy array per column."""
    return {
        name: pc.list_flatten(bucket[name]).to_numpy()
        for name in bucket.column_names
        if name != "bucket"
    }
