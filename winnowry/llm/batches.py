"""Rebatching and list array utilities for the Arrow record batches that a task receives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the first row that brings the size of ``column`` to ``target_bytes``.

    A fixed per-row overhead is added so that batches of empty values cannot grow without bound.
    """
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )
        while len(ends) and ends[-1] >= remaining_bytes:
            n_rows = int(np.searchsorted(ends, remaining_bytes)) + 1
            yield pa.concat_batches([*pending, batch[:n_rows]])
            pending = []
            remaining_bytes = target_bytes
            batch = batch[n_rows:]
            ends = ends[n_rows:] - ends[n_rows - 1]
        if len(ends):
            # Copy the remaining rows so that the source batch can be freed.
            pending.append(pa.concat_batches([batch]))
            remaining_bytes -= ends[-1]
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by the numeric ``key`` column."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*pending, batch])
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield batch[:last_group_start]
            pending = [batch[last_group_start:]]
    yield from pending


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def fill_nulls(lists: pa.ListArray, replacements: pa.ListArray) -> pa.ListArray:
    """Replace the null entries of ``lists`` with ``replacements``, in order."""
    indices = np.arange(len(lists))
    indices[pc.indices_nonzero(lists.is_null()).to_numpy()] = len(lists) + np.arange(
        len(replacements)
    )
    return pa.concat_arrays([lists.cast(replacements.type), replacements]).take(indices)
