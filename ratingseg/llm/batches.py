"""Arrow helpers for tasks that work on whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def slices(batches: Iterable[pa.RecordBatch], column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts or lists in `column` hold about `limit` bytes or elements at most.

    A longer text or list is a slice of its own.  Slices are copies, so that
    each batch is freed before the next one is read.
    """
    batches = iter(batches)
    while (batch := next(batches, None)) is not None:
        values = batch.column(column)
        offsets = np.frombuffer(values.buffers()[1], "int32")[values.offset : values.offset + len(values) + 1]
        part = (offsets[:-1] - offsets[:1]) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(values)]
        del values, offsets
        for start, end in zip(cuts, cuts[1:]):
            yield batch.take(pa.array(np.arange(start, end)))
            pa.default_memory_pool().release_unused()
        del batch


def lists(flat: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Lists of 32-bit numbers; list i is flat[ends[i]:ends[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))


def list_parts(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of lists without nulls in a row, and where each list begins and ends in them."""
    ends = array.offsets.to_numpy().astype("int64")
    return array.flatten().to_numpy(), ends - ends[0]
