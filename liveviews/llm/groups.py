"""Helpers for tasks that compare the rows of many small groups in NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Groups of equal ``key`` (a non-null integer) from batches sorted by it,
    joined where a group runs over the end of a batch."""
    waiting: list[pa.RecordBatch] = []
    waiting_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if waiting and waiting_key != keys[begin]:
                yield waiting_key, pa.concat_batches(waiting) if len(waiting) > 1 else waiting[0]
                waiting = []
            waiting_key = int(keys[begin])
            waiting.append(batch.slice(begin, end - begin))
    if waiting:
        yield waiting_key, pa.concat_batches(waiting) if len(waiting) > 1 else waiting[0]


def linked_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of ``labels`` (smallest member index per row) along links
    between rows, by hooking roots to smaller roots and shortening paths."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels = shorter
