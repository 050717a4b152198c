"""Words of whole texts as NumPy arrays, without a Python loop per word.

A batch of texts arrives as one Arrow column. Its bytes are scanned once for
white space, and every word (any span of bytes) gets a 64-bit content hash
from prefix sums of a polynomial, so equal words have equal hashes in every
task of every job.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: space and the control characters from tab to carriage return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Odd bases of the polynomial hashes (any fixed odd 64-bit numbers serve).
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
#: Bytes of text that one pass over the arrays holds, unless a single text is longer.
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_SPACE_TABLE = np.zeros(256, dtype=bool)
_SPACE_TABLE[list(WHITE_SPACE)] = True
#: Separators that leave only letters and digits; every byte of a non-ASCII character is a letter.
LETTERS_ONLY = np.ones(256, dtype=bool)
LETTERS_ONLY[48:58] = LETTERS_ONLY[65:91] = LETTERS_ONLY[97:123] = LETTERS_ONLY[128:] = False

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known[0]) < size:
        length = max(size, CHUNK_BYTES + 1)
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(length, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        known = _powers[base] = (tables[0], tables[1])
    return known


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = BYTE_BASE) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; equal contents, equal hashes."""
    forward, back = power_tables(base, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * forward[: len(values)], out=total[1:])
    return mixed((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive texts. ``first`` has, for each text and one past the
    last, the index of its first word; ``start`` and ``end`` are positions in ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE_TABLE) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``: maximal runs of
    bytes that are not separators, never across two texts."""
    letter = ~separators[data]
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins[filled] = letter[filled]
    ends[filled[1:] - 1] = letter[filled[1:] - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH_BYTES`` of text, or one row,
    so that a task's memory does not follow the length of its texts' batch."""
    for batch in batches:
        if not batch.num_rows:
            yield batch
            continue
        texts = batch.column(column)
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        row, done = 0, 0
        while row < batch.num_rows:
            stop = max(int(np.searchsorted(ends, done + BATCH_BYTES, side="right")), row + 1)
            yield batch.slice(row, stop - row)
            row, done = stop, int(ends[stop - 1])


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts as ``(first row, one past the last, bytes, offsets)``;
    null texts are empty. A text is never cut, however long."""
    plain = column.cast(pa.large_binary()).fill_null(b"")
    _, raw_offsets, raw = plain.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[plain.offset : plain.offset + len(plain) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(plain):
        stop = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(plain))
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop
