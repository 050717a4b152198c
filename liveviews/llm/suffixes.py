"""Suffix order of many short texts at once, by prefix doubling in NumPy.

Texts lie one after the other in one array of symbols. A suffix ends with its
text, and an ended suffix comes before its continuations, so nothing ever
matches across two texts.
"""

from __future__ import annotations

import numpy as np


def _heads(new: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """For each row of a sorted list the slot of the first row of its group."""
    return np.maximum.accumulate(np.where(new, slots, 0))


class SuffixOrder:
    """Sorted suffixes and what their common prefixes can be read from.

    ``first`` has, per position, a number that orders the ``span`` symbols from
    there on; ``left`` how many symbols its text still has there. ``order``
    lists the positions by their suffixes. Suffixes that no other one equals
    over the first ``span`` symbols are set aside at once, so a text without
    repeats costs little more than one sort.
    """

    def __init__(self, first: np.ndarray, left: np.ndarray, span: int = 1):
        size = len(first)
        self.left = left
        bits = size.bit_length()
        if size and int(first.max()).bit_length() + bits <= 64:
            packed = np.sort(first.astype(np.uint64) << np.uint64(bits) | np.arange(size, dtype=np.uint64))
            packed &= np.uint64((1 << bits) - 1)
            self.order = packed.view(np.int64)
        else:
            self.order = np.argsort(first, kind="stable")
        sorted_first = first[self.order]
        new = np.ones(size, dtype=bool)
        new[1:] = sorted_first[1:] != sorted_first[:-1]
        # The arrays are as long as all texts together, so none is held longer than needed.
        del first, sorted_first
        rank = np.empty(size, dtype=np.int32 if size < 1 << 31 else np.int64)
        slots = np.arange(size)
        self.levels: list[tuple[int, np.ndarray]] = []
        at = self.order
        while True:
            ended = left[at] < span
            new |= ended
            new[1:] |= ended[:-1]
            rank[at] = _heads(new, slots)
            self.levels.append((span, rank.copy()))
            alone = new.copy()
            alone[:-1] &= new[1:]
            slots = slots[~alone]
            if not len(slots):
                return
            at = at[~alone]
            major = rank[at].astype(np.int64)
            minor = np.where(left[at] > span, rank[np.minimum(at + span, size - 1)].astype(np.int64) + 1, 0)
            if 3 * bits <= 64:
                major <<= bits
                major |= minor
                major <<= bits
                major |= at
                del minor, at
                packed = major.view(np.uint64)
                packed.sort()
                at = (packed & np.uint64((1 << bits) - 1)).view(np.int64)
                packed >>= np.uint64(bits)
                new = np.ones(len(at), dtype=bool)
                new[1:] = packed[1:] != packed[:-1]
                del major, packed
            else:
                by = np.lexsort((at, minor, major))
                at, major, minor = at[by], major[by], minor[by]
                new = np.ones(len(at), dtype=bool)
                new[1:] = (major[1:] != major[:-1]) | (minor[1:] != minor[:-1])
            self.order[slots] = at
            span *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``, in
        whole multiples of the first span."""
        length = np.zeros(len(a), dtype=np.int64)
        most = np.minimum(self.left[a], self.left[b])
        for span, rank in reversed(self.levels):
            fits = np.flatnonzero(length + span <= most)
            at = length[fits]
            length[fits[rank[a[fits] + at] == rank[b[fits] + at]]] += span
        return length
