"""A suffix array over integer symbols with vectorized multi-pattern search.

The symbol 0 is a sentinel: it terminates every suffix that reaches it and never matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np


class MatchLevel(NamedTuple):
    """The pattern suffixes at offsets ``starts`` whose first ``length`` symbols occur in the text.

    Their occurrences are ``order[low:high]``. The subrange ``order[next_low:next_high]`` also
    matches the next symbol.
    """

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    next_low: np.ndarray
    next_high: np.ndarray

    def select(self, selector: np.ndarray) -> MatchLevel:
        return MatchLevel(self.length, *(column[selector] for column in self[1:]))


class SuffixArray:
    """Suffix array of a sentinel-terminated text. ``order`` holds positions sorted by suffix."""

    def __init__(self, text: np.ndarray) -> None:
        self._text = text
        self.order = _sort_suffixes(text)

    def search(self, patterns: np.ndarray) -> Iterator[MatchLevel]:
        """Search for every suffix of the sentinel-terminated patterns, one symbol at a time."""
        starts = np.flatnonzero(patterns)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for length in count():
            if not len(starts):
                return
            targets = patterns[starts + length]
            next_low = self._first_at_least(targets, length, low, high)
            next_high = self._first_at_least(
                targets + (targets > 0), length, next_low, high
            )
            yield MatchLevel(length, starts, low, high, next_low, next_high)
            has_match = next_low < next_high
            starts = starts[has_match]
            low = next_low[has_match]
            high = next_high[has_match]

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for lower bounds in ranges of suffixes sharing a ``depth``-symbol prefix."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            too_small = self._text[self.order[mid] + depth] < targets[active]
            low[active[too_small]] = mid[too_small] + 1
            high[active[~too_small]] = mid[~too_small]
        return low


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane)."""
    order = np.flatnonzero(text)
    sentinels = np.flatnonzero(text == 0)
    suffix_lengths = np.repeat(sentinels, np.diff(sentinels, prepend=-1)) - np.arange(
        len(text)
    )
    rank = np.zeros(len(text), np.int64)
    slots = np.arange(len(order))
    keys = text[order]
    depth = 1
    while len(slots):
        sort_indices = np.argsort(keys)
        positions = order[slots][sort_indices]
        keys = keys[sort_indices]
        order[slots] = positions
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[positions] = np.maximum.accumulate(np.where(is_group_start, slots, 0)) + 1
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True)) & (
            suffix_lengths[positions] >= depth
        )
        slots = slots[is_tied]
        positions = positions[is_tied]
        keys = rank[positions] * len(text) + rank[positions + depth]
        depth *= 2
    return order
