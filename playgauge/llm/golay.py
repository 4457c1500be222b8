"""Locality-sensitive hashing (LSH) of 64-bit fingerprints with the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, and decodes to that
codeword's 12-bit index. A word and its one-bit neighbours decode to either one or six distinct
indices. Two words that differ in at most 2 bits have a common neighbour, and therefore share an
index (Berkovich and El-Qawasmeh, 2000).

Each fingerprint is split into three segments. If two fingerprints differ in ``d`` bits, then by the
pigeonhole principle at most ``d // 3`` segments differ in more than 2 bits. A key concatenates one
index from each remaining segment, so the two fingerprints are guaranteed to share a key.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations, product

import numpy as np

_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR_POLYNOMIAL = 0b1010_1110_0011
_INDICES_PER_WORD = 6
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def flips(width: int, max_set_bits: int) -> list[int]:
    """Return all bitmasks of the given width with up to ``max_set_bits`` bits set, starting with 0."""
    position_sets = (
        positions
        for count in range(max_set_bits + 1)
        for positions in combinations(range(width), count)
    )
    return [sum(1 << position for position in positions) for positions in position_sets]


def get_neighbour_indices(words: np.ndarray) -> np.ndarray:
    """Return six indices per word: its own, then its neighbours', repeated if there is only one."""
    return (words >> _CHECK_BITS)[:, None] ^ _build_index_delta_table()[
        _compute_syndromes(words)
    ]


def compute_lsh_keys(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a row of keys per fingerprint, such that any two within ``max_distance`` share a key.

    Both fingerprints in a pair probe their neighbours, so neither needs a neighbour's index in more
    segments than half the distance, rounded up. At distance 2 this gives at most 16 keys of 36 bits.
    """
    indices = [
        get_neighbour_indices(fingerprints >> offset & (1 << width) - 1)
        for offset, width in _SEGMENTS
    ]
    segments_per_key = len(_SEGMENTS) - max_distance // 3
    keys = []
    for table_id, key_segments in enumerate(combinations(indices, segments_per_key)):
        for probe in product(range(_INDICES_PER_WORD), repeat=segments_per_key):
            if np.count_nonzero(probe) <= math.ceil(max_distance / 2):
                key = table_id
                for segment, column in zip(key_segments, probe):
                    key = key << _INDEX_BITS | segment[:, column]
                keys.append(key)
    return np.column_stack(keys)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_index_delta_table() -> np.ndarray:
    """Map each syndrome to the XOR deltas between a word's top 12 bits and its neighbour indices."""
    error_patterns = np.array(flips(_WORD_BITS, 3))
    errors_by_syndrome = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    flip_masks = np.array(flips(_WORD_BITS, 1))
    neighbour_syndromes = np.arange(len(errors_by_syndrome))[
        :, None
    ] ^ _compute_syndromes(flip_masks)
    deltas = (flip_masks ^ errors_by_syndrome[neighbour_syndromes]) >> _CHECK_BITS
    return np.array(
        [np.resize([*dict.fromkeys(row)], _INDICES_PER_WORD) for row in deltas]
    )
