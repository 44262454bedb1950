"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords, its *nearest* codeword. A word's *nearby* codewords (at most six) are the nearest
codewords of the word and its one-bit neighbours. For two words at distance 1, each one's nearest
codeword is nearby for the other. At distance 2, the nearest codeword of an intermediate word is
nearby for both.

Fingerprints are split into three segments. If two fingerprints differ in at most two bits, one
segment is equal and the others differ by (1, 1) or at most (2, 0) bits. A key combines one exact
segment, the nearest codeword of a second and a nearby codeword of the third, so the fingerprints
share a key in either case. Each fingerprint has at most 33 keys of 45 or 46 bits, so collisions
between unrelated fingerprints are rare even among billions.
"""

import functools
from itertools import combinations

import numpy as np

from ledger_audit.llm.arrays import lengths_to_offsets

MAX_DISTANCE = 2

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and the code parameters.
_GENERATOR_POLYNOMIAL = 0b110001110101
_DATA_BITS, _CHECK_BITS, _MOST_NEARBY = 12, 11, 6
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_NO_CODEWORD = 1 << _DATA_BITS


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Return the index of the codeword nearest to each 23-bit word."""
    return (words ^ _error_patterns()[_syndromes(words)]) >> _CHECK_BITS


def nearby_codewords(words: np.ndarray, width: int) -> np.ndarray:
    """Return one row of nearby codeword indices per `width`-bit word, padded with 4,096."""
    flip_masks = np.append(0, 1 << np.arange(width))
    indices = np.sort(nearest_codeword(words[:, None] ^ flip_masks))
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = _NO_CODEWORD
    return np.sort(indices)[:, :_MOST_NEARBY]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of fuzzy hash keys and each fingerprint's offsets into it."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    nearest = [nearest_codeword(segment)[:, None] for segment in segments]
    nearby = [
        nearby_codewords(segment, width)
        for segment, (_, width) in zip(segments, _SEGMENTS)
    ]
    keys, valid = [], []
    for exact, a, b in ((0, 1, 2), (1, 2, 0), (2, 0, 1)):
        prefix = ((segments[exact][:, None] << 2) | exact) << (2 * _DATA_BITS)
        keys.append(prefix | (nearby[a] << _DATA_BITS) | nearest[b])
        keys.append(prefix | (nearest[a] << _DATA_BITS) | nearby[b])
        valid += [
            nearby[a] != _NO_CODEWORD,
            (nearby[b] != _NO_CODEWORD) & (nearby[b] != nearest[b]),
        ]
    valid = np.hstack(valid)
    return np.hstack(keys)[valid], lengths_to_offsets(valid.sum(axis=1))


def _syndromes(words: np.ndarray) -> np.ndarray:
    return _check_bits()[words >> _CHECK_BITS] ^ (words & ((1 << _CHECK_BITS) - 1))


@functools.cache
def _check_bits() -> np.ndarray:
    """Return the check bits (remainder modulo the generator polynomial) per codeword index."""
    remainders = np.arange(1 << _DATA_BITS) << _CHECK_BITS
    for shift in reversed(range(_DATA_BITS)):
        remainders ^= ((remainders >> (_CHECK_BITS + shift)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return remainders


@functools.cache
def _error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    bit_masks = [1 << bit for bit in range(_DATA_BITS + _CHECK_BITS)]
    patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    return patterns[np.argsort(_syndromes(patterns))]
