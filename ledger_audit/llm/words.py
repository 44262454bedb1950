"""Vectorized word splitting and hashing. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa

from ledger_audit.llm.arrays import (
    lengths_to_offsets,
    flatten_binary,
    row_and_position_indices,
    find_runs,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


class Words:
    """The words of a binary column, indexed consecutively across all rows.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` spans the words from `bounds[t]` to
    `bounds[t + 1]`, and the bytes from `byte_bounds[t]` to `byte_bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, lower_case: bool = False):
        data, self.byte_bounds = flatten_binary(texts)
        self.data = (
            np.frombuffer(data.tobytes().lower(), np.uint8) if lower_case else data
        )
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        self.starts, self.ends = find_runs(~is_whitespace, self.byte_bounds)
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            excess_bits = (np.maximum(starts + 8 - ends, 0) << 3).view(np.uint64)
            return mix64(uint64_view[starts] << excess_bits)

        lengths = self.ends - self.starts
        hashes = (
            hash_chunks(self.starts, self.ends) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_word_idx] - 1) >> 3
        word_idx, chunk_idx = row_and_position_indices(n_tail_chunks)
        word_idx = long_word_idx[word_idx]
        chunk_idx = chunk_idx + 1
        tail_hashes = hash_chunks(
            self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
        )
        tail_hashes = mix64(tail_hashes + chunk_idx.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return mix64(hashes)
