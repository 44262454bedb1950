"""Byte-level BPE encoding and decoding, vectorised over batches of documents.

Each task splits megabytes of text into pre-tokens (words) and deduplicates them. An inverted index
maps each mergeable token pair to its positions in those words. Merges are applied in rank order,
to all occurrences at once, and only the two pairs adjacent to a merged position are looked up and
reindexed. Words are encoded independently, so no shuffle is needed.
"""

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from ledger_audit.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    list_column,
    struct_column,
)
from ledger_audit.llm.tasks import (
    SLICE_SIZE,
    as_column,
    sliced_arrow_udf,
    iter_slices,
    decode_texts,
    text_bytes,
)

# Pre-tokenization regex for GPT-2 style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REPLAY_BYTES = 8 << 20

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """BPE vocabulary in which a token's rank is both its id and its merge priority.

    It is serialised to every task. Its size depends only on the rank file, not on the input data.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self.size)], pa.binary()
        )
        # Rank files do not list merge pairs: two tokens merge if their concatenation is a token.
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        keys, pair_ranks = zip(*pairs, (np.iinfo(np.int64).max, _NO_MERGE))
        self._pairs = np.array(keys)
        self._merged = np.array(pair_ranks, np.int32)

    @classmethod
    def load(
        cls, name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a `.tiktoken` rank file from `directory`, which defaults to `$TOKENIZER_DIR`."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or `_NO_MERGE` (above every rank) if it cannot merge."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(keys)
        return np.where(self._pairs[indices] == keys, self._merged[indices], _NO_MERGE)

    def split(self, texts: Iterable[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return distinct pre-tokens, each occurrence's index into them, and per-text offsets."""
        word_to_index = defaultdict(count().__next__)
        indices = [
            np.fromiter(map(word_to_index.__getitem__, words), np.int32, len(words))
            for words in (
                self.pattern.findall(text, concurrent=False) for text in texts
            )
        ]
        return (
            list(word_to_index),
            np.concatenate(indices),
            lengths_to_offsets(list(map(len, indices))),
        )

    def encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """Encode each pre-token as a list of token ids."""
        return _MergeReplay(self, [word.encode() for word in words]).run()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in a binary column as a list of token ids."""
        words, word_indices, offsets = self.split(decode_texts(texts))
        ids = self.encode_words(words).take(word_indices)
        return list_column(ids.values, ids.offsets.to_numpy()[offsets])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if any id is invalid."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(list_column(tokens, offsets), b""), None
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text column as arrays of integer token ids, without special-token handling.

    Null or empty text yields an empty array. Texts and words are never truncated. Overlapping
    occurrences of a merge are resolved leftmost first. Rows are encoded independently, and no other
    column is read.
    """
    return sliced_arrow_udf(vocabulary.encode, "array<int>", REPLAY_BYTES)(
        text_bytes(text)
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode arrays of token ids to a binary column; cast the result to get a string.

    An empty array yields empty bytes. A null array, or one with a null or unknown id, yields null.
    """
    return sliced_arrow_udf(vocabulary.decode, "binary")(as_column(ids))


def round_trip(
    text: Column | str, vocabulary: Vocabulary, packed: bool = False
) -> Column:
    """Encode and then decode a text column, returning a struct of `ids` and `decoded` bytes.

    Using a single UDF avoids sending the ids to a second Python worker. With `packed`, the ids are
    little-endian 32-bit integers in one binary value, the layout that training data loaders read.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        decoded = pa.concat_arrays(
            [vocabulary.decode(ids[rows]) for rows in iter_slices(ids, SLICE_SIZE)]
        )
        if packed:
            ids = binary_column(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            )
        return struct_column(ids=ids, decoded=decoded)

    result_type = (
        f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
    )
    return sliced_arrow_udf(encode_and_decode, result_type, REPLAY_BYTES)(
        text_bytes(text)
    )


class _MergeReplay:
    """Applies BPE merges to a doubly linked list of tokens, with sentinels delimiting each word."""

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]):
        self.vocabulary = vocabulary
        self.gap = vocabulary.size
        # A word already in the vocabulary stays one token, even if merging would not produce it.
        word_ranks = np.array(
            [vocabulary.ranks.get(word, -1) for word in words], np.int32
        )
        words = [
            word if rank < 0 else word[:1]
            for word, rank in zip(words, word_ranks.tolist())
        ]
        self.gaps = lengths_to_offsets([len(word) + 1 for word in words])
        data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        self.token = vocabulary.byte_ids[data]
        self.token[self.gaps] = self.gap
        self.token[self.gaps[:-1][word_ranks >= 0] + 1] = word_ranks[word_ranks >= 0]
        self.after = np.arange(1, len(data) + 1, dtype=np.int32)
        self.before = self.after - 2

        # `rank[p]` is the merge rank of the pair starting at `p`. Index entries that list `p` under
        # any other rank are stale.
        byte_ids = vocabulary.byte_ids
        self.rank = np.full(len(data), _NO_MERGE, np.int32)
        self.rank[:-1] = vocabulary.merge_ranks(byte_ids[:, None], byte_ids)[
            data[:-1], data[1:]
        ]
        self.rank[self.gaps] = self.rank[self.gaps - 1] = _NO_MERGE
        self.index: dict[int, list[np.ndarray]] = {}
        self.pending: list[int] = []
        self._file(self.after - 1)

    def run(self) -> pa.ListArray:
        while self.pending:
            rank = heapq.heappop(self.pending)
            positions = np.concatenate(self.index.pop(rank))
            positions = positions[self.rank[positions] == rank]
            if len(positions):
                positions.sort()
                self._merge(rank, positions)
        token_positions = np.flatnonzero(self.token != self.gap)
        return list_column(
            self.token[token_positions], token_positions.searchsorted(self.gaps)
        )

    def _file(self, positions: np.ndarray) -> None:
        """Add the pairs starting at `positions` to the inverted index."""
        entries = np.sort(self.rank[positions].astype(np.int64) << 32 | positions)
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        boundaries = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
        starts = [0, *boundaries]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*boundaries, None]
        ):
            if rank in self.index:
                self.index[rank].append(positions[start:end])
            elif rank != _NO_MERGE:
                self.index[rank] = [positions[start:end]]
                heapq.heappush(self.pending, rank)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left = self._leftmost(positions)
        right = self.after[left]
        merged = np.full(len(left), rank, np.int32)
        prev_token = self.token[self.before[left]]
        prev_token[1:][self.before[left[1:]] == right[:-1]] = rank
        left_rank = self.vocabulary.merge_ranks(prev_token, merged)
        right_rank = self.vocabulary.merge_ranks(merged, self.token[self.after[right]])

        # A new lower-rank pair takes priority, so defer the remaining merges in the same word.
        preempts = np.minimum(left_rank, right_rank) < rank
        if preempts.any():
            word_idx = self.gaps.searchsorted(left)
            prior_preempts = np.cumsum(preempts) - preempts
            ready = prior_preempts == prior_preempts[word_idx.searchsorted(word_idx)]
            left = left[ready]
            right = right[ready]
            left_rank = left_rank[ready]
            right_rank = right_rank[ready]
            self._file(positions)

        next_pos = self.after[right]
        self.token[left], self.token[right] = rank, self.gap
        self.after[left], self.before[next_pos] = next_pos, left
        prev_pos = self.before[left]
        self.rank[right], self.rank[left] = _NO_MERGE, right_rank
        self.rank[prev_pos] = left_rank
        non_adjacent = np.append(True, prev_pos[1:] != left[:-1])
        self._file(np.concatenate([prev_pos[non_adjacent], left]))

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Keep the first, third, etc. pair in each run of overlapping pairs, such as `aaaa`."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]
