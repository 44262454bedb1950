"""Remove exact duplicate substrings from a corpus, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences give every residue modulo a
period. For any two positions, some common shift smaller than the period therefore moves both into
the cover. An *anchor* is an n-gram of `window - period + 1` words whose start is in the cover, and
the first pass hashes only anchors. Two identical windows always contain an identical anchor at the
same offset, wherever they start.

The second pass extends each duplicated anchor left and right to every full window containing it.
These candidate windows are counted by 128-bit hash instead of compared pairwise, so the cost is
linear in the number of occurrences.
"""

from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm import arrays
from ledger_audit.llm.blocks import BLOCK_BYTES, Blocks, DistinctKeys
from ledger_audit.llm.tasks import text_bytes
from ledger_audit.llm.words import MIX_MULTIPLIERS, Words

# Periods with a perfect difference cover, in which each non-zero difference occurs exactly once.
PERIODS = (1, 3, 7, 13, 21, 31)
# Shorter anchors repeat by chance so often that extending them costs more than they save.
MIN_ANCHOR_WORDS = 8

_RESULT_SCHEMA = (
    "n_words long, n_removed long, kept_text binary,"
    " removed array<struct<first_word: long, end_word: long>>"
)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences give every residue modulo `period`."""
    if period == 1:
        return (0,)
    candidates = (
        (0, 1, *rest)
        for size in count()
        for rest in combinations(range(2, period), size)
    )
    return next(
        s for s in candidates if len({(a - b) % period for a in s for b in s}) == period
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    Duplicates may be in the same document. All occurrences are removed, so no tie-breaking is
    needed. Words must match exactly. Returns per row `id_col`, `n_words`, `n_removed`, `kept_text`
    (words are removed with their trailing whitespace) and `removed` (0-based, end-exclusive ranges
    of word indices).

    A null or empty text has no words, and its `kept_text` is empty. Texts shorter than the window
    are kept, and long texts are not truncated. Repeated rows count as duplicates of each other, and
    ids may be null. Other columns are dropped. Empty input gives an empty result. Runs the counting
    jobs eagerly and materializes their results in the shared folder.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    period = max(p for p in PERIODS if p == 1 or window - p + 1 >= MIN_ANCHOR_WORDS)
    cover_mask = np.isin(np.arange(period), difference_cover(period))

    def make_search(block: pa.RecordBatch) -> _BlockSearch:
        return _BlockSearch(block, window, cover_mask)

    df = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    blocks = Blocks.pack(df, block_bytes)
    anchor_counts = blocks.count(lambda block: make_search(block).anchor_keys)
    window_counts = blocks.count(
        lambda block, counts: make_search(block).extend(counts)[1], [anchor_counts]
    )
    cleaned = blocks.map(
        lambda block, *counts: make_search(block).cut(*counts),
        f"id {df.schema['id'].dataType.simpleString()}, {_RESULT_SCHEMA}",
        [anchor_counts, window_counts],
    )
    decoded = cleaned.withColumn("kept_text", F.col("kept_text").cast("string"))
    return decoded.withColumnRenamed("id", id_col)


class _BlockSearch:
    """Search state for one block. Anchors and windows are identified by their first word index."""

    def __init__(self, block: pa.RecordBatch, window: int, cover_mask: np.ndarray):
        self.ids = block["id"]
        self.words = Words(block["text"])
        self.window = window
        self.slack = len(cover_mask) - 1
        self.word_hashes = self.words.hashes()
        doc_idx, positions = arrays.row_and_position_indices(self.words.counts)
        doc_lengths = self.words.counts[doc_idx]
        anchor_length = window - self.slack
        is_valid_start = (doc_lengths >= window) & (
            positions + anchor_length <= doc_lengths
        )
        self.anchors = np.flatnonzero(
            is_valid_start & cover_mask[positions % len(cover_mask)]
        )
        self.anchor_texts = doc_idx[self.anchors]
        self.anchor_keys = DistinctKeys(
            self._hash_runs(self.anchors, anchor_length, MIX_MULTIPLIERS[0])
        )

    def extend(self, anchor_counts: np.ndarray) -> tuple[np.ndarray, DistinctKeys]:
        """Return the start indices and hashes of the windows that contain a duplicated anchor."""
        is_duplicate = anchor_counts[self.anchor_keys.index] > 1
        anchors = self.anchors[is_duplicate]
        doc_idx = self.anchor_texts[is_duplicate]
        bounds = self.words.bounds
        min_starts = np.maximum(anchors - self.slack, bounds[doc_idx])
        max_starts = np.minimum(anchors, bounds[doc_idx + 1] - self.window)
        starts = np.flatnonzero(
            arrays.ranges_to_mask(min_starts, max_starts + 1, bounds[-1])
        )
        hashes = [
            self._hash_runs(starts, self.window, base) for base in MIX_MULTIPLIERS
        ]
        return starts, DistinctKeys(np.column_stack(hashes))

    def cut(self, anchor_counts: np.ndarray, window_counts: np.ndarray) -> pa.Table:
        """Remove the words covered by duplicated windows from the block's texts."""
        words = self.words
        starts, keys = self.extend(anchor_counts)
        duplicate_starts = starts[window_counts[keys.index] > 1]
        removed_mask = arrays.ranges_to_mask(
            duplicate_starts, duplicate_starts + self.window, words.bounds[-1]
        )
        run_starts, run_ends = arrays.find_runs(removed_mask, words.bounds)
        run_offsets = np.searchsorted(run_starts, words.bounds)

        doc_idx, _ = arrays.row_and_position_indices(np.diff(run_offsets))
        next_word_starts = np.append(words.starts, len(words.data))[run_ends]
        byte_starts = words.starts[run_starts]
        byte_ends = np.minimum(next_word_starts, words.byte_bounds[doc_idx + 1])
        cleaned_bytes = words.data[
            ~arrays.ranges_to_mask(byte_starts, byte_ends, len(words.data))
        ]
        cleaned_offsets = (
            words.byte_bounds
            - arrays.lengths_to_offsets(byte_ends - byte_starts)[run_offsets]
        )
        doc_starts = words.bounds[doc_idx]
        ranges = arrays.struct_column(
            first_word=run_starts - doc_starts, end_word=run_ends - doc_starts
        )
        return pa.table(
            {
                "id": self.ids,
                "n_words": words.counts,
                "n_removed": np.diff(
                    arrays.lengths_to_offsets(run_ends - run_starts)[run_offsets]
                ),
                "kept_text": arrays.binary_column(cleaned_bytes, cleaned_offsets),
                "removed": arrays.list_column(ranges, run_offsets),
            }
        )

    def _hash_runs(
        self, starts: np.ndarray, length: int, base: np.uint64
    ) -> np.ndarray:
        """Compute polynomial rolling hashes of `length` words at each start, using a prefix sum."""
        n_words = len(self.word_hashes)
        base_inverse = np.uint64(pow(int(base), -1, 1 << 64))
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.word_hashes * np.cumprod(np.full(n_words, base)), out=prefix_sums[1:]
        )
        return (prefix_sums[starts + length] - prefix_sums[starts]) * np.cumprod(
            np.full(n_words, base_inverse)
        )[starts]
