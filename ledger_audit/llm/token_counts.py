"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document stores a segment tree over its pre-tokens. A leaf covers a short run of pre-tokens,
and every node holds the character and BPE token counts of its subtree, so the root holds the
document total. An edit locates the affected leaves by their character counts. The text is re-split
from just before the edit until a split aligns with an existing leaf boundary, after which the
splits are unchanged. Only those pre-tokens are re-encoded, and only their leaves and the ancestors
of those leaves are updated.

The vocabulary's pattern must match every character, use no lookbehind, and look ahead at most
`CONTEXT_CHARS` past a match. Standard byte-level BPE patterns meet these requirements.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.arrays import lengths_to_offsets, row_and_position_indices
from ledger_audit.llm.bpe import REPLAY_BYTES, Vocabulary
from ledger_audit.llm.tasks import (
    sliced_arrow_udf,
    temp_column_name,
    decode_texts,
    text_bytes,
    expand_struct,
)
from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.sources.scratch import materialize

LEAF_WORDS = 32
CONTEXT_CHARS = 8
EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add or replace `n_tokens` and `token_tree`. Store the tree to use it with `apply_edits`.

    Null or empty texts have 0 tokens, and long texts are not truncated. Duplicate rows get
    identical results, other columns pass through, and empty input returns no rows.
    """

    def count_slice(texts: pa.Array) -> list:
        words, word_indices, offsets = vocabulary.split(decode_texts(texts))
        leaf_counts = -(-np.diff(offsets) // LEAF_WORDS)
        text_idx, leaf_idx = row_and_position_indices(leaf_counts)
        sizes = (list(map(len, words)), vocabulary.encode_words(words).value_lengths())
        chars, tokens = (
            np.add.reduceat(
                np.array(size, np.int32)[word_indices],
                offsets[text_idx] + leaf_idx * LEAF_WORDS,
            )
            for size in sizes
        )
        trees = (
            SegmentTree.from_leaves(
                chars[start:end].tolist(), tokens[start:end].tolist()
            )
            for start, end in pairwise(lengths_to_offsets(leaf_counts))
        )
        return [(tree.total_tokens, (tree.chars, tree.tokens)) for tree in trees]

    result_type = f"struct<n_tokens: long, token_tree: {_TREE_TYPE}>"
    counts = sliced_arrow_udf(count_slice, result_type, REPLAY_BYTES)(
        text_bytes(text_col)
    )
    return expand_struct(docs, counts)


def apply_edits(
    counted_df: DataFrame,
    vocabulary: Vocabulary,
    edits_col: str = "edits",
    text_col: str = "text",
) -> DataFrame:
    """Apply each row's edits to the output of `count_tokens` or this function, without a shuffle.

    An edit (see `EDITS_TYPE`) replaces `length` code points at `start`, a zero-based offset into
    the text after all preceding edits. Replaces `text_col`, `n_tokens` and `token_tree`, and adds
    or replaces `n_reencoded`, the number of re-encoded characters.

    Ranges are clipped to the text. A null list, edit or start is a no-op, a null length is 0, and a
    null replacement is empty. Null text is coalesced to an empty string, in the output as well. A
    tree that is null or does not match the text length is rebuilt. Duplicate rows get identical
    results, other columns pass through, and empty input returns no rows.
    """

    def edit_slice(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> list:
        tree_fields = (
            field.to_numpy(zero_copy_only=False) for field in trees.flatten()
        )
        documents = [
            _EditableDocument(*row, vocabulary)
            for row in zip(decode_texts(texts), *tree_fields)
        ]
        for document, document_edits in zip(documents, edits.to_pylist()):
            for edit in document_edits or ():
                if edit and edit["start"] is not None:
                    document.edit(
                        edit["start"], edit["length"] or 0, edit["replacement"] or ""
                    )
        runs = (run for document in documents for run in document.touched.values())
        words = list({word for run in runs for word in run})
        lengths = vocabulary.encode_words(words).value_lengths().to_numpy()
        token_counts = dict(zip(words, lengths.tolist()))
        return [document.recount(token_counts) for document in documents]

    fields = f"`{text_col}`: string, n_tokens: long, token_tree: {_TREE_TYPE}, n_reencoded: long"
    edited = sliced_arrow_udf(edit_slice, f"struct<{fields}>", REPLAY_BYTES)(
        text_bytes(text_col), F.col("token_tree"), F.col(edits_col).cast(EDITS_TYPE)
    )
    return expand_struct(counted_df, edited)


def apply_edit_log(
    counted_df: DataFrame,
    edit_log: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    edits_per_pass: int = 10_000,
) -> DataFrame:
    """Run `apply_edits` from a log of `id_col`, `edit_no`, `start`, `length` and `replacement`.

    Each document's edits are ordered by `edit_no`, nulls first, with ties broken by the remaining
    columns. The log is deduplicated, and rows with a null or unmatched id are ignored. To bound row
    size, at most `edits_per_pass` edits are applied to a document per pass. Later passes skip
    finished documents.
    """
    sort_cols = ["edit_no", "start", "length", "replacement"]
    join_key, edits_col, prev_reencoded_col, active_col = (
        temp_column_name() for _ in range(4)
    )
    edits = (
        edit_log.select(F.col(id_col).alias(join_key), *sort_cols)
        .dropna(subset=join_key)
        .distinct()
    )
    edits = scan_in_order(
        materialize(edits, "edits"), join_key, sort_cols, sums_before={"before": "1"}
    )
    edits = materialize(
        edits.withColumn("pass", F.expr(f"before div {edits_per_pass}")), "edits"
    )
    sorted_edits = F.sort_array(F.collect_list(F.struct(*sort_cols)))
    edit_list = F.transform(
        sorted_edits, lambda edit: edit.dropFields("edit_no")
    ).alias(edits_col)

    finished_dfs = []
    docs = counted_df.withColumn("n_reencoded", F.lit(0))
    for pass_idx in range((edits.agg(F.max("pass")).first()[0] or 0) + 1):
        if pass_idx:
            docs = materialize(docs, "edited")
            finished_dfs.append(docs.filter(~F.col(active_col)))
            docs = docs.filter(active_col)
        batch_df = (
            edits.filter(F.col("pass") == pass_idx).groupBy(join_key).agg(edit_list)
        )
        joined_df = docs.join(
            batch_df, F.col(id_col) == F.col(join_key), "left"
        ).withColumns(
            {
                prev_reencoded_col: F.col("n_reencoded"),
                active_col: F.size(edits_col).eqNullSafe(edits_per_pass),
            }
        )
        docs = (
            apply_edits(joined_df, vocabulary, edits_col, text_col)
            .withColumn("n_reencoded", F.col("n_reencoded") + F.col(prev_reencoded_col))
            .drop(join_key, edits_col, prev_reencoded_col)
        )
    return reduce(DataFrame.union, finished_dfs, docs).drop(active_col)


class SegmentTree:
    """Character and token count sums. Node 1 is the root; `n` has children `2n` and `2n + 1`."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars = chars
        self.tokens = tokens
        self.width = len(chars) // 2

    @classmethod
    def from_leaves(cls, chars: Sequence[int], tokens: Sequence[int]) -> "SegmentTree":
        """Build a tree from leaf counts, padded with empty leaves to a power of two."""
        padding = [0] * ((1 << max(len(chars) - 1, 0).bit_length()) - len(chars))

        def build_nodes(level: list[int]) -> list[int]:
            nodes = level
            while len(level) > 1:
                level = list(map(add, level[::2], level[1::2]))
                nodes = level + nodes
            return [0, *nodes]

        return cls(build_nodes([*chars, *padding]), build_nodes([*tokens, *padding]))

    @property
    def total_tokens(self) -> int:
        return self.tokens[1]

    def leaf(self, leaf_idx: int) -> tuple[int, int]:
        """Return a leaf's character and token counts."""
        return self.chars[self.width + leaf_idx], self.tokens[self.width + leaf_idx]

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `offset`.

        An offset past the end resolves to the last non-empty leaf.
        """
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if offset >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def update(self, sums: list[int], leaf_idx: int, value: int) -> None:
        """Set a leaf in `chars` or `tokens`, and propagate the change to its ancestors."""
        node = self.width + leaf_idx
        delta = value - sums[node]
        while node:
            sums[node] += delta
            node //= 2


class _EditableDocument:
    """A text and its segment tree. `touched` maps leaves needing a recount to their pre-tokens."""

    def __init__(
        self,
        text: str,
        chars: np.ndarray | None,
        tokens: np.ndarray | None,
        vocabulary: Vocabulary,
    ):
        self.text, self.pattern = text, vocabulary.pattern
        self.touched: dict[int, list[str]] = {}
        if (
            chars is not None
            and tokens is not None
            and chars[1:2].tolist() == [len(text)]
        ):
            self.tree = SegmentTree(chars.tolist(), tokens.tolist())
        else:
            self.text = ""
            self.tree = SegmentTree.from_leaves([], [])
            self.edit(0, 0, text)

    def edit(self, start: int, length: int, replacement: str) -> None:
        start, end = (
            min(max(pos, 0), len(self.text)) for pos in (start, start + max(length, 0))
        )
        first_leaf, position = self.tree.locate(start - CONTEXT_CHARS)
        last_leaf, last_start = self.tree.locate(end)
        boundary = (
            last_start + self.tree.leaf(last_leaf)[0] + len(replacement) - (end - start)
        )
        self.text = self.text[:start] + replacement + self.text[end:]

        words = []
        matches = self.pattern.finditer(self.text, position, concurrent=False)
        while position != boundary:
            if position < boundary:
                words.append(next(matches)[0])
                position += len(words[-1])
            else:
                last_leaf += 1
                boundary += self.tree.leaf(last_leaf)[0]

        n_leaves = last_leaf + 1 - first_leaf
        leaf_size = -(-len(words) // n_leaves)
        if leaf_size > 2 * LEAF_WORDS:
            self._grow(first_leaf, last_leaf, words)
            return
        for i in range(n_leaves):
            run = self.touched[first_leaf + i] = words[
                i * leaf_size : (i + 1) * leaf_size
            ]
            self.tree.update(self.tree.chars, first_leaf + i, sum(map(len, run)))

    def _grow(self, first_leaf: int, last_leaf: int, words: list[str]) -> None:
        """Rebuild the tree with more leaves for the given range. Other leaves keep their counts."""
        leaves = [
            (*self.tree.leaf(n), self.touched.get(n)) for n in range(self.tree.width)
        ]
        runs = (
            words[offset : offset + LEAF_WORDS]
            for offset in range(0, len(words), LEAF_WORDS)
        )
        leaves[first_leaf : last_leaf + 1] = [
            (sum(map(len, run)), 0, run) for run in runs
        ]
        chars, tokens, touched = zip(*(leaf for leaf in leaves if leaf[0]))
        self.tree = SegmentTree.from_leaves(chars, tokens)
        self.touched = {leaf_idx: run for leaf_idx, run in enumerate(touched) if run}

    def recount(self, token_counts: Mapping[str, int]) -> tuple:
        """Update the token counts of modified leaves and return the document's output row."""
        tree = self.tree
        for leaf_idx, run in self.touched.items():
            tree.update(tree.tokens, leaf_idx, sum(map(token_counts.__getitem__, run)))
        n_reencoded = sum(tree.leaf(leaf_idx)[0] for leaf_idx in self.touched)
        return self.text, tree.total_tokens, (tree.chars, tree.tokens), n_reencoded
