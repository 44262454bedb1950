"""Score texts with a word n-gram model represented as a weighted backoff automaton.

Each history seen in training is a state, and each n-gram is an arc weighted by its smoothed
log-probability. A failure arc backs off to the history without its oldest word, and is weighted by
the probability mass that the state reserves for unseen words.

The model retains every training n-gram, so it is too large for a single machine. Counts are
aggregated across the cluster (see `blocks`), and each block of documents builds only the states and
arcs reachable from its own texts. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.arrays import lengths_to_offsets, row_and_position_indices
from ledger_audit.llm.blocks import BLOCK_BYTES, Blocks, DistinctKeys
from ledger_audit.llm.tasks import text_bytes
from ledger_audit.llm.words import GOLDEN_GAMMA, Words, mix64

LANE_TOKENS = 256

_ROOT_STATE = 0
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation with weights derived from the history count.

    For a history seen `c` times, the lower-order prediction gets a pseudo-count of
    `strength * c ** growth`. This follows Heaps' law: new words keep appearing after even the most
    common history. Unigrams use add-one smoothing, with one extra count for unseen words.
    """

    strength: float = 4.0
    growth: float = 0.8

    def reserve(self, counts: np.ndarray) -> np.ndarray:
        """Return the lower-order model's pseudo-count for each history count."""
        return self.strength * np.maximum(counts, 1) ** self.growth


def score_texts(
    docs: DataFrame,
    train: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train an n-gram model of the given order on rows where `train` is true, then score all rows.

    A text's tokens are its words, with A-Z lower-cased, plus an end-of-text marker. Each output row
    has `id_col`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training
    tokens), `base_score` (unigram log10 probability) and `score` (full-model log10 probability).

    Null or empty text has only the end marker, and texts are never truncated. A null `train` is
    treated as false; with no training data, all scores are 0. Duplicate rows are each counted and
    scored, and ids may be null. Other columns are dropped. Empty input returns no rows.
    The counting jobs run eagerly, and their results are materialized to shared scratch storage.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    input_df = docs.select(
        F.col(id_col).alias("id"),
        text_bytes(text_col).alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
    )
    blocks = Blocks.pack(input_df, block_bytes)
    # Count the highest order first to limit peak disk usage: its intermediate data is the largest,
    # and no totals have been materialized yet.
    counts = [
        blocks.count(lambda block, n=n: _TokenSequence(block).ngrams(n))
        for n in range(order, 0, -1)
    ][::-1]
    vocab_size, train_tokens = (
        n or 0 for n in counts[0].agg(F.sum("seen"), F.sum("weight")).first()
    )

    def score_block(block: pa.RecordBatch, *global_counts: np.ndarray) -> pa.Table:
        tokens = _TokenSequence(block)
        ngrams = [tokens.ngrams(n) for n in range(1, order + 1)]
        labels = ngrams[0].index
        unigram_probs = (global_counts[0] + 1) / (train_tokens + vocab_size + 1)
        automaton = BackoffAutomaton(
            tokens, ngrams, global_counts, unigram_probs, smoothing
        )
        return pa.table(
            {
                "id": block["id"],
                "n_tokens": np.diff(tokens.bounds) - 1,
                "n_known": tokens.sum_per_text(
                    (global_counts[0] > 0).astype(np.int64)[labels]
                ),
                "train_tokens": np.full(len(block), train_tokens),
                "base_score": tokens.sum_per_text(np.log10(unigram_probs)[labels]),
                "score": automaton.traverse(labels, tokens.bounds),
            }
        )

    schema = f"id {input_df.schema['id'].dataType.simpleString()}, {_SCORES_SCHEMA}"
    return blocks.map(score_block, schema, counts).withColumnRenamed("id", id_col)


class _TokenSequence:
    """A block's texts as one sequence of token hashes, with start and end markers around each text.

    The start marker is only used as history and the end marker is only predicted, so they share a
    symbol: its count as a token equals its count as a history.
    """

    def __init__(self, block: pa.RecordBatch):
        words = Words(block["text"], lower_case=True)
        self.bounds = lengths_to_offsets(words.counts + 2)
        text_idx, self.place = row_and_position_indices(words.counts + 2)
        is_word = self.place > 0
        self.learned = is_word & block["train"].to_numpy(zero_copy_only=False)[text_idx]
        is_word[self.bounds[1:] - 1] = False
        self.symbols = np.full(len(text_idx), GOLDEN_GAMMA)
        self.symbols[is_word] = words.hashes()

    def ends(self, n: int) -> np.ndarray:
        """Return the end position of each n-gram."""
        return np.flatnonzero(self.place >= n - 1)

    def ngrams(self, n: int) -> DistinctKeys:
        """Return the distinct n-grams ending at `ends`, with their counts in the training texts."""
        hashes = self.symbols
        for _ in range(n - 1):
            hashes = mix64(np.roll(hashes, 1) * GOLDEN_GAMMA + self.symbols)
        is_complete = self.place >= n - 1
        return DistinctKeys(hashes[is_complete], self.learned[is_complete])

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * (self.place > 0), self.bounds[:-1])


class BackoffAutomaton:
    """The subset of the model's states and arcs reachable from one block's texts.

    Labels index the block's distinct words. The root has an arc for each, so backoff ends there.
    """

    def __init__(
        self,
        tokens: _TokenSequence,
        ngrams: Sequence[DistinctKeys],
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self.order = len(ngrams)
        self.labels = len(unigram_probs)
        state_offsets = lengths_to_offsets([1, *map(len, counts)])
        label_by_pos = ngram_by_pos = ngrams[0].index
        seen = np.arange(self.labels)
        source = backoff_state = np.full(self.labels, _ROOT_STATE)
        label, probs = seen, unigram_probs

        self.failure_target = np.full(state_offsets[self.order], _ROOT_STATE)
        self.failure_weight = np.zeros(state_offsets[self.order])
        arcs, targets, weights = [], [], []
        for n, (ngram_keys, count) in enumerate(zip(ngrams, counts), start=1):
            if n > 1:
                seen, ends = np.flatnonzero(count), tokens.ends(n)
                end = ends[ngram_keys.example[seen]]
                history = ngram_by_pos[end - 1]
                suffix = ngram_by_pos[end]
                label = label_by_pos[end]
                history_count = counts[n - 2][history]
                pseudo_count = smoothing.reserve(history_count)
                smoothed = (count[seen] + pseudo_count * probs[suffix]) / (
                    history_count + pseudo_count
                )
                probs = np.zeros(len(count))
                probs[seen] = smoothed
                source = state_offsets[n - 1] + history
                backoff_state = state_offsets[n - 1] + suffix
                ngram_by_pos = np.zeros_like(label_by_pos)
                ngram_by_pos[ends] = ngram_keys.index
            arcs.append(source * self.labels + label)
            weights.append(np.log10(probs[seen]))
            if n == self.order:
                targets.append(backoff_state)
                break
            state = state_offsets[n] + seen
            pseudo_count = smoothing.reserve(count[seen])
            targets.append(np.where(count[seen] > 0, state, _ROOT_STATE))
            self.failure_target[state] = backoff_state
            self.failure_weight[state] = np.log10(
                pseudo_count / (count[seen] + pseudo_count)
            )
        self.arcs = pd.Index(np.concatenate(arcs))
        self.arc_target = np.concatenate(targets)
        self.arc_weight = np.concatenate(weights)

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state and return the next states and log-probabilities."""
        arcs = self.arcs.get_indexer(states * self.labels + labels)
        targets = self.arc_target[arcs]
        weights = self.arc_weight[arcs]
        missing = np.flatnonzero(arcs < 0)
        if len(missing):
            sources = states[missing]
            targets[missing], suffix_weights = self.step(
                self.failure_target[sources], labels[missing]
            )
            weights[missing] = self.failure_weight[sources] + suffix_weights
        return targets, weights

    def traverse(self, labels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run each text through the automaton and return its total log-probability.

        Texts are split into chunks of `LANE_TOKENS` tokens that advance in lockstep. A state
        depends only on the last `order - 1` tokens, so each chunk first replays those to recover
        the final state of the previous chunk.
        """
        text_idx, chunk_idx = row_and_position_indices(
            -(-(np.diff(offsets) - 1) // LANE_TOKENS)
        )
        start = offsets[text_idx] + 1 + chunk_idx * LANE_TOKENS
        end = np.minimum(start + LANE_TOKENS, offsets[text_idx + 1])
        positions = np.maximum(start - (self.order - 1), offsets[text_idx])
        states = np.full(len(text_idx), _ROOT_STATE)
        chunk_scores = np.zeros(len(text_idx))
        active = np.arange(len(text_idx))
        while len(active):
            states[active], weights = self.step(
                states[active], labels[positions[active]]
            )
            chunk_scores[active] += weights * (positions[active] >= start[active])
            positions[active] += 1
            active = active[positions[active] < end[active]]
        return np.bincount(text_idx, chunk_scores)
