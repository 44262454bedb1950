"""Find benchmark questions and answers in documents with an Aho-Corasick automaton.

Benchmark items and documents use the same normalisation: A-Z is lower-cased, and non-alphanumeric
ASCII characters are word separators. One automaton holds the word n-grams of every item, so each
document is scanned once regardless of the item count, and documents are never shuffled. Matches are
mapped back to offsets in the original text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.tasks import (
    sliced_arrow_udf,
    temp_column_name,
    text_bytes,
    expand_struct,
)
from ledger_audit.sources.scratch import drop_materialized, materialize

# An automaton uses about 500 bytes of memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 1 << 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL_BYTES = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_CONTAMINATION_TYPE = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " hits: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    fields: Sequence[str] = ("text",),
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Flag the spans of each document that match `window` consecutive words of a benchmark item.

    N-grams are built separately for each of an item's `fields`, such as question and answer; a
    field shorter than `window` is matched in full. Adds or replaces `n_words`, `n_hit`, `item_ids`
    (distinct, sorted as strings) and `hits`: the matched spans, as word indices and as code point
    offsets into the original text, both zero-based and end-exclusive.

    Null or empty texts and fields have no words, and long ones are not truncated. All items sharing
    a matched n-gram are listed; an item with a null id still matches but is not listed. Duplicate
    documents get identical results, and items are deduplicated. An empty benchmark flags nothing,
    empty input returns no rows, and other columns pass through.

    The benchmark's size is checked before it is broadcast. If its text exceeds
    `automaton_text_bytes`, it is split into shards of about that size, with one scan per shard.
    Between scans the documents are materialized to shared scratch storage, keeping only the latest
    copy.
    """
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"),
        F.explode(F.array(*map(text_bytes, fields))).alias("text"),
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_shards = -(-total_bytes // automaton_text_bytes)

    result_col, checkpoint = temp_column_name(), None
    scanned = docs.withColumn(result_col, F.lit(None).cast(_CONTAMINATION_TYPE))
    for shard_id in range(num_shards):
        if shard_id:
            scanned = materialize(scanned, "scanned")
            if checkpoint is not None:
                drop_materialized(checkpoint)
            checkpoint = scanned
        shard = items.filter(
            F.pmod(F.xxhash64("item", "text"), F.lit(num_shards)) == shard_id
        )
        scanned = scanned.withColumn(
            result_col,
            _scan_for_matches(shard, window, text_bytes(text_col), F.col(result_col)),
        )
    return expand_struct(scanned, F.col(result_col)).drop(result_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Drop the rows that `find_contamination` flags with `options`, leaving the rest unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        find_contamination(rows, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


def _scan_for_matches(
    items: DataFrame, window: int, text: Column, prior_result: Column
) -> Column:
    matcher = items.sparkSession.sparkContext.broadcast(
        _BenchmarkMatcher(
            [(item_id, bytes(body)) for item_id, body in items.collect()], window
        )
    )

    def scan_slice(texts: pa.Array, prior_results: pa.Array) -> list:
        return list(
            map(matcher.value.scan, texts.to_pylist(), prior_results.to_pylist())
        )

    return sliced_arrow_udf(scan_slice, _CONTAMINATION_TYPE)(text, prior_result)


def _join_with_padding(words: Sequence[bytes]) -> bytes:
    """Join words with spaces and pad both ends so that only whole words match."""
    return b" " + b" ".join(words) + b" "


class _BenchmarkMatcher:
    """Matches texts against benchmark items, building the automaton once per Python worker."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.items, self.window = items, window

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each n-gram to its word count and the ids of items containing it."""
        ids_by_ngram = defaultdict(set)
        for item_id, text in self.items:
            words = text.translate(_NORMAL_BYTES).split()
            length = min(self.window, len(words))
            for start in range(len(words) - length + 1 if words else 0):
                ids_by_ngram[
                    _join_with_padding(words[start : start + length]), length
                ].add(item_id)
        automaton = ahocorasick.Automaton()
        for (pattern, length), item_ids in ids_by_ngram.items():
            automaton.add_word(
                pattern.decode("latin-1"), (length, frozenset(item_ids - {None}))
            )
        automaton.make_automaton()
        return automaton

    def scan(self, text: bytes, prior_result: dict | None) -> tuple:
        """Scan a text and merge its matches with the result from previous shards."""
        words = text.translate(_NORMAL_BYTES).split()
        normalised = _join_with_padding(words)
        matches = (
            list(self.automaton.iter(normalised.decode("latin-1")))
            if self.automaton
            else []
        )
        prior_result = prior_result or {"item_ids": [], "hits": []}
        item_ids = set(prior_result["item_ids"])
        ranges = [(hit["first_word"], hit["end_word"]) for hit in prior_result["hits"]]
        if matches:
            space_offsets = np.flatnonzero(np.frombuffer(normalised, np.uint8) == 0x20)
            ends = space_offsets.searchsorted(
                [end_offset for end_offset, _ in matches]
            ).tolist()
            ranges += [
                (end - length, end) for end, (_, (length, _)) in zip(ends, matches)
            ]
            item_ids.update(*{matched_ids for _, (_, matched_ids) in matches})
        hits = _add_char_offsets(_merged(ranges), text) if ranges else []
        return (
            len(words),
            sum(end - start for start, end, _, _ in hits),
            sorted(item_ids),
            hits,
        )


def _merged(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_char_offsets(
    ranges: list[list[int]], text: bytes
) -> list[tuple[int, int, int, int]]:
    """Extend each word range with its start and end code point offsets in the original text."""
    spans = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
    return [(start, end, spans[start][0], spans[end - 1][1]) for start, end in ranges]
