"""Test anchor-based substring deduplication against a brute-force count of every window."""

import random
from collections import Counter

import pytest

from ledger_audit.llm import queries
from ledger_audit.llm.substrings import (
    PERIODS,
    difference_cover,
    remove_duplicate_substrings,
)
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import assert_matches_sql, make_documents, edge_case_rows


def reference_substring_dedup(records, window):
    tokenized = [(n, tuple((text or "").encode().split())) for n, text in records]
    ngram_counts = Counter(
        w[i : i + window] for _, w in tokenized for i in range(len(w) - window + 1)
    )
    for n, words in tokenized:
        starts = (
            i for i in range(len(words)) if ngram_counts[words[i : i + window]] > 1
        )
        removed_positions = {i + offset for i in starts for offset in range(window)}
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield n, len(words), len(removed_positions), remaining_words, sorted(
            removed_positions
        )


def assert_matches_reference(spark, records, window):
    result = remove_duplicate_substrings(
        make_documents(spark, records), window, block_bytes=20_000
    ).collect()
    actual = [
        (
            *row[:3],
            row.kept_text.encode().split(),
            [n for span in row.removed for n in range(*span)],
        )
        for row in result
    ]
    assert_rows_equal(actual, reference_substring_dedup(records, window))


@pytest.mark.parametrize("period", PERIODS)
def test_difference_cover_includes_every_distance(period):
    cover = set(difference_cover(period))
    assert len(cover) * (len(cover) - 1) + 1 == period
    for distance in range(period):
        assert any(
            {shift, (shift + distance) % period} <= cover for shift in range(period)
        )


@pytest.mark.parametrize("window", [1, 9, 14, 35, 50])
def test_matches_reference_on_edge_cases_and_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    random_records = [
        (n, " ".join(rng.choices("ab", [1, 4], k=n))) for n in range(100, 160)
    ]
    assert_matches_reference(spark, edge_case_rows() + random_records, window)


def test_detects_window_length_duplicates_at_every_alignment_and_ignores_shorter_ones(
    spark,
):
    records = []
    for length in (34, 35):
        for offsets in ((a, b) for a in range(21) for b in range(21)):
            passage = [f"p{len(records)}.{n}" for n in range(length)]
            for offset in offsets:
                padding = [f"w{len(records)}"] * offset
                records.append(
                    (len(records), " ".join(padding + passage + padding[:2]))
                )
    assert_matches_reference(spark, records, 35)


def test_preserves_whitespace_in_remaining_text(spark):
    records = [(1, " Intro:\n\na b\tc  end\n"), (2, "x a b c \n"), (3, None)]
    result = remove_duplicate_substrings(
        make_documents(spark, records), window=3
    ).select("doc_id", "kept_text")
    assert_rows_equal(result, [(1, " Intro:\n\nend\n"), (2, "x "), (3, "")])


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus"])
def test_query_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = queries.repeated_passages(spark, data_dir)
    assert_matches_sql(result, queries.REPEATED_PASSAGES_SQL, data_dir)


@pytest.mark.parametrize("texts", [[], ["too short for any anchor"]])
def test_empty_or_short_input_is_unchanged(spark, texts):
    result = remove_duplicate_substrings(make_documents(spark, list(enumerate(texts))))
    assert rows(result) == [(0, 5, 0, text, []) for text in texts]
