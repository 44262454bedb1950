"""Test incremental token counts against re-encoding the edited text from scratch."""

import random

from pyspark.sql import functions as F

from ledger_audit.llm.token_counts import (
    EDITS_TYPE,
    apply_edit_log,
    apply_edits,
    count_tokens,
)
from ledger_audit.sources.scratch import materialize
from ledger_audit.sources.tables import create_literal_table
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import make_documents, edge_case_rows, generate_text

EDIT_LOG_SCHEMA = (
    "doc_id long, edit_no long, start long, length long, replacement string"
)
# Fragments that merge or split pre-tokens when concatenated.
TEXT_FRAGMENTS = [
    "'",
    "'r",
    "e",
    "'ll",
    "s",
    " ",
    "  ",
    "\n",
    " the",
    "th",
    "12",
    "!",
    "é",
    "😀",
    " " * 9,
]


def apply_text_edits(text, edits):
    for start, length, replacement in edits:
        text = text[:start] + replacement + text[start + length :]
    return text


def test_counts_tokens_in_edge_case_rows(spark, vocabulary, encoder):
    counts_df = count_tokens(make_documents(spark, edge_case_rows()), vocabulary)
    expected = [
        (n, len(encoder.encode_ordinary(text or "")), "extra")
        for n, text in edge_case_rows()
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens", "`a.b`"), expected)


def test_counts_and_tree_sums_are_correct_after_two_random_edit_batches(
    spark, vocabulary, encoder
):
    rng = random.Random(2)

    def make_text(max_fragments):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    def make_edits():
        sizes = (
            rng.choice([(0, 2), (1, 0), (3, 3), (300, 1), (2, 400)]) for _ in range(15)
        )
        return [
            (rng.randrange(700), length, make_text(max_fragments))
            for length, max_fragments in sizes
        ]

    cases = [(n, make_text(400), make_edits(), make_edits()) for n in range(400)]
    docs = make_documents(spark, cases, f"edits {EDITS_TYPE}, later {EDITS_TYPE}")
    materialized_df = materialize(
        apply_edits(count_tokens(docs, vocabulary), vocabulary), "test"
    )
    result = apply_edits(materialized_df, vocabulary, edits_col="later").collect()

    texts = {
        n: apply_text_edits(text, edits + later_edits)
        for n, text, edits, later_edits in cases
    }
    expected = [
        (n, text, len(encoder.encode_ordinary(text))) for n, text in texts.items()
    ]
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_tokens) for row in result], expected
    )
    for sums in (sums for row in result for sums in row.token_tree):
        assert all(
            sums[n] == sums[2 * n] + sums[2 * n + 1] for n in range(1, len(sums) // 2)
        )


def test_small_edit_reencodes_only_a_small_part_of_long_text(
    spark, vocabulary, encoder
):
    text = generate_text(100_000, 1)
    edits = [(250_000, 4, "new words")]
    docs = make_documents(spark, [(1, text, edits)], f"edits {EDITS_TYPE}")
    row = apply_edits(count_tokens(docs, vocabulary), vocabulary).first()
    assert row.n_tokens == len(encoder.encode_ordinary(apply_text_edits(text, edits)))
    assert 0 < row.n_reencoded < 500


def test_handles_edge_case_edits_and_missing_trees(spark, vocabulary, encoder):
    cases = [
        (1, None, [(0, 0, "from nothing")], "from nothing"),
        (2, "kept as is", None, "kept as is"),
        (3, "kept as is", [None, (None, 3, "x"), (2, None, None)], "kept as is"),
        (4, "all gone", [(-5, 99, "")], ""),
        (5, "the end", [(99, 5, "ing"), (0, -4, "at ")], "at the ending"),
        (
            6,
            generate_text(500, 1),
            [(0, 0, "no tree ")],
            "no tree " + generate_text(500, 1),
        ),
    ]
    docs = make_documents(spark, cases, f"edits {EDITS_TYPE}, expected string")
    counts_df = count_tokens(docs, vocabulary)
    counts_df = counts_df.withColumn(
        "token_tree", F.when(F.col("doc_id") != 6, F.col("token_tree"))
    )
    result = apply_edits(counts_df, vocabulary).select("doc_id", "text", "n_tokens")
    assert_rows_equal(
        result,
        [(n, text, len(encoder.encode_ordinary(text))) for n, _, _, text in cases],
    )


def test_applies_edit_log_in_order_across_multiple_passes(spark, vocabulary):
    docs = make_documents(spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")])
    counts_df = count_tokens(docs, vocabulary)
    edit_log = [
        (1, 30, 0, 0, "3 "),
        (1, 20, 0, 0, "2 "),
        (1, 20, 0, 0, "2 "),
        (1, None, 0, 0, "1 "),
    ]
    edit_log += [(None, 1, 0, 1, "x"), (7, 1, 0, 1, "x")]
    result = apply_edit_log(
        counts_df,
        create_literal_table(spark, edit_log, EDIT_LOG_SCHEMA),
        vocabulary,
        edits_per_pass=2,
    )
    expected = [
        (1, "3 2 1 a", 4, 12),
        (1, "3 2 1 a", 4, 12),
        (2, "b", 1, 0),
        (None, "c", 1, 0),
    ]
    assert_rows_equal(
        result.select("doc_id", "text", "n_tokens", "n_reencoded"), expected
    )


def test_empty_table(spark, vocabulary):
    counts_df = count_tokens(make_documents(spark, []), vocabulary)
    assert (
        rows(
            apply_edit_log(
                counts_df, create_literal_table(spark, [], EDIT_LOG_SCHEMA), vocabulary
            )
        )
        == []
    )
