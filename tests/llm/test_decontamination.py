"""Test automaton-based contamination detection against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict
from pathlib import Path

import pytest

from ledger_audit.llm.decontamination import drop_contaminated, find_contamination
from ledger_audit.llm.queries import benchmark_overlap
from ledger_audit.sources.tables import create_literal_table
from tests.builders import read_rows
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (9, generate_text(60, 1)),
    (9, generate_text(60, 1)),
    (10, generate_text(12, 1).upper().replace(" ", "?\n")),
    (11, "one, TWO"),
    (12, "la " * 10),
    (13, "é İ"),
    (14, "x" * 20),
    (15, " ... "),
    (16, None),
    (None, "three"),
]


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(records, items):
    items_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - 9, 1) if words else 0):
            items_by_ngram[words[i : i + 10]].add(item_id)
    lengths = set(map(len, items_by_ngram))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in records):
        spans = (
            (i, i + size) for size in lengths for i in range(len(words) - size + 1)
        )
        matches = [
            (start, end) for start, end in spans if words[start:end] in items_by_ngram
        ]
        item_ids = {
            item_id
            for start, end in matches
            for item_id in items_by_ngram[words[start:end]]
        } - {None}
        hit_positions = {i for span in matches for i in range(*span)}
        yield doc_id, len(words), len(hit_positions), sorted(map(str, item_ids))


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        create_literal_table(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )


@pytest.mark.parametrize("room", [10**6, 200])
def test_edge_cases_match_reference_with_one_or_multiple_automata(
    spark, benchmark, room
):
    contamination = find_contamination(
        make_documents(spark, edge_case_rows()), benchmark, automaton_text_bytes=room
    )
    result = contamination.select("doc_id", "n_words", "n_hit", "item_ids")
    assert_rows_equal(
        result, reference_contamination(edge_case_rows(), BENCHMARK_ITEMS)
    )


def test_multiple_automata_leave_one_document_checkpoint(spark, benchmark):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/scanned-*"))

    existing_checkpoints = list_checkpoints()
    docs = make_documents(spark, [(1, "one two three")])
    result = find_contamination(docs, benchmark, automaton_text_bytes=100)
    assert len(list_checkpoints() - existing_checkpoints) == 1
    assert rows(result.select("n_hit", "item_ids")) == [(3, ["11"])]


def test_hit_offsets_index_original_text_and_ngrams_do_not_span_fields(spark):
    schema = "item_id string, question string, answer string"
    benchmark = create_literal_table(
        spark, [("q1", "Who wrote the play?", "a café owner")], schema
    )
    text = "😀 Quiz -- WHO,  wrote\nthe... play a song; A café (owner)!"
    result = find_contamination(
        make_documents(spark, [(1, text)]),
        benchmark,
        window=3,
        fields=["question", "answer"],
    ).first()
    assert [
        (hit.first_word, hit.end_word, text[hit.start : hit.end]) for hit in result.hits
    ] == [
        (2, 6, "WHO,  wrote\nthe... play"),
        (8, 11, "A café (owner"),
    ]


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    docs = make_documents(spark, edge_case_rows())
    clean_ids = {
        doc_id
        for doc_id, _, n_hit, _ in reference_contamination(
            edge_case_rows(), BENCHMARK_ITEMS
        )
        if not n_hit
    }
    assert_rows_equal(
        drop_contaminated(docs, benchmark),
        [row for row in rows(docs) if row[0] in clean_ids],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_corpus"])
def test_benchmark_overlap_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    items = [(row["item_id"], row["text"]) for row in read_rows(data_dir, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_contamination(records, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_overlap(spark, data_dir).drop("spans"), expected)


def test_empty_tables(spark, benchmark):
    assert rows(find_contamination(make_documents(spark, []), benchmark)) == []
    result = find_contamination(
        make_documents(spark, [(1, "one two")]), benchmark.limit(0)
    )
    assert rows(result.select("n_words", "n_hit", "item_ids", "hits")) == [
        (2, 0, [], [])
    ]
