"""Test PII patterns against reference regexes, and the tagger's gradients, decoding and accuracy."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledger_audit.llm import pii, pii_patterns
from ledger_audit.llm.queries import pii_spans, read
from ledger_audit.llm.tagger import (
    MARGIN,
    STRIDE,
    Tagger,
    viterbi_decode,
    rational_tanh,
)
from tests.builders import read_rows
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import make_documents, edge_case_rows, generate_text

# All addresses and numbers here are synthetic; the card is a published test number.
CARD_NUMBER = "4111111111111111"
UNUSUAL_PII_CASES = [
    ("email", "oner.42 [at] mail7 [dot] example [dot] com"),
    ("email", "anreth.7(at)mail1.example.com"),
    ("ip", "203[.]0[.]113[.]77"),
    ("card", "4111.1111.1111.1111"),
    ("phone", "(555) 555-0142"),
    ("phone", "555-555-0187"),
]
TEXT_FRAGMENTS = [
    *"a_@.+- (é7",
    "@b.c",
    "255.",
    "0256",
    "1.2.3",
    "555 0100",
    CARD_NUMBER,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(c) for c in reversed(match[0]) if c in "0123456789"]
            luhn = sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    docs = read(spark, medium_dir)
    return pii.train_pii_tagger(
        docs.select("text", pii.pattern_spans("text").alias("spans"))
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_patterns_match_reference_regexes(fragments):
    assert pii_patterns.find_spans("".join(fragments)) == list(
        reference_spans("".join(fragments))
    )


@pytest.mark.parametrize("piece", ["a", "1", "1.", "1 ", "a@", "@a.", "+1", "-"])
def test_patterns_do_not_hang_on_long_repetitive_input(piece):
    text = f"+1{piece * 100_000} é a@b.c"
    assert ("email", len(text) - 5, len(text)) in pii_patterns.find_spans(text)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = Tagger.untrained(["email", "ip"], 3, rng).weights
    model = Tagger(
        ("email", "ip"),
        *(rng.normal(0, 0.5, weight.shape) for weight in initial_weights),
    )
    symbols = rng.integers(4, size=(7, 2))
    tags = rng.integers(5, size=(7, 2))
    for weight, gradient in zip(model.weights, model.loss(symbols, tags)[1]):
        delta = rng.normal(0, 1e-6, weight.shape)
        weight += delta
        loss_plus = model.loss(symbols, tags)[0].sum()
        weight -= 2 * delta
        loss_minus = model.loss(symbols, tags)[0].sum()
        weight += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_rational_tanh_is_accurate_across_magnitudes():
    values = np.append(np.linspace(-30, 30, 60_001), [-1e6, 1e6]).astype(np.float32)
    assert np.abs(rational_tanh(values) - np.tanh(values)).max() < 1e-4


def test_rational_and_exact_tanh_produce_same_spans(tagger, small_dir, monkeypatch):
    texts = [row["text"] or "" for row in read_rows(small_dir, "documents")]
    approx_spans = tagger.find_spans(texts)
    monkeypatch.setattr("ledger_audit.llm.tagger.rational_tanh", np.tanh)
    assert any(approx_spans)
    assert approx_spans == tagger.find_spans(texts)


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    starts = [0, 1, 7, 9]

    def find_best_path(segment):
        def score_path(path):
            return (
                segment[range(len(segment)), path].sum()
                + transitions[(0, *path), (*path, 0)].sum()
            )

        return max(product(range(3), repeat=len(segment)), key=score_path)

    expected = [
        tag
        for segment in np.split(scores, starts[1:])
        for tag in find_best_path(segment)
    ]
    assert viterbi_decode(scores, np.array(starts), transitions).tolist() == expected


@pytest.mark.parametrize("seed", range(3, 9))
def test_decoding_unambiguous_positions_first_matches_full_viterbi(monkeypatch, seed):
    monkeypatch.setattr("ledger_audit.llm.tagger._WINDOWS_AT_ONCE", 1)
    rng = np.random.default_rng(seed)
    model = Tagger.untrained(["email"], 4, rng)
    model = replace(
        model, output=model.output * 300, transitions=rng.uniform(-1, 1, (3, 3))
    )
    text = generate_text(200, 1)[: 2 * STRIDE]
    padded_bytes = np.frombuffer(
        ("\n" * MARGIN + text + "\n" * MARGIN).encode(), np.uint8
    )
    windows = np.stack([padded_bytes[:-STRIDE], padded_bytes[STRIDE:]])
    model.bias[:, 0] += [3, 0, 0] - model.scores(windows).mean(axis=(0, 2))
    scores = model.scores(windows)
    expected_tags = viterbi_decode(
        np.concatenate(scores.transpose(2, 0, 1)), np.array([0]), model.transitions
    )
    tagged_offsets = [
        n for _, start, end in model.find_spans([text])[0] for n in range(start, end)
    ]
    assert 0 < len(tagged_offsets) < len(text)
    assert tagged_offsets == np.flatnonzero(expected_tags).tolist()


def test_tagger_detects_unusual_formats_across_window_boundaries(spark, tagger):
    rng = random.Random(4)
    records = []
    expected = set()
    for (kind, value), start in product(
        UNUSUAL_PII_CASES, range(STRIDE - 45, STRIDE + 5, 5)
    ):
        prefix, suffix = (generate_text(150, rng.random()) for _ in range(2))
        expected.add((len(records), kind, start, start + len(value), False))
        records.append((len(records), f"{prefix[: start - 1]} {value} {suffix}"))
    actual = make_documents(spark, records).select(
        "doc_id", pii.find_pii("text", tagger)
    )
    actual = {(n, *span) for n, spans in actual.collect() for span in spans}
    assert len(actual & expected) >= 0.9 * max(len(expected), len(actual))


def test_tagger_alone_generalizes_to_unseen_documents(tagger, medium_dir, small_dir):
    train_texts = {row["text"] for row in read_rows(medium_dir, "documents")}
    texts = [
        row["text"]
        for row in read_rows(small_dir, "documents")
        if row["text"] not in train_texts
    ]
    values = [
        "ouan.11@mail2.example.com",
        "198.51.100.24",
        CARD_NUMBER,
        "+1 (555) 555-0199",
    ]
    texts += [
        f"{generate_text(n, n)} {value} {generate_text(30, -n)}"
        for value in values
        for n in range(60, 90)
    ]
    expected = {
        (n, *span) for n, text in enumerate(texts) for span in reference_spans(text)
    }
    actual = {
        (n, *span) for n, spans in enumerate(tagger.find_spans(texts)) for span in spans
    }
    assert len(actual & expected) >= 0.9 * max(len(expected), len(actual))


def test_edge_case_rows_yield_only_pattern_spans(spark, tagger):
    records = edge_case_rows() + [
        (500, f"😀 {CARD_NUMBER}@example.org"),
        (501, f"{generate_text(9000, 1)} 192.0.2.1"),
    ]
    actual = make_documents(spark, records).select(
        "doc_id", pii.find_pii("text", tagger)
    )
    matches = [(n, pii_patterns.find_spans(text or "")) for n, text in records]
    assert_rows_equal(
        actual, [(n, [(*span, True) for span in spans]) for n, spans in matches]
    )


@pytest.mark.parametrize("empty", [False, True])
def test_tagger_trained_without_valid_labels_finds_no_spans(spark, empty):
    spans = [
        None,
        (None, 0, 1),
        ("email", None, 2),
        ("ip", 3, 99),
        ("ip", 2, 2),
        ("name", 0, 2),
    ]
    records = [(1, "a@b.c", spans), (2, "a@b.c", None), (3, None, spans), (4, "", [])]
    labelled_df = make_documents(spark, records, f"spans {pii.SPANS_TYPE}")
    model = pii.train_pii_tagger(labelled_df.limit(0) if empty else labelled_df)
    assert model.find_spans(["a@b.c", ""]) == [[], []]


def test_query_matches_reference_on_sample_corpus(spark, small_dir):
    expected = []
    for row in read_rows(small_dir, "documents"):
        spans = list(reference_spans(row["text"]))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans))
    assert_rows_equal(pii_spans(spark, small_dir), expected)
