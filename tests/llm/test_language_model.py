"""Test the backoff automaton against a per-token implementation of the smoothing formula."""

from collections import Counter
from math import log10
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ledger_audit.llm.language_model import score_texts
from ledger_audit.llm.queries import language_model_scores
from tests.builders import read_rows
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import make_documents, edge_case_rows

START, END = "start", "end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter()
        self.histories = Counter()
        for text in texts:
            for history, token in self.events(text):
                for offset in range(len(history) + 1):
                    self.grams[history[offset:], token] += 1
                    self.histories[history[offset:]] += 1
        self.words = [token for history, token in self.grams if not history]

    def events(self, text):
        tokens = (START, *(text or "").encode().lower().split(), END)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        count = self.grams[history, token]
        total = self.histories[history]
        if not history:
            return (count + 1) / (total + len(self.words) + 1)
        pseudocount = 4 * max(total, 1) ** 0.8
        return (count + pseudocount * self.probability(history[1:], token)) / (
            total + pseudocount
        )

    def row(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(self.grams[(), token] > 0 for _, token in events),
            self.histories[()],
            sum(log10(self.probability((), token)) for _, token in events),
            sum(log10(self.probability(*event)) for event in events),
        )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_on_edge_cases(spark, order):
    model = ReferenceModel(
        [
            text
            for doc_id, text in edge_case_rows()
            if doc_id is not None and doc_id % 4 != 0
        ],
        order,
    )
    is_train = F.col("doc_id") % 4 != 0
    scores = score_texts(
        make_documents(spark, edge_case_rows()), is_train, order, block_bytes=5000
    )
    assert_rows_equal(
        scores, [(doc_id, *model.row(text)) for doc_id, text in edge_case_rows()]
    )


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel([text for _, text in edge_case_rows()], 3)
    for history in [
        (START,),
        (START, b"one"),
        (b"la", b"la"),
        (b"new", b"th"),
        (b"th", b"new"),
    ]:
        total = sum(
            model.probability(history, token) for token in [*model.words, b"unseen"]
        )
        assert total == pytest.approx(1)


def test_sample_scores_match_reference_and_beat_unigrams_on_held_out_data(
    spark, small_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 3
    )
    scores = language_model_scores(spark, small_dir).collect()
    expected = [
        (doc_id, held_out[doc_id], *model.row(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:7] for row in scores], expected)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_empty_training_set_gives_zero_scores(spark):
    scores = score_texts(
        make_documents(spark, [(1, "a b"), (2, None)]), F.lit(False), order=2
    )
    assert_rows_equal(scores, [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)])


def test_empty_table(spark):
    assert rows(score_texts(make_documents(spark, []), F.lit(True))) == []
