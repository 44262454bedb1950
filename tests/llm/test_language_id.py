"""Test rank-order language profiles against a reference implementation and on held-out data."""

from collections import Counter
from statistics import fmean
from zlib import crc32

import pytest

from ledger_audit.llm import language_id
from ledger_audit.llm.queries import predicted_languages
from tests.builders import read_rows
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import make_documents, edge_case_rows, generate_text, write_corpus

LABELLED_DOCUMENTS = [
    (1, generate_text(300, 1), "aa"),
    (2, generate_text(300, 2, "é eau ou ai que tre"), "bb"),
    (2, generate_text(300, 2, "é eau ou ai que tre"), "bb"),
    (3, generate_text(300, 1), "tied with aa"),
    (4, "12345", "no letters"),
    (5, None, "no text"),
    (6, generate_text(300, 3, "ка ло ми ну"), None),
]


def reference_profile(texts, size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            c.lower()[0] if c.isalpha() else " " for c in text or ""
        ).split():
            padded = f" {word} "
            for n in (1, 2, 3):
                counts.update(padded[i : i + n] for i in range(len(padded) - n + 1))
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_prediction(text, profiles, size, doc_profile_size):
    doc_profile = reference_profile([text], doc_profile_size)
    if not doc_profile:
        return "und", 0.0

    def rank_distance(ngrams):
        return sum(
            abs(ngrams.index(g) - rank) if g in ngrams else size
            for rank, g in enumerate(doc_profile)
        )

    min_distance, language = min(
        (rank_distance(ngrams), lang) for lang, ngrams in profiles.items() if ngrams
    )
    return language, 1 - min_distance / (size * len(doc_profile))


def test_predictions_match_reference_on_edge_cases(spark):
    profiles = language_id.train_profiles(
        make_documents(spark, LABELLED_DOCUMENTS, "lang string"), size=80
    )
    languages = {lang for _, _, lang in LABELLED_DOCUMENTS} - {None}
    ref_profiles = {
        lang: reference_profile(
            [t for _, t, label in LABELLED_DOCUMENTS if label == lang], 80
        )
        for lang in languages
    }
    records = edge_case_rows() + [
        (100 + doc_id, text) for doc_id, text, _ in LABELLED_DOCUMENTS
    ]
    prediction_col = language_id.detect_language("text", profiles, 50)
    result = make_documents(spark, records).withColumn("found", prediction_col)
    expected = [
        (doc_id, *reference_prediction(text, ref_profiles, 80, 50))
        for doc_id, text in records
    ]
    assert_rows_equal(result.select("doc_id", "found.*"), expected)


def test_held_out_accuracy(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")}
    predictions = predicted_languages(spark, medium_dir).collect()
    assert len(predictions) == len(labels)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {i: crc32(str(i).encode()) % 4 == 2 for i in range(12)}
    records = [
        (i, "zzz", "leak", "s") if held_out[i] else (i, "abc", "aa", "s")
        for i in held_out
    ]
    predictions = predicted_languages(spark, write_corpus(tmp_path, records)).drop(
        "score"
    )
    assert_rows_equal(
        predictions, [(i, is_held_out, "aa") for i, is_held_out in held_out.items()]
    )


def test_filters_out_texts_in_unknown_languages(spark):
    docs = make_documents(spark, LABELLED_DOCUMENTS, "lang string")
    filtered = language_id.filter_by_language_score(
        docs, language_id.train_profiles(docs)
    )
    assert filtered.columns == docs.columns
    assert_rows_equal(
        filtered.select("doc_id", "lang"), [(1, "aa"), (2, "bb"), (2, "bb"), (3, "aa")]
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    profiles = language_id.train_profiles(make_documents(spark, [], "lang string"))
    docs = make_documents(spark, LABELLED_DOCUMENTS, "lang string")
    assert set(rows(docs.select(language_id.detect_language("text", profiles)))) == {
        (("und", 0.0),)
    }
    assert language_id.filter_by_language_score(docs, profiles).count() == 5


def test_training_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="distinct values"):
        language_id.train_profiles(
            make_documents(spark, LABELLED_DOCUMENTS, "lang string")
        )
