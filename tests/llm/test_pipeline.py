"""Test the corpus pipeline end to end, and each stage in isolation on edge-case input."""

from pathlib import Path

import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import make_documents, edge_case_rows, generate_text, write_corpus

STAGES = dict(corpus_pipeline.STAGES)
METADATA_SCHEMA = "lang string, source string, n_chars long"


def test_drops_bad_documents_and_keeps_clean_ones(spark, tmp_path, encoder):
    footer = "Reanon ouin | Thered"
    question = generate_text(25, 99)
    clean_texts = {n: generate_text(300, n) for n in range(20)}
    bad_texts = {
        20: "12345 !!!",
        21: generate_text(200, 21, "ка ло ми ну"),
        22: None,
        23: footer,
        24: clean_texts[3],
        25: clean_texts[4].upper(),
        26: f"{generate_text(100, 26)} {question.title()}. {generate_text(50, 27)}",
    }
    records = [
        (n, f"{text}\n{footer}", "en", "site") for n, text in clean_texts.items()
    ]
    records += [(n, text, None, "site") for n, text in bad_texts.items()]
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, records, [question]))
    encoded = [
        (n, text, encoder.encode_ordinary(text)) for n, text in clean_texts.items()
    ]
    expected = [
        (n, text, "en", "site", len(text), ids, len(ids), True)
        for n, text, ids in encoded
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        ("language_id", [-2, -1, 0]),
        ("line_dedup", [10, 11, None]),
        ("simhash_near_dedup", [-1, 0, 11, 12, 13, 99, None]),
        ("benchmark_decontamination", [2, 3, 10, 11, 12, 13, None]),
        ("byte_level_bpe", []),
    ],
)
def test_stage_handles_edge_case_rows(spark, odd_corpus, stage, gone):
    docs = make_documents(
        spark, [(*row, "en", None, None) for row in edge_case_rows()], METADATA_SCHEMA
    )
    result = STAGES[stage](spark, docs, odd_corpus)
    assert result.columns == docs.columns + ["round_trip"] * (stage == "byte_level_bpe")
    output_rows = [(row.doc_id, row.root) for row in result.collect()]
    assert_rows_equal(
        output_rows + [(n, "extra") for n in gone],
        [(n, "extra") for n, _ in edge_case_rows()],
    )


def test_cli_cleans_up_scratch_tables_on_empty_corpus(spark, tmp_path, monkeypatch):
    def list_scratch_tables():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*/"))

    tables_before = list_scratch_tables()
    output_path = str(tmp_path / "tokens")
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline", write_corpus(tmp_path, []), output_path]
    )
    corpus_pipeline.main()
    assert rows(spark.read.parquet(output_path)) == []
    assert list_scratch_tables() == tables_before
