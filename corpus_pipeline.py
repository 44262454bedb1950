"""Corpus pipeline: language ID, boilerplate removal, near-deduplication, decontamination, BPE.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus
tables. Its result is materialized as Parquet and read back as the next stage's `docs`, so losing
an executor never recomputes more than one stage.

All stages but the last preserve their input columns, regardless of name. Every stage processes
texts without truncation and returns an empty DataFrame for empty input.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm import bpe, language_id
from ledger_audit.llm.boilerplate import drop_boilerplate
from ledger_audit.llm.decontamination import drop_contaminated
from ledger_audit.llm.queries import RANK_FILE, read
from ledger_audit.llm.simhash import drop_near_duplicates
from ledger_audit.llm.tasks import temp_column_name, text_bytes
from ledger_audit.session import build_session
from ledger_audit.sources.scratch import drop_materialized, materialize, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the corpus's languages and set `lang` to the detected language.

    Language profiles are trained on the documents that have a `lang`. Null, empty and letterless
    texts are dropped, as are those that match no profile. Duplicate rows get the same result.
    """
    return language_id.filter_by_language_score(docs, language_id.train_profiles(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a source and recompute `n_chars`.

    Documents with no remaining lines are dropped. Null and empty texts are unchanged, null
    sources are grouped together, and duplicate rows count as separate pages.
    """
    n_lines_col = temp_column_name()
    n_dropped_col = temp_column_name()
    cleaned = drop_boilerplate(
        docs, host="source", count_cols=(n_lines_col, n_dropped_col)
    )
    filtered = cleaned.filter(
        F.col(n_dropped_col) < F.greatest(n_lines_col, F.lit(1))
    ).drop(n_lines_col, n_dropped_col)
    return filtered.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id`, nulls last, in each cluster of near duplicates.

    Clusters are connected components of SimHashes within Hamming distance 2. Null and empty texts
    form one cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the text).

    Null and empty texts produce no tokens, and duplicate rows get identical token ids.
    """
    round_trip_col = temp_column_name()
    encoded = docs.withColumn(
        round_trip_col, bpe.round_trip("text", bpe.Vocabulary.load(RANK_FILE))
    )
    return encoded.withColumns(
        {
            "token_ids": F.col(round_trip_col)["ids"],
            "n_tokens": F.size(F.col(round_trip_col)["ids"]).cast("long"),
            "round_trip": F.col(round_trip_col)["decoded"] == text_bytes("text"),
        }
    ).drop(round_trip_col)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping only the latest result in the scratch directory."""
    docs = source = read(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark) as retain:
            result = retain(materialize(stage(spark, docs, sf_dir), name))
        if docs is not source:
            drop_materialized(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result as Parquet")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
