"""Predefined corpus queries: functions of `(spark, data_dir)` that return a DataFrame.

`data_dir` contains `documents`, `benchmark` and `embeddings`, each as `<name>.parquet`. Long
outputs are returned as SHA-256 digests, so results are cheap to compare across runs or tools. Each
`*_SQL` constant is the equivalent DuckDB reference query, run only by the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm import bpe, language_id, pii
from ledger_audit.llm.boilerplate import drop_boilerplate
from ledger_audit.llm.decontamination import find_contamination
from ledger_audit.llm.language_model import score_texts
from ledger_audit.llm.neighbours import find_nearest_neighbours
from ledger_audit.llm.simhash import find_near_duplicates
from ledger_audit.llm.substrings import remove_duplicate_substrings

RANK_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return a predicate for documents in the held-out fold of an `n_folds`-way hash split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with a trigram model trained on 6/7 of the corpus."""
    scores = score_texts(read(spark, data_dir), train=~held_out(7))
    return scores.select(
        "doc_id",
        held_out(7).alias("held_out"),
        *scores.columns[1:],
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    round_trip = bpe.round_trip("text", bpe.Vocabulary.load(RANK_FILE), packed=True)
    encoded = read(spark, data_dir).select("doc_id", round_trip.alias("trip"))
    return encoded.selectExpr(
        "doc_id",
        "length(trip.ids) div 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    cleaned = drop_boilerplate(read(spark, data_dir), host="source")
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


BOILERPLATE_FREE_TEXTS_SQL = r"""
WITH numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed FROM numbered
), hosts AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), counted AS (
    SELECT lines.*, pages, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, trimmed) AS n
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (WHERE NOT dropped), '') AS kept
    FROM (SELECT *, trimmed <> '' AND n >= 3 AND n / pages > 0.02 AS dropped FROM counted)
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped,
    coalesce(kept, text) AS text
FROM documents LEFT JOIN rebuilt USING (doc_id)"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as part of duplicated 35-word passages."""
    cleaned = remove_duplicate_substrings(read(spark, data_dir), window=35)
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s\s+|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM places
), starts AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM passages
), judged AS (
    SELECT doc_id, word, place,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT gone), ''))
        AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 2."""
    groups = find_near_duplicates(
        read(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 3/4 of the corpus."""
    docs = read(spark, data_dir)
    profiles = language_id.train_profiles(docs.filter(~held_out(4)))
    predictions = docs.select(
        "doc_id", language_id.detect_language("text", profiles).alias("found")
    )
    return predictions.select("doc_id", held_out(4).alias("held_out"), "found.*")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's regex PII matches and list all spans, including the tagger's."""
    docs = read(spark, data_dir)
    tagger = pii.train_pii_tagger(
        docs.select("text", pii.pattern_spans("text").alias("spans"))
    )
    detections = docs.select("doc_id", pii.find_pii("text", tagger).alias("found"))
    regex_spans = F.filter("found", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(regex_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS),
        F.sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark items."""
    overlap = find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark"), window=10
    )
    spans = F.transform("hits", lambda hit: F.concat_ws(":", hit["start"], hit["end"]))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(spans, ",").alias("spans"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by cosine similarity of each vector whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )
