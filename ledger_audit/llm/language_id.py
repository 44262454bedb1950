"""Identify languages by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the top n-grams of one to three characters by descending frequency, after the text
is normalised to lower-case letters and single spaces. The out-of-place distance between a document
and a language is the sum of the rank differences of the document's n-grams in the two profiles.
"""

import functools
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.llm import tasks

UNDETERMINED = "und"
# Higher label cardinality indicates the wrong column. The limit also bounds the profiles' size.
MAX_LANGUAGES = 1_000

_HEATS = 256
_SPACE = 0x20
_CODE_POINT_BITS = 21


class Profiles:
    """Ranked n-grams per language, as an inverted index from n-gram to languages and ranks."""

    def __init__(self, ranked_ngrams: Mapping[str, Sequence[int]], size: int):
        self.languages = sorted(ranked_ngrams)
        self.size = size
        entries = sorted(
            (ngram, language_idx, rank)
            for language_idx, language in enumerate(self.languages)
            for rank, ngram in enumerate(ranked_ngrams[language])
        )
        columns = np.array(entries, np.int64).reshape(-1, 3).T.copy()
        self._grams, self._language, self._rank = columns

    def nearest(self, text: str, doc_profile_size: int) -> tuple[str, float]:
        """Return the language with the lowest out-of-place distance and its normalised score."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        by_count = np.sort(-counts << 32 | np.arange(len(counts)))
        top_ngrams = ngrams[by_count[:doc_profile_size] & 0xFFFFFFFF]
        starts = self._grams.searchsorted(top_ngrams)
        match_counts = self._grams.searchsorted(top_ngrams, "right") - starts
        doc_rank = np.repeat(np.arange(len(top_ngrams)), match_counts)
        entry_idx = (
            np.arange(len(doc_rank))
            + (starts + match_counts - match_counts.cumsum())[doc_rank]
        )
        # An n-gram missing from a profile gets the maximum penalty, `size`.
        similarity = np.maximum(self.size - np.abs(self._rank[entry_idx] - doc_rank), 0)
        max_distance = self.size * len(top_ngrams)
        distances = max_distance - np.bincount(
            self._language[entry_idx], similarity, len(self.languages)
        )
        best = distances.argmin()
        return self.languages[best], float(1 - distances[best] / max_distance)


def train_profiles(
    docs: DataFrame, size: int = 2_000, text_col: str = "text", lang_col: str = "lang"
) -> Profiles:
    """Build a profile of the `size` most frequent n-grams per language, without truncating texts.

    Rows with a null language or no letters are ignored, and empty input produces no profiles.
    Duplicate rows are each counted. Frequency ties are broken by shorter n-gram, then by code
    point. Other columns are not read. Raises ValueError for more than `MAX_LANGUAGES` labels.
    """
    tasks.prepare_session(docs.sparkSession)
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        tasks.text_bytes(text_col).alias("text"),
    ).dropna(subset="lang")
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} distinct values")
    counts = (
        labelled.mapInArrow(_count_by_language, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )

    def select_top_ngrams(df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("count"), "gram")
        )
        return df.withColumn("rank", rank).filter(F.col("rank") <= size)

    # Rank within hash buckets first, so no task sorts all n-grams of a large-alphabet language.
    candidates = select_top_ngrams(
        counts, "lang", F.pmod(F.hash("gram"), F.lit(_HEATS))
    )
    top_ngrams = select_top_ngrams(candidates, "lang").toArrow().sort_by("rank")
    ranked_ngrams = defaultdict(list)
    for language, ngram in zip(
        top_ngrams["lang"].to_pylist(), top_ngrams["gram"].to_pylist()
    ):
        ranked_ngrams[language].append(ngram)
    return Profiles(ranked_ngrams, size)


def detect_language(
    text: Column | str, profiles: Profiles, doc_profile_size: int = 400
) -> Column:
    """Detect the language from the `doc_profile_size` most frequent n-grams of the full text.

    Returns a struct of `lang_pred` and `score`. The score ranges from 0 (no shared n-grams) to 1
    (identical ranks). Ties go to the language that sorts first. Text that is null, empty or has no
    letters yields `und` with score 0, as does every text if there are no profiles. Rows are scored
    independently, and no other column is read.
    """

    def detect_slice(texts: pa.Array) -> list:
        return [
            profiles.nearest(body, doc_profile_size)
            for body in tasks.decode_texts(texts)
        ]

    result_type = "struct<lang_pred: string, score: double>"
    return tasks.sliced_arrow_udf(detect_slice, result_type)(tasks.text_bytes(text))


def filter_by_language_score(
    docs: DataFrame,
    profiles: Profiles,
    min_score: float = 0.5,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Keep rows whose detected language scores at least `min_score`, and write it to `lang_col`.

    Rows whose text is null, empty or has no letters are always dropped. Without profiles, detection
    is skipped and the remaining rows are returned unchanged. Other columns pass through, and empty
    input returns no rows.
    """
    if not profiles.languages:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    prediction_col = tasks.temp_column_name()
    language = F.col(prediction_col)["lang_pred"]
    score = F.col(prediction_col)["score"]
    scored = docs.withColumn(prediction_col, detect_language(text_col, profiles))
    filtered = scored.filter((language != UNDETERMINED) & (score >= min_score))
    return filtered.withColumn(lang_col, language).drop(prediction_col)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams, as code points packed into integers, and their counts."""
    codes = _lowercase_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    )
    is_letter = codes != _SPACE
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    codes = codes[keep_mask].astype(np.int64)
    is_letter = is_letter[keep_mask]
    bigrams = codes[:-1] << _CODE_POINT_BITS | codes[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | codes[2:]
    in_word_ngrams = np.concatenate(
        [codes[is_letter], bigrams, trigrams[is_letter[1:-1]]]
    )
    return np.unique(in_word_ngrams, return_counts=True)


@functools.cache
def _lowercase_table() -> np.ndarray:
    """Build a lookup table mapping letters to lower case and all other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.int32)
    characters = np.arange(len(table), dtype=np.uint32).view("U1")
    letters = np.flatnonzero(np.char.isalpha(characters))
    table[letters] = [ord(letter.lower()[0]) for letter in characters[letters].tolist()]
    return table


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in tasks.iter_slices(batch["text"], tasks.SLICE_SIZE):
            rows = batch[row_slice]
            texts_by_language = defaultdict(list)
            for language, text in zip(
                rows["lang"].to_pylist(), tasks.decode_texts(rows["text"])
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                ngrams, counts = count_ngrams(" ".join(texts))
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": labels, "gram": ngrams, "count": counts})
