"""Detect PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level BiLSTM-CRF (see `tagger`) adds what
they miss, such as `name [at] host [dot] org` or a phone number without a country code. It is
trained on labelled spans, which may come from annotators or from `pattern_spans`.
"""

import bisect
import random
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledger_audit.llm.pii_patterns import (
    PII_KINDS,
    Span,
    find_spans,
    is_valid_pii,
    randomize_words,
    augment_value,
)
from ledger_audit.llm.tagger import Tagger
from ledger_audit.llm.tasks import sliced_arrow_udf, decode_texts, text_bytes
from ledger_audit.sources.scratch import drop_materialized, materialize

EXAMPLE_CHARS = 96
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

_FINDINGS_TYPE = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)

_Example = tuple[str, list[Span]]


def pattern_spans(text: Column | str) -> Column:
    """Return regex-matched PII spans as `SPANS_TYPE`; null or empty text has no spans."""

    def match_slice(texts: pa.Array) -> list:
        return [find_spans(decoded_text) for decoded_text in decode_texts(texts)]

    return sliced_arrow_udf(match_slice, SPANS_TYPE)(text_bytes(text))


def train_pii_tagger(
    labelled: DataFrame,
    examples_per_kind: int = 1_000,
    augmented_per_kind: int = 500,
    text_col: str = "text",
    spans_col: str = "spans",
    **train_kwargs,
) -> Tagger:
    """Train a tagger on a bounded sample of texts with labelled spans (`SPANS_TYPE`).

    Each row yields one excerpt of `EXAMPLE_CHARS`, taken around one of its spans, falling back to a
    digit and then to any position. Hash-based stratified sampling selects about `examples_per_kind`
    for each of the four PII kinds and the two negative classes (with and without digits), capped at
    twice the overall target. Another `augmented_per_kind` examples per kind are generated by
    inserting augmented values into negative excerpts. `train_kwargs` is passed to `Tagger.train`.

    Null and empty texts are ignored, as are spans with a null field, an unknown kind or
    out-of-bounds offsets. Without any spans (e.g. empty input), the tagger detects nothing.
    Excerpts are deduplicated, the result is independent of row order, and other columns are not
    read.
    """
    excerpts = materialize(
        _extract_excerpts(labelled, text_col, spans_col).distinct(), "excerpts"
    )
    stratum_sizes = excerpts.groupBy("sort").count().collect()
    is_sampled = F.lit(False)
    for stratum, size in stratum_sizes:
        hash_filter = F.pmod(F.xxhash64("excerpt"), F.lit(size)) < examples_per_kind
        is_sampled |= (F.col("sort") == stratum) & hash_filter
    sample = (
        excerpts.filter(is_sampled)
        .limit(2 * examples_per_kind * len(stratum_sizes))
        .collect()
    )
    drop_materialized(excerpts)
    examples = sorted(map(_to_example, sample))
    return Tagger.train(
        examples + _augment_examples(examples, augmented_per_kind), **train_kwargs
    )


def find_pii(text: Column | str, tagger: Tagger) -> Column:
    """Return all PII spans in a text, as structs of `kind`, `start`, `end` and `by_pattern`.

    Offsets are 0-based code points, end-exclusive. Spans are sorted in `PII_KINDS` order, then by
    start. Every regex span is kept, even where two kinds overlap. A tagger span is added if it
    overlaps no regex span, splits no word, and passes validation for its kind. Null or empty text
    has no spans, and long text is not truncated. Rows are independent; no other column is read.
    """

    def find_in_slice(texts: pa.Array) -> list:
        decoded_texts = decode_texts(texts)
        return list(
            map(_reconcile_spans, decoded_texts, tagger.find_spans(decoded_texts))
        )

    return sliced_arrow_udf(find_in_slice, _FINDINGS_TYPE)(text_bytes(text))


def _reconcile_spans(text: str, tagged: Sequence[Span]) -> list[tuple]:
    regex_spans = sorted(find_spans(text), key=lambda span: span[1])
    starts = [start for _, start, _ in regex_spans]
    running_max_end = list(
        accumulate((end for _, _, end in regex_spans), max, initial=0)
    )

    def splits_word(offset: int) -> bool:
        return 0 < offset < len(text) and text[offset - 1 : offset + 1].isalnum()

    spans = [(*span, True) for span in regex_spans] + [
        (kind, start, end, False)
        for kind, start, end in tagged
        if running_max_end[bisect.bisect_left(starts, end)] <= start
        and not (splits_word(start) or splits_word(end))
        and is_valid_pii(kind, text[start:end])
    ]
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _extract_excerpts(labelled: DataFrame, text_col: str, spans_col: str) -> DataFrame:
    """Extract one `excerpt` per text, with its sampling stratum (`sort`) and overlapping `spans`.

    Span offsets are relative to the excerpt.
    """

    def is_valid_span(span: Column) -> Column:
        in_bounds = span["start"].between(0, span["end"] - 1) & (
            span["end"] <= F.col("size")
        )
        return in_bounds & span["kind"].isin(*PII_KINDS)

    def to_relative_span(span: Column) -> Column:
        start, end = (span[field] - F.col("begin") for field in ("start", "end"))
        return F.struct(
            span["kind"].alias("kind"), start.alias("start"), end.alias("end")
        )

    df = (
        labelled.select(
            F.col(text_col).cast("string").alias("text"),
            F.col(spans_col).cast(SPANS_TYPE).alias("spans"),
        )
        .withColumns({"size": F.length("text"), "dice": F.xxhash64("text")})
        .filter("size > 0")
        .withColumn("spans", F.filter(F.coalesce("spans", F.array()), is_valid_span))
        .withColumn(
            "focus", F.expr("get(spans, int(pmod(dice, greatest(size(spans), 1))))")
        )
        .withColumn("digit", F.regexp_instr("text", F.lit("[0-9]")) - 1)
    )
    stratum = F.expr("coalesce(focus.kind, IF(digit < 0, 'letters', 'digits'))")
    focus_start = F.expr(
        "coalesce(focus.start, IF(digit < 0, pmod(dice, size), digit))"
    )
    jitter_range = F.greatest(
        EXAMPLE_CHARS - F.expr("coalesce(focus.end - focus.start, 32)"), F.lit(1)
    )
    df = df.withColumn(
        "begin",
        F.greatest(focus_start - F.pmod(F.xxhash64("dice"), jitter_range), F.lit(0)),
    )
    return df.select(
        stratum.alias("sort"),
        F.substring("text", (F.col("begin") + 1).cast("int"), EXAMPLE_CHARS).alias(
            "excerpt"
        ),
        F.filter(
            F.transform("spans", to_relative_span),
            lambda span: (span["end"] > 0) & (span["start"] < EXAMPLE_CHARS),
        ).alias("spans"),
    )


def _to_example(row: Row) -> _Example:
    """Trim truncated spans off an excerpt, since a fragment does not identify the PII kind."""
    size = len(row.excerpt)
    start = max((span.end for span in row.spans if span.start < 0), default=0)
    end = min((span.start for span in row.spans if span.end > size), default=size)
    complete_spans = [
        span for span in row.spans if start <= span.start and span.end <= end
    ]
    return row.excerpt[start:end], [
        (kind, a - start, b - start) for kind, a, b in complete_spans
    ]


def _augment_examples(examples: Sequence[_Example], per_kind: int) -> list[_Example]:
    rng = random.Random(0)
    negatives = [text for text, spans in examples if not spans] or [""]
    numeric_negatives = [
        text for text in negatives if any(map(str.isdigit, text))
    ] or negatives
    augmented = []
    for kind in PII_KINDS:
        values = [
            text[a:b] for text, spans in examples for k, a, b in spans if k == kind
        ]
        for _ in range(per_kind if values else 0):
            # Randomize context words too, or the tagger would associate rare words with addresses.
            base_text = rng.choice(
                negatives if rng.random() < 0.8 else numeric_negatives
            )
            context = randomize_words(base_text, 0.3, rng)
            value = augment_value(kind, rng.choice(values), context, rng)[
                :EXAMPLE_CHARS
            ]
            pos = context.rfind(" ", 0, rng.randint(0, EXAMPLE_CHARS - len(value))) + 1
            text = (
                context[:pos]
                + value
                + rng.choice((" ", " ", ", ", ". ", "\n"))
                + context[pos:]
            )
            augmented.append(
                (text[:EXAMPLE_CHARS], [(kind, pos, pos + len(value))] if value else [])
            )
    return augmented
