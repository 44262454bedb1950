"""Builders for small synthetic test corpora."""

import base64
import os
import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledger_audit.llm.queries import RANK_FILE
from tests.compare import assert_rows_equal

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id row key root block train page host line number fingerprint component_id score n_tokens "
    "n_words n_lines n_hit hits spans size leaf vector rank token_ids a.b"
).split()
# Duplicate the tokenizer's pattern so that a bug in the library's copy cannot affect the reference.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def generate_text(
    n_words: int, seed: int, syllables: str = "th er on an re in ed ou"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows with null, empty, long, duplicate, repetitive and special-character text."""
    passage = generate_text(60, 1)
    article = generate_text(900, 2)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One TWO",
        "  one\ttwo\nthree  ",
        "É é İ ß ǅ 日本語 😀 a b c d e\x1cf \x00 nul\x00 x́",
        "</s> <s> <|endoftext|> it's we'll 12345 !!!",
        "x" * 20_000,
        "x" * 19_999 + "y",
        "la " * 300,
        generate_text(30_000, 3),
        article,
        article,
        article.upper(),
        article + " and more",
        f"{generate_text(20, 4)}\n{passage}\n{generate_text(7, 5)}",
        f"{generate_text(33, 6)} {passage}",
        f"{passage}\t{generate_text(40, 7)}",
    ]
    rows = list(enumerate(texts, start=-2))
    return [
        *rows,
        (2**62, generate_text(50, 8)),
        (99, generate_text(45, 9)),
        (99, generate_text(45, 9)),
        (None, article),
    ]


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame of ID, text, `extra_ddl` and conflicting columns."""
    schema = StructType.fromDDL(
        "doc_id long, text string" + (extra_ddl and f", {extra_ddl}")
    )
    arrays = pa.array(rows, pa.struct(to_arrow_schema(schema))).flatten()
    df = spark.createDataFrame(pa.table(arrays, names=schema.names), schema)
    return with_conflicting_columns(df.repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("extra")))


def write_corpus(
    data_dir, rows: Sequence[tuple], benchmark_texts: Sequence[str | None] = ()
) -> str:
    """Write the `documents` table from (ID, text, language, source) rows, and the `benchmark` table."""
    ids, texts, languages, sources = zip(*rows) if rows else [()] * 4
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(languages, pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    item_ids = pa.array(range(len(benchmark_texts)), pa.int64())
    benchmark = pa.table(
        {"item_id": item_ids, "text": pa.array(benchmark_texts, pa.string())}
    )
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def load_reference_encoder(rank_file: str = RANK_FILE) -> tiktoken.Encoding:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], rank_file), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        rank_file,
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
