"""Parse and profile CSV uploads stored as one row per line (`line_id`, `file_name`, `line`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.exports import cast_rows
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.once import with_columns_evaluated_once
from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.schema import CSV_HEADER, LABELLED_COLUMNS
from ledger_audit.sources.scratch import materialize

IS_VALID_RECORD = "status = 'ok'"
IS_REJECTED = "status IN ('malformed', 'unreadable')"

_HEADER = ",".join(CSV_HEADER.values())
_COLUMN_COUNT = len(LABELLED_COLUMNS)
# A cell is either fully quoted or has no quotes. Spark's CSV parser tolerates stray quotes, so it
# cannot tell malformed lines from valid ones. Possessive quantifiers prevent backtracking on long
# lines.
_CELL_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A(?:{_CELL_PATTERN},){{{_COLUMN_COUNT - 1}}}{_CELL_PATTERN}\z"


def is_header() -> Column:
    """Check whether `line` is the ledger's CSV header, with or without a byte-order mark."""
    return F.col("line").isin(_HEADER, f"\ufeff{_HEADER}")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a `status` to each line, plus typed values if it is `ok`. Supports streaming input.

    The status is the first match among `blank`, `header`, `malformed` (not eleven well-formed
    cells), `unreadable` (a measure is not a valid number for its column type) and `ok`.
    """
    cells_sql = f"""CASE
        WHEN NOT contains(line, '"') THEN split(line, ',', {_COLUMN_COUNT + 1})
        WHEN line RLIKE r'{_RECORD_PATTERN}' THEN regexp_extract_all(line || ',', r'{_CELL_PATTERN},', 1)
    END"""
    string_columns = {
        name: _unquote(f"get(cells, {index})")
        for index, name in enumerate(LABELLED_COLUMNS)
    }
    status = (
        F.when(F.expr("line IS NULL OR line = ''"), "blank")
        .when(is_header(), "header")
        .when(F.expr(f"NOT array_size(cells) <=> {_COLUMN_COUNT}"), "malformed")
        .when(F.col("unreadable"), "unreadable")
        .otherwise("ok")
    )
    typed_rows = cast_rows(
        with_columns_evaluated_once(lines, {"cells": F.expr(cells_sql)}).withColumns(
            string_columns
        )
    )
    value_exprs = [
        f"if({IS_VALID_RECORD}, {name}, NULL) AS {name}" for name in LABELLED_COLUMNS
    ]
    return typed_rows.withColumn("status", status).selectExpr(
        *lines.columns, "status", *value_exprs
    )


def classify_lines(parsed_lines: DataFrame) -> DataFrame:
    """Assign each parsed line a `kind`: `records`, `quarantine` or `skipped`.

    Only quarantined (malformed or unreadable) lines keep their raw text.
    """
    kind = f"""CASE WHEN {IS_VALID_RECORD} THEN 'records'
                    WHEN {IS_REJECTED} THEN 'quarantine'
                    ELSE 'skipped' END"""
    rejected_line = f"if({IS_REJECTED}, line, NULL)"
    return parsed_lines.withColumns(
        {"line": F.expr(rejected_line), "kind": F.expr(kind)}
    )


def profile_files(lines: DataFrame) -> DataFrame:
    """Return each file's line count, header check, duplicate line count and original, if a copy.

    No file is collected onto a single node. Each line is hashed with SHA-256, and each file is
    reduced to a 192-bit fingerprint that combines every line's digest with its position.
    """
    digests = lines.select(
        "file_name",
        "line_id",
        F.expr("unhex(sha2(coalesce(line, ''), 256)) AS digest"),
        is_header().alias("is_header"),
    )
    indexed_digests = scan_in_order(
        digests, "file_name", ["line_id"], sums_before={"position": "1"}
    )
    fingerprint = {
        f"part_{n}": f"bit_xor(xxhash64({n}, position, digest))" for n in range(3)
    }
    file_stats = indexed_digests.groupBy("file_name").agg(
        F.expr("count(*) AS line_count"),
        F.expr("count_if(position = 0 AND is_header) > 0 AS header_ok"),
        F.expr("count(*) - count(DISTINCT digest) AS repeated_lines"),
        F.expr("min(line_id) AS first_line_id"),
        *(F.expr(f"{expr} AS {name}") for name, expr in fingerprint.items()),
    )
    file_stats = materialize(file_stats, "files")

    content_keys = ["line_count", *fingerprint]
    originals = (
        file_stats.groupBy(*content_keys)
        .agg(
            F.expr("min_by(file_name, first_line_id) AS original"),
            F.expr("count(*) AS files"),
        )
        .filter("files > 1")
    )
    return join_lookup(file_stats, originals, content_keys).selectExpr(
        "file_name",
        "line_count",
        "header_ok",
        "repeated_lines",
        "nullif(original, file_name) AS copy_of",
    )


def _unquote(cell: str) -> Column:
    unquoted = f"""replace(substring({cell}, 2, length({cell}) - 2), '""', '"')"""
    return F.expr(f"""if(startswith({cell}, '"'), {unquoted}, {cell})""")
