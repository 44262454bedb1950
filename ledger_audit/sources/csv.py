"""Read and write ledger CSVs in the spreadsheet and pandas dialect (embedded quotes are doubled).

Schema inference is never used, as it would parse `2023-01` as a timestamp and silently turn an
invalid number into null. Fields are read as strings and cast by the rules in `functions.cells`.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions import cells
from ledger_audit.functions.cells import NULL_TOKENS
from ledger_audit.schema import (
    CSV_HEADER,
    LABEL,
    LABELLED_COLUMNS,
    LEDGER_COLUMNS,
    MEASURES,
)
from ledger_audit.sources.scratch import estimated_bytes

MALFORMED = "malformed_text"
DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, which the parser then drops from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    # Multiline CSV files are not splittable, so cap each at a size that a single task can read.
    "maxRecordsPerFile": 1_000_000,
}
# A single task takes about a minute to parse a file of this size.
LARGE_FILE_BYTES = 2**30

_log = logging.getLogger(__name__)


def write_ledger_csv(records: DataFrame, path: str) -> None:
    """Write the ledger columns, and the label if present, overwriting any existing output."""
    columns = LABELLED_COLUMNS if LABEL in records.columns else LEDGER_COLUMNS
    renamed_df = records.selectExpr(
        *(f"{name} AS {CSV_HEADER[name]}" for name in columns)
    )
    renamed_df.write.options(**DIALECT).csv(path, mode="overwrite")


def read_export_csv(
    spark: SparkSession,
    path: str,
    labelled: bool = True,
    multiline: bool = True,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read every field as a string. A header mismatch fails the job.

    A record with the wrong number of fields also fails the job, unless `keep_malformed` is set. Its
    raw text is then kept in a trailing `malformed_text` column, which is null for other records.

    With `multiline`, fields may contain line breaks, and each file is read by a single task, so a
    warning is logged for very large files. If they have no embedded line breaks, disable it to let
    Spark split them.
    """
    columns = LABELLED_COLUMNS if labelled else LEDGER_COLUMNS
    extra_columns = (MALFORMED,) if keep_malformed else ()
    header = [*(CSV_HEADER[name] for name in columns), *extra_columns]
    reader = spark.read.schema(", ".join(f"{name} string" for name in header)).options(
        **{**DIALECT, "multiLine": multiline},
        enforceSchema=False,
        columnPruning=False,
        mode="PERMISSIVE" if keep_malformed else "FAILFAST",
        columnNameOfCorruptRecord=MALFORMED,
    )
    export_df = reader.csv(path)
    if multiline and estimated_bytes(export_df) > LARGE_FILE_BYTES:
        _warn_if_large_file(spark, path)
    return export_df.toDF(*columns, *extra_columns)


def read_ledger_csv(
    spark: SparkSession,
    path: str,
    labelled: bool = True,
    multiline: bool = True,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read typed records, failing on a header mismatch, malformed record or unparseable number.

    Override `null_tokens` if, for example, `NA` is a valid region.
    """
    export_df = read_export_csv(spark, path, labelled, multiline)
    casts = {name: cells.cast_cell(name, null_tokens) for name in export_df.columns}
    for name in MEASURES:
        parse_error = F.expr(f"raise_error('Unreadable {name}: ' || {name})")
        has_value = cells.nullify_missing(name, null_tokens).isNotNull()
        casts[name] = F.coalesce(casts[name], F.when(has_value, parse_error))
    return export_df.withColumns(casts)


def _warn_if_large_file(spark: SparkSession, path: str) -> None:
    files_df = spark.read.format("binaryFile").load(path)
    largest_path, size = files_df.selectExpr(
        "max_by(path, length)", "max(length)"
    ).first()
    if size > LARGE_FILE_BYTES:
        hint = "If no cell has a line break, pass multiline=False (--single-line) to split it"
        _log.warning(
            "One task will parse all %d bytes of %s. %s", size, largest_path, hint
        )
