"""Validate, profile and cast an export: a table with every ledger column as a string.

Parquet does not enforce primary keys or string lengths, so those constraints are validated here.
Violations are reported or rejected instead of failing the load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions import cells
from ledger_audit.functions.cells import NULL_TOKENS
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.once import with_columns_evaluated_once
from ledger_audit.schema import (
    KEY,
    LABELLED_COLUMNS,
    MEASURES,
    MAX_TEXT_LENGTHS,
    VALUE_COLUMNS,
)
from ledger_audit.sources.tables import create_literal_table


def find_key_violations(export: DataFrame, key: str = KEY) -> DataFrame:
    """Return ids that violate the primary key, with row counts. Missing ids are grouped as null."""
    counts = export.groupBy(cells.nullify_missing(key).alias(key)).agg(
        F.expr("count(*) AS row_count")
    )
    return counts.filter(f"row_count > 1 OR {key} IS NULL")


def find_type_violations(export: DataFrame) -> DataFrame:
    """Return one row per cell that is too long or cannot be parsed, with its raw value."""
    checks = [
        (name, cells.exceeds_max_length(name), "overlong") for name in MAX_TEXT_LENGTHS
    ]
    checks += [(name, cells.is_unparseable(name), "unreadable") for name in MEASURES]
    violations = [
        F.when(
            is_invalid,
            F.expr(f"struct('{name}' column_name, {name} value, '{reason}' reason)"),
        )
        for name, is_invalid, reason in checks
    ]
    rows_to_validate = export.filter(cells.needs_validation())
    return rows_to_validate.select(KEY, F.inline(F.array_compact(F.array(*violations))))


def profile_columns(export: DataFrame) -> DataFrame:
    """Return each column's missing count, distinct count, maximum length and most frequent value.

    Values are partially aggregated before the shuffle, so heavily skewed columns stay cheap.
    """
    cleaned = export.select(
        *(cells.nullify_missing(name).alias(name) for name in export.columns)
    )
    unpivoted = cleaned.unpivot([], export.columns, "column_name", "text").withColumn(
        "n", F.lit(1)
    )
    # Add a zero-count row per column so that an empty export still lists every column.
    zero_counts = [(name, 0) for name in export.columns]
    placeholders = create_literal_table(
        export.sparkSession, zero_counts, "column_name string, n int"
    )
    return (
        unpivoted.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name", "text")
        .agg(F.expr("sum(n) AS n"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(n) AS total_rows"),
            F.expr("sum(if(text IS NULL, n, 0)) AS missing_cells"),
            F.expr("count(text) AS distinct_values"),
            F.expr("max(length(text)) AS max_length"),
            F.expr(
                "min(struct(-n AS negated, text)) FILTER (WHERE text IS NOT NULL) AS top"
            ),
        )
        .selectExpr(
            "* EXCEPT (top)", "top.text AS top_value", "-top.negated AS top_count"
        )
    )


def cast_rows(export: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Cast rows to ledger types, adding an `unreadable` flag and a `written` struct of raw values.

    Non-ledger columns pass through unchanged.
    """
    columns = [name for name in LABELLED_COLUMNS if name in export.columns]
    not_null_flags = {
        f"_given_{name}": cells.nullify_missing(name, null_tokens).isNotNull()
        for name in MEASURES
    }
    casts = {name: cells.cast_cell(name, null_tokens) for name in columns}
    cast_failed = " OR ".join(
        f"(_given_{name} AND {name} IS NULL)" for name in MEASURES
    )
    measure_casts = {name: casts.pop(name) for name in MEASURES}
    df = export.withColumns({**casts, **not_null_flags, "written": F.struct(*columns)})
    return with_columns_evaluated_once(df, measure_casts).select(
        *export.columns, "written", F.expr(f"{cast_failed} AS unreadable")
    )


def deduplicate_candidates(export: DataFrame) -> DataFrame:
    """Deduplicate valid rows to one typed record per id, with a `conflicting` flag.

    An id conflicts if its rows differ in any value, which is detected by comparing its min and max
    rows. Both are partially aggregated before the shuffle, however often an id is repeated.
    """
    value_struct = f"struct({', '.join(VALUE_COLUMNS)})"
    return (
        _with_rejection_reason(export)
        .filter("reason IS NULL")
        .groupBy(KEY)
        .agg(
            F.expr(f"min({value_struct}) AS least"),
            F.expr(f"max({value_struct}) AS greatest"),
        )
        .selectExpr(KEY, "least.*", "least != greatest AS conflicting")
    )


def get_accepted_records(candidates: DataFrame) -> DataFrame:
    """Return the non-conflicting records from the output of `deduplicate_candidates`."""
    return candidates.filter("NOT conflicting").drop("conflicting")


def get_rejected_rows(export: DataFrame, rejected_ids: DataFrame) -> DataFrame:
    """Return the raw rows that a load rejects, each with a `reason`.

    Row-level reasons (`missing_id`, `unreadable`, `overlong`) take precedence over the `reason`
    listed for the row's id in `rejected_ids`.
    """
    joined = join_lookup(
        export, rejected_ids.selectExpr(KEY, "reason AS refusal"), [KEY]
    )
    needs_check = (
        F.isnotnull("refusal")
        | cells.nullify_missing(KEY).isNull()
        | cells.needs_validation()
    )
    return (
        _with_rejection_reason(joined.filter(needs_check))
        .selectExpr("written.*", "coalesce(reason, refusal) AS reason")
        .filter("reason IS NOT NULL")
    )


def get_conflicting_ids(candidates: DataFrame) -> DataFrame:
    """Return the conflicting ids from `deduplicate_candidates` as input for `get_rejected_rows`."""
    return candidates.filter("conflicting").selectExpr(
        KEY, "'conflicting_id' AS reason"
    )


def _with_rejection_reason(export: DataFrame) -> DataFrame:
    too_long = " OR ".join(
        f"length({name}) > {limit}" for name, limit in MAX_TEXT_LENGTHS.items()
    )
    reason = f"""CASE WHEN {KEY} IS NULL THEN 'missing_id'
                      WHEN unreadable THEN 'unreadable'
                      WHEN {too_long} THEN 'overlong' END"""
    return cast_rows(export).withColumn("reason", F.expr(reason))
