"""Data quality checks for exports and uploads, and jobs to load, audit and reconcile them."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.operators import exports, uploads
from ledger_audit.plans.audit_report import (
    REPORT_REVENUE_COLUMNS,
    audit_export,
    compute_control_totals,
    write_report,
)
from ledger_audit.plans.reconciliation import (
    RESULT_REVENUE_COLUMNS,
    load_export,
    reconcile_export,
)
from ledger_audit.plans.upload_ingest import ingest_uploads
from ledger_audit.queries import audit, reconciliation
from ledger_audit.queries import sql_parts as sql
from ledger_audit.sources import files
from ledger_audit.sources.csv import read_ledger_csv, write_ledger_csv
from ledger_audit.sources.scratch import scratch_path
from ledger_audit.sources.tables import read_ledger, read_table


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations (null or duplicate record IDs) in an export."""
    return exports.find_key_violations(read_table(spark, data_dir, "ledger_raw"))


KEY_VIOLATIONS_SQL = f"""
SELECT record_id, count(*) AS row_count FROM {sql.cast_export("ledger_raw")}
GROUP BY record_id HAVING row_count > 1 OR record_id IS NULL"""


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export values that violate their ledger column's type or length limit."""
    return exports.find_type_violations(read_table(spark, data_dir, "ledger_raw"))


TYPE_VIOLATIONS_SQL = f"""
SELECT record_id, column_name, value, if(place < 5, 'overlong', 'unreadable') AS reason
FROM (
    SELECT written.record_id, unnest(range(10)) AS place,
        unnest([{sql.format_columns("'{}'", sql.LEDGER_COLUMNS)}]) AS column_name,
        unnest([{sql.format_columns("written.{}", sql.LEDGER_COLUMNS)}]) AS value,
        unnest([length(t.record_id) > 10, length(month) > 7, length(region) > 20,
            length(product) > 20, length(channel) > 20,
            bad_units_sold, bad_unit_price, bad_revenue, bad_cost, bad_profit]) AS offends
    FROM {sql.cast_export("ledger_raw")} t
) WHERE offends"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of an export for inspection before loading."""
    return exports.profile_columns(read_table(spark, data_dir, "ledger_raw"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, (SELECT count(*) FROM ledger_raw) AS total_rows,
        ((SELECT count(*) FROM ledger_raw) - coalesce(sum(n), 0))::BIGINT AS missing_cells,
        count(*) AS distinct_values, max(length(cell))::INT AS max_length,
        first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_count
    FROM (
        SELECT {name} AS cell, count(*) AS n FROM ledger_raw
        WHERE cell NOT IN {sql.NULL_TOKENS} GROUP BY cell
    )""" for name in f"{sql.LEDGER_COLUMNS}, anomaly_type".split(", "))


def upload_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check uploads for invalid headers, duplicate lines and duplicate files."""
    return uploads.profile_files(read_table(spark, data_dir, "ledger_lines"))


UPLOAD_FILE_CHECKS_SQL = f"""
SELECT file_name, line_count, header_ok, repeated_lines,
    nullif(first(file_name) OVER (PARTITION BY content ORDER BY first_id), file_name) AS copy_of
FROM (
    SELECT file_name, count(*) AS line_count, first({sql.IS_HEADER} ORDER BY line_id) AS header_ok,
        count(*) - count(DISTINCT line) AS repeated_lines, min(line_id) AS first_id,
        list(line ORDER BY line_id) AS content
    FROM (SELECT * REPLACE (coalesce(line, '') AS line) FROM ledger_lines) GROUP BY file_name
)"""


def csv_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded lines into typed records, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "ledger_lines")
    return ingest_uploads(lines, scratch_path(spark, "uploads"))


CSV_UPLOAD_INGEST_SQL = f"SELECT * FROM {sql.PARSED_LINES}"


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV and read it back with the ledger schema."""
    path = scratch_path(spark, "ledger-csv")
    write_ledger_csv(read_ledger(spark, data_dir), path)
    return read_ledger_csv(spark, path, labelled=False)


CSV_ROUNDTRIP_SQL = f"""
SELECT * REPLACE ({sql.missing_as_null("record_id, month, region, product, channel")})
FROM ledger"""


@contextmanager
def _temporary_database(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary database that isolates a query's tables, and drop it on exit.

    The jobs store table data externally, so their results remain readable after the drop.
    """
    database = f"ledger_audit_{uuid.uuid4().hex[:12]}"
    location = files.qualify_path(spark, scratch_path(spark, "database"))
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :location", args={"location": location}
    )
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def ledger_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an export into a catalog table, quarantining rows with type or key violations."""
    export = read_table(spark, data_dir, "ledger_raw")
    with _temporary_database(spark) as database:
        return load_export(export, database, "ledger", scratch_path(spark, "load"))


LEDGER_TABLE_LOAD_SQL = f"SELECT * FROM {sql.LOADED}"


def _control_totals_sql(
    name_column: str, queries: list[tuple[str, str, str | None]]
) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS {name_column}, count(*) AS row_count,
            {sql.total(revenue_column) if revenue_column else "NULL::DECIMAL(24,2)"} AS revenue_sum
        FROM ({statement})""" for name, statement, revenue_column in queries
    )


def reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an export, write the seven reconciliation results and return their control totals."""
    export = read_table(spark, data_dir, "ledger_raw")
    output_dir = scratch_path(spark, "reconciliation")
    with _temporary_database(spark) as database:
        results = reconcile_export(export, database, "ledger", output_dir)
    return compute_control_totals(results, RESULT_REVENUE_COLUMNS, "result_name")


RECONCILIATION_JOB_SQL = f"WITH ledger AS {sql.LOADED} " + _control_totals_sql(
    "result_name",
    [
        (
            "region_reconciliation",
            reconciliation.REGION_RECONCILIATION_SQL,
            "total_revenue",
        ),
        (
            "negative_revenue_records",
            reconciliation.NEGATIVE_REVENUE_RECORDS_SQL,
            "revenue",
        ),
        ("cost_overruns", reconciliation.COST_OVERRUNS_SQL, "revenue"),
        ("revenue_spikes", reconciliation.REVENUE_SPIKES_SQL, "revenue"),
        ("zero_unit_sales", reconciliation.ZERO_UNIT_SALES_SQL, "revenue"),
        (
            "monthly_reconciliation",
            reconciliation.MONTHLY_RECONCILIATION_SQL,
            "total_revenue",
        ),
        ("product_issue_counts", reconciliation.PRODUCT_ISSUE_COUNTS_SQL, None),
    ],
)


def report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored ledger's report and return control totals for its six datasets."""
    report = write_report(read_ledger(spark, data_dir), scratch_path(spark, "report"))
    return compute_control_totals(report, REPORT_REVENUE_COLUMNS, "dataset")


REPORT_ROUNDTRIP_SQL = _control_totals_sql(
    "dataset",
    [
        ("kpi_summary", audit.KPI_SUMMARY_SQL, "clean_revenue"),
        ("issue_breakdown", audit.ISSUE_BREAKDOWN_SQL, None),
        ("region_summary", audit.REGION_SUMMARY_SQL, "total_revenue"),
        ("monthly_trend", audit.MONTHLY_TREND_SQL, "revenue"),
        ("anomaly_log", audit.ANOMALY_LOG_SQL, "revenue"),
        ("clean_records", audit.CLEAN_RECORDS_SQL, "revenue"),
    ],
)


def audit_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a CSV export, write the report and return its anomaly log."""
    work_dir = scratch_path(spark, "audit")
    write_ledger_csv(read_table(spark, data_dir, "ledger_raw"), f"{work_dir}/export")
    return audit_export(spark, f"{work_dir}/export", f"{work_dir}/report")[
        "anomaly_log"
    ]


AUDIT_REPORT_JOB_SQL = f"""
WITH readable AS (SELECT * FROM {sql.cast_export("ledger_raw")} WHERE NOT unreadable)
SELECT {sql.LOG_COLUMNS}, {sql.FLAG_COLUMNS} FROM {sql.audit_sql("readable")} WHERE is_anomaly"""
