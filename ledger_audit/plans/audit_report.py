"""Build and publish an audit report from a ledger or its CSV export."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.cells import NULL_TOKENS
from ledger_audit.functions.money import total
from ledger_audit.operators import summaries
from ledger_audit.operators.audit import anomaly_log, audit, clean_records
from ledger_audit.operators.baselines import compute_moments_with_counts
from ledger_audit.operators.exports import cast_rows
from ledger_audit.operators.lookup import fits_broadcast
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.schema import LEDGER_COLUMNS, TOTAL_TYPE, cast_to_ledger_types
from ledger_audit.sources.csv import MALFORMED, read_export_csv
from ledger_audit.sources.publication import publish, read_published
from ledger_audit.sources.scratch import materialize, scratch_scope

# The column summed for each report dataset's control total.
REPORT_REVENUE_COLUMNS = {
    "kpi_summary": "clean_revenue",
    "issue_breakdown": None,
    "region_summary": "total_revenue",
    "monthly_trend": "revenue",
    "anomaly_log": "revenue",
    "clean_records": "revenue",
}


def audit_for_report(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Run `audit` on a ledger and return a DataFrame that is cheap to read repeatedly.

    If the materialized baselines can be broadcast, the audit is a map-only transformation. Larger
    baselines require a shuffle, so the result is materialized, partitioned by `is_anomaly`.
    """
    ledger = cast_to_ledger_types(ledger)
    baselines = materialize(compute_moments_with_counts(ledger), "baselines")
    audited = audit(ledger, policy, baselines)
    if fits_broadcast(baselines):
        return audited
    return materialize(audited, "audited", partition_by="is_anomaly")


def build_report_datasets(
    audited: DataFrame, policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Build the six report datasets from `audit_for_report`. The four summaries share one scan."""
    aggregated = materialize(summaries.pre_aggregate(audited, policy), "condensed")
    return {
        "kpi_summary": summaries.kpi_summary(aggregated, weight="records"),
        "issue_breakdown": summaries.issue_breakdown(
            aggregated, policy, weight="records"
        ),
        "region_summary": summaries.region_summary(aggregated, weight="records"),
        "monthly_trend": summaries.monthly_trend(aggregated, weight="records"),
        "anomaly_log": anomaly_log(audited, policy),
        "clean_records": clean_records(audited),
    }


def write_report(
    ledger: DataFrame,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Audit a typed ledger, publish the report, and return the published datasets."""
    with scratch_scope(ledger.sparkSession):
        publish(
            build_report_datasets(audit_for_report(ledger, policy), policy),
            output_dir,
            file_format,
        )
    return read_published(ledger.sparkSession, output_dir)


def audit_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    file_format: str = "parquet",
    labelled: bool = True,
    multiline: bool = True,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> dict[str, DataFrame]:
    """Audit CSV files, publish the report with a `quarantine`, and return the published datasets.

    Each row is routed to exactly one of the anomaly log, the clean records or the quarantine.
    Malformed rows and rows with an unparseable number are quarantined. Duplicate rows, missing ids
    and overlong text are audited normally. The files are parsed only once.
    """
    export = read_export_csv(spark, input_dir, labelled, multiline, keep_malformed=True)
    reason = f"""CASE WHEN {MALFORMED} IS NOT NULL THEN 'malformed'
                      WHEN unreadable THEN 'unreadable' END"""
    rows = cast_rows(export, null_tokens).withColumn("reason", F.expr(reason))
    rows = rows.withColumn("written", F.expr("if(reason IS NULL, NULL, written)"))
    with scratch_scope(spark):
        rows = materialize(rows, "typed-export")
        valid = rows.filter("reason IS NULL").select(*LEDGER_COLUMNS)
        datasets = build_report_datasets(audit_for_report(valid, policy), policy)
        rejected = rows.filter("reason IS NOT NULL").select(
            "written.*", "reason", MALFORMED
        )
        publish({**datasets, "quarantine": rejected}, output_dir, file_format)
    return read_published(spark, output_dir)


def compute_control_totals(
    datasets: Mapping[str, DataFrame],
    revenue_columns: Mapping[str, str | None],
    name_column: str,
) -> DataFrame:
    """Return `row_count` and `revenue_sum` per dataset, to reconcile output with its source."""
    totals = [
        datasets[name].agg(
            F.lit(name).alias(name_column),
            F.expr("count(*) AS row_count"),
            (total(column) if column else F.lit(None).cast(TOTAL_TYPE)).alias(
                "revenue_sum"
            ),
        )
        for name, column in revenue_columns.items()
    ]
    return reduce(DataFrame.union, totals)
