"""Parse and audit uploaded CSV lines as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_audit.operators.audit import audit, audited_schema
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.operators.uploads import (
    IS_VALID_RECORD,
    IS_REJECTED,
    parse_lines,
    classify_lines,
)
from ledger_audit.sources.keyed_table import KeyedTable
from ledger_audit.streaming.runtime import read_output, start_foreach_batch, write_batch

_COUNT_CONDITIONS = {
    "records": IS_VALID_RECORD,
    "rejected": IS_REJECTED,
    "anomalies": f"{IS_VALID_RECORD} AND is_anomaly",
    "critical": f"{IS_VALID_RECORD} AND severity = 'CRITICAL'",
}


def start_upload_audit(
    lines: DataFrame,
    product_moments: DataFrame,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that audits records, quarantines unparsable lines and updates per-file counts.

    Spike detection uses the closed ledger's `product_moments`, which should be materialized.
    """
    spark = lines.sparkSession
    counts_table = _file_counts_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        audited_df = classify_lines(
            audit(parse_lines(batch_df), policy, product_moments)
        )
        written_df = write_batch(
            audited_df, f"{output_dir}/lines", batch_id, partition_by="kind"
        )
        batch_counts = written_df.groupBy("file_name").agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            )
        )
        previous_counts = counts_table.read(
            batch_id, lambda df: df.join(batch_counts, "file_name", "left_semi")
        )
        updated_counts = batch_counts.unionByName(previous_counts).groupBy("file_name")
        updated_counts = updated_counts.agg(
            *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS)
        )
        counts_table.merge(updated_counts, version=batch_id + 1)

    return start_foreach_batch(
        lines, output_dir, "upload_audit", process_batch, trigger_interval
    )


def read_file_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return running counts of records, rejected lines, anomalies and critical anomalies by file."""
    return _file_counts_table(spark, output_dir).read()


def read_audited_uploads(
    spark: SparkSession, output_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the records audited so far, with their flags, scores and source line IDs."""
    return _read_lines_by_kind(spark, output_dir, "records", audited_schema(policy))


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the malformed and unreadable lines quarantined so far, with their original text."""
    return _read_lines_by_kind(
        spark, output_dir, "quarantine", "status string, line string"
    )


def _read_lines_by_kind(
    spark: SparkSession, output_dir: str, kind: str, columns_ddl: str
) -> DataFrame:
    schema = f"line_id bigint, file_name string, {columns_ddl}, kind string"
    return (
        read_output(spark, f"{output_dir}/lines", schema)
        .filter(F.col("kind") == kind)
        .drop("kind")
    )


def _file_counts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = "file_name string, " + ", ".join(
        f"{name} bigint" for name in _COUNT_CONDITIONS
    )
    return KeyedTable(spark, f"{output_dir}/tallies", schema, ["file_name"])
