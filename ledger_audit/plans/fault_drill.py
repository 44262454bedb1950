"""Build a ledger from bookings, inject known faults, and measure how many the audit detects."""

from pyspark.sql import DataFrame

from ledger_audit.operators.labels import detection_by_label, label_counts, label_rate
from ledger_audit.operators.preparation import (
    DEFAULT_SEED,
    derive_measures,
    inject_faults,
)
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.plans.audit_report import audit_for_report, build_report_datasets
from ledger_audit.schema import LABEL
from ledger_audit.sources.csv import read_ledger_csv, write_ledger_csv
from ledger_audit.sources.publication import publish, read_published, run_concurrently
from ledger_audit.sources.scratch import materialize, scratch_scope


def prepare_ledger(
    bookings: DataFrame, output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a labelled ledger as CSV to `<output_dir>/ledger`, then read it back and return it.

    The fraction of labelled records and the count per label are written to `<output_dir>/profile`.
    """
    spark = bookings.sparkSession
    labelled = inject_faults(derive_measures(bookings), seed=seed)
    run_concurrently(
        spark,
        [
            lambda: write_ledger_csv(labelled, f"{output_dir}/ledger"),
            lambda: _publish_profile(labelled, f"{output_dir}/profile"),
        ],
    )
    return read_ledger_csv(spark, f"{output_dir}/ledger")


def run_fault_injection(
    bookings: DataFrame,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Prepare a ledger, audit its files into `<output_dir>/report`, and evaluate fault detection.

    Returns the number of flagged records per injected fault type, also written to
    `<output_dir>/drill`. The label column passes through the audit; no built-in rule reads it.
    """
    spark = bookings.sparkSession
    with scratch_scope(spark):
        labelled = materialize(
            prepare_ledger(bookings, output_dir, seed), "typed-export"
        )
        audited = audit_for_report(labelled, policy)
        publish(build_report_datasets(audited, policy), f"{output_dir}/report")
        publish({"detection": detection_by_label(audited)}, f"{output_dir}/drill")
    return read_published(spark, f"{output_dir}/drill")["detection"]


def _publish_profile(labelled: DataFrame, output_dir: str) -> None:
    """Publish the label rate and label counts, computed in a single pass over the records."""
    with scratch_scope(labelled.sparkSession):
        counts = materialize(labelled.groupBy(LABEL).count(), "labels")
        profile = {
            "label_rate": label_rate(counts, weight="count"),
            "label_counts": label_counts(counts, weight="count"),
        }
        publish(profile, output_dir)
