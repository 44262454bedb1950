"""Resumable backfill that audits a long ledger history into a table, month by month.

The output directory contains `audit` (the table, partitioned by month), `finished` (a completion
marker per month) and `plan`. The first run writes the plan: a ledger snapshot partitioned by month,
its baselines and the policy. This keeps scoring consistent across runs and lets each step read only
its own partition.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.operators.audit import audit, audited_schema
from ledger_audit.operators.baselines import compute_moments_with_counts
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.plans.stored_policy import require_matching_policy, store_policy
from ledger_audit.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, cast_to_ledger_types
from ledger_audit.sources import files
from ledger_audit.sources.monthly_table import (
    read_months,
    list_partitions,
    write_months,
    write_period,
)
from ledger_audit.sources.publication import (
    is_published,
    publish,
    read_published,
    run_concurrently,
)
from ledger_audit.sources.scratch import scratch_scope

_log = logging.getLogger(__name__)


def backfill_audit(
    ledger: DataFrame,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    parallel_steps: int = 4,
    stop_after: int | None = None,
) -> list[str]:
    """Audit the pending months and return those completed by this run.

    Each step writes one month, overwriting partial output from any interrupted run, then marks it
    complete. Up to `parallel_steps` run concurrently so small months do not leave the cluster idle.
    `stop_after` limits the run to that many months, for example to fit a nightly batch window.

    Only the first run reads `ledger`. A later run with a different policy raises a ValueError.
    """
    spark = ledger.sparkSession
    plan_dir = f"{output_dir}/plan"
    snapshot_dir = f"{plan_dir}/ledger"
    if not is_published(spark, plan_dir):
        store_policy(spark, plan_dir, policy)
        write_months(cast_to_ledger_types(ledger).select(*LEDGER_COLUMNS), snapshot_dir)
        publish(
            {
                "baselines": compute_moments_with_counts(
                    read_months(spark, snapshot_dir, LEDGER_SCHEMA)
                )
            },
            plan_dir,
        )
    require_matching_policy(spark, plan_dir, policy)
    baselines = read_published(spark, plan_dir)["baselines"]

    def audit_period(period: str) -> None:
        with scratch_scope(spark):
            audited = audit(
                read_months(spark, snapshot_dir, LEDGER_SCHEMA, [period]),
                policy,
                baselines,
            )
            write_period(audited, f"{output_dir}/audit", period)
        files.write_marker(spark, f"{output_dir}/finished/{period}")
        _log.info("Audited %s into %s", period, output_dir)

    completed = set(files.list_names(spark, f"{output_dir}/finished"))
    pending = [p for p in list_partitions(spark, snapshot_dir) if p not in completed][
        :stop_after
    ]
    run_concurrently(
        spark, [partial(audit_period, period) for period in pending], parallel_steps
    )
    return pending


def read_backfill(
    spark: SparkSession, output_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Read the audited records for all completed months."""
    completed = files.list_names(spark, f"{output_dir}/finished")
    return read_months(spark, f"{output_dir}/audit", audited_schema(policy), completed)


def severity_by_month(audited: DataFrame) -> DataFrame:
    """Return the record count and total score per month and severity, to validate a backfill."""
    return audited.groupBy("month", "severity").agg(
        F.expr("count(*) AS records"), F.expr("sum(anomaly_score) AS score_sum")
    )
