"""Queries that run the streaming jobs over a replay of the stored feeds.

A feed is replayed in several batches. The job is started for each one and resumes from its
checkpoint, as it would under a scheduler. Each query returns the job's final stored output.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.operators.baselines import (
    compute_moments,
    compute_moments_with_counts,
)
from ledger_audit.plans.stored_ledger import StoredLedger
from ledger_audit.queries import sql_parts as sql
from ledger_audit.queries.reconciliation import FAULT_COUNTS, MARGIN, SIGNED_TOTALS
from ledger_audit.sources.scratch import materialize, scratch_path
from ledger_audit.sources.tables import read_ledger, read_table
from ledger_audit.streaming import (
    corrections,
    incidents,
    postings,
    running_spikes,
    totals,
    uploads,
)
from ledger_audit.streaming.replay import compute_batch_count, replay
from ledger_audit.streaming.runtime import await_all

_IS_LATE = "received_at > posted_at + INTERVAL 48 HOUR"


def _replay_feed(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return replay(read_table(spark, data_dir, "ledger_feed"), "received_at")


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed's postings exactly once, flagging late arrivals."""
    job_dir = scratch_path(spark, "ingest")
    for feed in _replay_feed(spark, data_dir):
        postings.start_ingest(feed, job_dir).awaitTermination()
    return postings.read_postings(spark, job_dir)


STREAM_LEDGER_INGEST_SQL = (
    f"SELECT *, coalesce({_IS_LATE}, false) AS is_late FROM {sql.POSTINGS}"
)


def stream_audit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each anomalous posting, scored against the closed ledger's baselines."""
    job_dir = scratch_path(spark, "alerts")
    baselines = materialize(
        compute_moments_with_counts(read_ledger(spark, data_dir)), "baselines"
    )
    for feed in _replay_feed(spark, data_dir):
        postings.start_alerts(feed, baselines, job_dir).awaitTermination()
    return postings.read_alerts(spark, job_dir)


STREAM_AUDIT_ALERTS_SQL = f"""
SELECT posting_id, record_id, product, revenue, anomaly_score, severity, {sql.FLAG_COLUMNS}
FROM {sql.audit_sql(sql.POSTINGS, "ledger")} WHERE is_anomaly"""


def stream_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and audit uploaded lines as they arrive, maintaining counts per file."""
    job_dir = scratch_path(spark, "uploads")
    baselines = materialize(compute_moments(read_ledger(spark, data_dir)), "baselines")
    for lines in replay(read_table(spark, data_dir, "ledger_lines"), "line_id"):
        uploads.start_upload_audit(lines, baselines, job_dir).awaitTermination()
    return uploads.read_file_counts(spark, job_dir)


STREAM_UPLOAD_AUDIT_SQL = f"""
SELECT file_name, count(*) FILTER (WHERE status = 'ok') AS records,
    count(*) FILTER (WHERE status IN ('malformed', 'unreadable')) AS rejected,
    count(*) FILTER (WHERE status = 'ok' AND anomaly_score > 0) AS anomalies,
    count(*) FILTER (WHERE status = 'ok' AND anomaly_score >= 5) AS critical
FROM {sql.audit_sql(sql.PARSED_LINES, "ledger")} GROUP BY file_name"""


def stream_monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly reconciliation as postings arrive."""
    job_dir = scratch_path(spark, "monthly-totals")
    for feed in _replay_feed(spark, data_dir):
        totals.start_monthly_totals(feed, job_dir).awaitTermination()
    return totals.read_monthly_totals(spark, job_dir)


STREAM_MONTHLY_RECONCILIATION_SQL = f"""
SELECT month, {SIGNED_TOTALS}, count(*) AS transactions, {MARGIN}
FROM {sql.POSTINGS} GROUP BY month"""


def stream_daily_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count faults by region and posting date, excluding late-arriving postings."""
    job_dir = scratch_path(spark, "daily-issues")
    for feed in _replay_feed(spark, data_dir):
        await_all(*totals.start_daily_issues(feed, job_dir))
    return totals.read_daily_issues(spark, job_dir)


STREAM_DAILY_ISSUE_COUNTS_SQL = f"""
SELECT posted_at::DATE AS posted_date, region, {FAULT_COUNTS}
FROM {sql.POSTINGS} WHERE NOT {_IS_LATE} GROUP BY ALL"""


def stream_running_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against a running baseline of each product's earlier postings."""
    job_dir = scratch_path(spark, "running-spikes")
    for feed in _replay_feed(spark, data_dir):
        running_spikes.start_running_spikes(feed, job_dir).awaitTermination()
    return running_spikes.read_running_spikes(spark, job_dir)


STREAM_RUNNING_SPIKES_SQL = f"""
SELECT posting_id, product, revenue, n AS baseline_count, {sql.MEAN} AS rev_mean,
    {sql.SAMPLE_STD} AS rev_std
FROM (
    SELECT *, {sql.moments_over("earlier")} FROM {sql.POSTINGS} WHERE product IS NOT NULL
    WINDOW earlier AS (PARTITION BY product ORDER BY epoch_us(received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) WHERE {sql.is_spike()}"""


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to the stored ledger, handling late, duplicate and out-of-order events."""
    ledger_dir = scratch_path(spark, "ledger")
    stored_ledger = StoredLedger(spark, ledger_dir)
    stored_ledger.store(read_ledger(spark, data_dir))
    for changes in replay(read_table(spark, data_dir, "ledger_changes"), "change_id"):
        corrections.start_applying_changes(changes, ledger_dir).awaitTermination()
    return stored_ledger.read()


STREAM_APPLY_CHANGES_SQL = f"SELECT * FROM {sql.CORRECTED_LEDGER}"


def stream_anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize faulty postings into incidents by region and product."""
    job_dir = scratch_path(spark, "incidents")
    for feed in _replay_feed(spark, data_dir):
        incidents.start_incidents(feed, job_dir).awaitTermination()
    return incidents.read_incidents(spark, job_dir)


STREAM_ANOMALY_INCIDENTS_SQL = f"""
SELECT region, product, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
    count(*) AS postings
FROM (
    SELECT *, count(*) FILTER (WHERE posted_at > earlier + INTERVAL 30 MINUTE)
        OVER (PARTITION BY region, product ORDER BY posted_at) AS incident
    FROM (
        SELECT *, lag(posted_at) OVER (PARTITION BY region, product ORDER BY posted_at) AS earlier
        FROM {sql.POSTINGS} WHERE {sql.IS_FAULTY} AND posted_at IS NOT NULL
    )
) GROUP BY region, product, incident"""


def stream_correction_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join faulty postings to corrections to show which were corrected within seven days."""
    job_dir = scratch_path(spark, "matches")
    feed = read_table(spark, data_dir, "ledger_feed")
    changes = read_table(spark, data_dir, "ledger_changes")
    batch_count = compute_batch_count(feed, changes)
    for streams in zip(
        replay(feed, "received_at", batch_count),
        replay(changes, "change_id", batch_count),
    ):
        corrections.start_matching(*streams, job_dir).awaitTermination()
    return corrections.read_matches(spark, job_dir)


STREAM_CORRECTION_MATCHES_SQL = f"""
SELECT posting_id, p.record_id, posted_at, change_id, changed_at, change_type
FROM (FROM ledger_feed WHERE {sql.IS_FAULTY}) p
LEFT JOIN ledger_changes c ON c.record_id = p.record_id
    AND changed_at BETWEEN posted_at AND posted_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY changed_at, change_id) = 1"""
