"""Queries that maintain stored tables through corrections, reloads and backfills."""

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.operators import corrections
from ledger_audit.plans.backfill import backfill_audit, read_backfill, severity_by_month
from ledger_audit.plans.case_register import CaseRegister
from ledger_audit.plans.month_reload import MonthlyLedger
from ledger_audit.plans.period_close import close_period
from ledger_audit.plans.stored_audit import StoredAudit
from ledger_audit.plans.stored_ledger import StoredLedger
from ledger_audit.queries import sql_parts as sql
from ledger_audit.sources.publication import publish, read_published
from ledger_audit.sources.scratch import scratch_path
from ledger_audit.sources.tables import read_ledger, read_table


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger, upsert the corrections by key and return the updated table."""
    stored_ledger = StoredLedger(spark, scratch_path(spark, "ledger"))
    stored_ledger.store(read_ledger(spark, data_dir))
    stored_ledger.apply(read_table(spark, data_dir, "ledger_changes"))
    return stored_ledger.read().drop("last_change_id")


LEDGER_UPSERT_SQL = f"SELECT {sql.LEDGER_COLUMNS} FROM {sql.CORRECTED_LEDGER}"


def audit_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the audit, refresh it with the corrections and return the changed scores."""
    stored_audit = StoredAudit(spark, scratch_path(spark, "audit"))
    stored_audit.store(read_ledger(spark, data_dir))
    return stored_audit.refresh(read_table(spark, data_dir, "ledger_changes"))


AUDIT_REFRESH_SQL = f"""
SELECT record_id, earlier.anomaly_score AS old_score, later.anomaly_score AS new_score,
    record_id IN (SELECT record_id FROM ledger_changes) AS touched
FROM {sql.AUDITED} earlier FULL JOIN {sql.audit_sql(sql.CORRECTED_LEDGER)} later USING (record_id)
WHERE old_score IS DISTINCT FROM new_score"""


def month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger by month, overwrite re-exported months and return the updated table."""
    monthly_ledger = MonthlyLedger(spark, scratch_path(spark, "monthly-ledger"))
    monthly_ledger.store(read_ledger(spark, data_dir))
    monthly_ledger.reload(read_table(spark, data_dir, "ledger_raw"))
    return monthly_ledger.read()


MONTH_RELOAD_SQL = f"""
WITH incoming AS (SELECT * FROM {sql.LOADED} WHERE {sql.VALID_MONTH})
SELECT *, true AS reloaded FROM incoming
UNION ALL
SELECT *, false FROM ledger
ANTI JOIN incoming same_month USING (month) ANTI JOIN incoming same_id USING (record_id)"""


def resumable_audit_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the audit table in two runs and return record counts by month and severity."""
    ledger = read_ledger(spark, data_dir)
    output_dir = scratch_path(spark, "backfill")
    backfill_audit(ledger, output_dir, stop_after=1)
    backfill_audit(ledger, output_dir)
    return severity_by_month(read_backfill(spark, output_dir))


RESUMABLE_AUDIT_BACKFILL_SQL = f"""
SELECT month, severity, count(*) AS records, sum(anomaly_score)::BIGINT AS score_sum
FROM {sql.AUDITED} GROUP BY ALL"""


def _load_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "ledger_changes")
    return corrections.record_history(read_ledger(spark, data_dir), changes)


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full version history (SCD Type 2) of every record and read it back."""
    output_dir = scratch_path(spark, "history")
    publish({"history": _load_record_history(spark, data_dir)}, output_dir)
    return read_published(spark, output_dir)["history"]


RECORD_HISTORY_SQL = f"""
SELECT record_id, (count(change_id) OVER in_order)::INT AS version, change_id,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
    change_type IS NOT DISTINCT FROM 'delete' AS is_deleted,
    {sql.format_columns("if(is_deleted, NULL, {0}) AS {0}", sql.VALUE_COLUMNS)}
FROM (FROM ledger UNION ALL BY NAME FROM {sql.CHANGES})
WINDOW in_order AS (PARTITION BY record_id ORDER BY changed_at NULLS FIRST, change_id)"""


def restatement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate restatement deltas by correction date and accounting month."""
    return corrections.restatement_by_month(_load_record_history(spark, data_dir))


RESTATEMENT_BY_MONTH_SQL = f"""
WITH versions AS (FROM ({RECORD_HISTORY_SQL}) WHERE NOT is_deleted)
SELECT moment::DATE AS change_date, month, count(*) FILTER (WHERE side > 0) AS added,
    count(*) FILTER (WHERE side < 0) AS withdrawn, {sql.total("side * revenue")} AS revenue_delta,
    {sql.total("side * profit")} AS profit_delta
FROM (
    SELECT *, valid_from AS moment, 1 AS side FROM versions
    UNION ALL SELECT *, valid_to, -1 FROM versions
) WHERE moment IS NOT NULL GROUP BY ALL"""


def period_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the open period and return monthly opening revenue, movements and closing revenue."""
    feed = read_table(spark, data_dir, "ledger_feed")
    changes = read_table(spark, data_dir, "ledger_changes")
    output_dir = scratch_path(spark, "close")
    return close_period(read_ledger(spark, data_dir), feed, changes, output_dir)[
        "balances"
    ]


PERIOD_CLOSE_JOB_SQL = f"""
WITH postings AS (
    SELECT *, record_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM ledger)
        AND row_number() OVER (PARTITION BY record_id ORDER BY received_at, posting_id) = 1 AS added
    FROM {sql.POSTINGS}
), opened AS (
    SELECT *, record_id IN (SELECT record_id FROM ledger_changes) AS replaced
    FROM (SELECT {sql.LEDGER_COLUMNS} FROM ledger UNION ALL SELECT {sql.LEDGER_COLUMNS} FROM postings WHERE added)
), winners AS (
    SELECT {sql.LEDGER_COLUMNS} FROM {sql.CORRECTED_LEDGER} WHERE last_change_id IS NOT NULL
), closing AS (
    SELECT {sql.LEDGER_COLUMNS} FROM opened WHERE NOT replaced UNION ALL FROM winners
)
SELECT month, {sql.total("revenue", "part = 'opening'")} AS opening_revenue,
    {sql.total("revenue", "part = 'posted'")} AS posted_revenue,
    {sql.total("revenue", "part = 'corrected'")} AS corrected_revenue,
    {sql.total("revenue", "part IN ('clean', 'anomaly')")} AS closing_revenue,
    count(*) FILTER (WHERE part = 'rejected') AS rejected_postings,
    count(*) FILTER (WHERE part IN ('clean', 'anomaly')) AS closing_records,
    count(*) FILTER (WHERE part = 'anomaly') AS anomalies
FROM (
    SELECT month, revenue, 'opening' AS part FROM ledger
    UNION ALL SELECT month, revenue, if(added, 'posted', 'rejected') FROM postings
    UNION ALL SELECT month, revenue, 'corrected' FROM winners
    UNION ALL SELECT month, -revenue, 'corrected' FROM opened WHERE replaced
    UNION ALL SELECT month, revenue, if(is_anomaly, 'anomaly', 'clean')
    FROM {sql.audit_sql("closing")}
) GROUP BY month"""


def anomaly_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open a case for each flagged record and track its status as corrections are applied."""
    register = CaseRegister(spark, scratch_path(spark, "cases"))
    register.open(read_ledger(spark, data_dir))
    register.apply(read_table(spark, data_dir, "ledger_changes"))
    return register.read()


ANOMALY_CASE_JOB_SQL = f"""
WITH history AS ({RECORD_HISTORY_SQL}), flagged AS (
    SELECT *, version - row_number() OVER (PARTITION BY record_id ORDER BY version) AS run
    FROM {sql.audit_sql("history", "ledger")} WHERE is_anomaly AND NOT is_deleted
), cases AS (
    SELECT record_id, max(version) + 1 AS version, first(valid_from ORDER BY version) AS opened_at,
        count(*) AS versions, max(anomaly_score) AS worst_score
    FROM flagged GROUP BY record_id, run
)
SELECT record_id, (row_number() OVER (PARTITION BY record_id ORDER BY version))::INT AS case_no,
    opened_at, versions, worst_score,
    CASE is_deleted WHEN true THEN 'deleted' WHEN false THEN 'corrected' ELSE 'open' END AS outcome,
    valid_from AS closed_at, change_id AS closing_change_id
FROM cases LEFT JOIN history USING (record_id, version)"""
