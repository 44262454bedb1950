"""Queries for ledger preparation, fault injection and rule evaluation against labels."""

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.operators import labels, preparation, what_if
from ledger_audit.plans.fault_drill import prepare_ledger, run_fault_injection
from ledger_audit.queries import sql_parts as sql
from ledger_audit.queries.audit import audit_table
from ledger_audit.sources.scratch import scratch_path
from ledger_audit.sources.tables import read_ledger, read_table


def _cents_sql(scaled_amount: str, divisor: int, precision: int) -> str:
    """Build SQL to rescale an integer to cents (half to even); null beyond `precision` digits."""
    cents = sql.round_quotient(f"abs({scaled_amount})", str(divisor), half_even=True)
    return f"if({cents} < {10**precision}, sign({scaled_amount}) * {cents}, NULL)"


def derive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert bookings to ledger records, deriving the key, month, revenue, cost and profit."""
    return preparation.derive_measures(read_table(spark, data_dir, "bookings"))


DERIVE_MEASURES_SQL = f"""
SELECT printf('TXN%05d', booking_id) AS record_id, strftime(sold_at, '%Y-%m') AS month,
    region, product, channel, units_sold,
    (price_cents::BIGINT * 0.01)::DECIMAL(10,2) AS unit_price,
    (revenue_cents::BIGINT * 0.01)::DECIMAL(14,2) AS revenue,
    (cost_cents::BIGINT * 0.01)::DECIMAL(14,2) AS cost,
    try_cast((revenue_cents - cost_cents)::BIGINT * 0.01 AS DECIMAL(14,2)) AS profit
FROM (
    SELECT *, {_cents_sql("revenue_cents * (cost_ratio * 10000)::HUGEINT", 10000, 14)} AS cost_cents
    FROM (
        SELECT *, {_cents_sql("(unit_price * 10000)::HUGEINT", 100, 10)} AS price_cents,
            {_cents_sql("units_sold * (unit_price * 10000)::HUGEINT", 100, 14)} AS revenue_cents
        FROM bookings
    )
)"""


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically inject labelled faults into about 8% of the ledger's records."""
    return preparation.inject_faults(read_ledger(spark, data_dir))


INJECT_FAULTS_SQL = """
SELECT record_id, month, if(draw = 7, NULL, region) AS region, product, channel,
    if(draw = 6, 0, units_sold) AS units_sold, unit_price,
    try_cast(CASE WHEN draw < 2 THEN -abs(l.revenue) WHEN draw < 4 THEN l.revenue * 10
        WHEN draw = 4 THEN 0 ELSE l.revenue END AS DECIMAL(14,2)) AS revenue,
    if(draw = 5, inflated, cost) AS cost,
    if(draw = 5, try_cast(l.revenue - inflated AS DECIMAL(14,2)), profit) AS profit,
    ['Negative Revenue', 'Negative Revenue', 'Revenue Spike', 'Revenue Spike', 'Zero Revenue',
        'Cost Exceeds Revenue', 'Units Zero but Revenue Non-Zero', 'Missing Region'
    ][draw + 1] AS anomaly_type
FROM (
    SELECT *, ('0x' || left(md5('99:' || record_id), 8))::BIGINT % 100 AS draw,
        try_cast(round(revenue * 1.5, 2) AS DECIMAL(14,2)) AS inflated
    FROM ledger
) l"""


def ledger_preparation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert bookings to a labelled ledger CSV for testing the audit, and read it back."""
    bookings = read_table(spark, data_dir, "bookings")
    return prepare_ledger(bookings, scratch_path(spark, "preparation"))


LEDGER_PREPARATION_JOB_SQL = f"""
WITH ledger AS ({DERIVE_MEASURES_SQL})
SELECT * REPLACE ({sql.missing_as_null("region, product, channel")}) FROM ({INJECT_FAULTS_SQL})"""


def fault_drill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run preparation and audit end to end, and count the injected faults that were detected."""
    return run_fault_injection(
        read_table(spark, data_dir, "bookings"), scratch_path(spark, "drill")
    )


FAULT_DRILL_JOB_SQL = f"""
WITH prepared AS ({LEDGER_PREPARATION_JOB_SQL})
SELECT anomaly_type, count(*) AS records, count(*) FILTER (WHERE is_anomaly) AS flagged,
    {sql.format_columns("count(*) FILTER (WHERE severity = upper('{0}')) AS {0}", "critical, high, medium")}
FROM {sql.audit_sql("prepared")} GROUP BY anomaly_type"""


def label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of reviewed records that have a fault label."""
    return labels.label_rate(read_table(spark, data_dir, "ledger_labels"))


LABEL_RATE_SQL = f"""
SELECT *, {sql.percent("labelled", "total_records", 1, half_even=True)} AS labelled_pct
FROM (
    SELECT count(*) AS total_records, count(nullif(anomaly_type, '')) AS labelled FROM ledger_labels
)"""


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per fault label, most frequent first."""
    return labels.label_counts(read_table(spark, data_dir, "ledger_labels"))


LABEL_COUNTS_SQL = """
SELECT anomaly_type, count(*) AS count FROM ledger_labels WHERE anomaly_type <> '' GROUP BY ALL
ORDER BY count DESC, anomaly_type"""


def rule_label_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's detections per fault label, along with its false positives."""
    labels_df = read_table(spark, data_dir, "ledger_labels")
    return labels.rule_label_evaluation(audit_table(spark, data_dir), labels_df)


RULE_LABEL_EVALUATION_SQL = f"""
SELECT nullif(l.anomaly_type, '') AS anomaly_type, count(*) AS records,
    {sql.format_columns("count(*) FILTER (WHERE a.{0}) AS {0}", sql.FLAG_COLUMNS)},
    count(*) FILTER (WHERE is_anomaly) AS flagged, flagged / records AS flagged_share
FROM {sql.AUDITED} a JOIN ledger_labels l USING (record_id) GROUP BY 1"""


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per score threshold, to help choose one for investigation."""
    labels_df = read_table(spark, data_dir, "ledger_labels")
    return labels.score_threshold_curve(audit_table(spark, data_dir), labels_df)


SCORE_THRESHOLD_CURVE_SQL = f"""
WITH checked AS (
    SELECT anomaly_score AS score, coalesce(anomaly_type, '') <> '' AS faulty
    FROM {sql.AUDITED} JOIN ledger_labels USING (record_id)
)
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (
    SELECT cut::INT AS min_score,
        (SELECT count(*) FROM checked WHERE faulty AND score >= cut) AS true_positives,
        (SELECT count(*) FROM checked WHERE NOT faulty AND score >= cut) AS false_positives,
        (SELECT count(*) FROM checked WHERE faulty AND score < cut) AS false_negatives
    FROM range(1, 21) cuts(cut)
)"""


def policy_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the review workload under each policy's weights and thresholds."""
    policies = read_table(spark, data_dir, "audit_policies")
    return what_if.policy_what_if(read_ledger(spark, data_dir), policies)


POLICY_WHAT_IF_SQL = f"""
SELECT policy_id, policy_name,
    {sql.format_columns("count(if(grade = '{0}', record_id, NULL)) AS {0}", "critical, high, medium, clean")},
    coalesce(sum(score) FILTER (WHERE record_id IS NOT NULL), 0)::BIGINT AS score_sum
FROM (
    SELECT policy_id, policy_name, record_id,
        if(revenue < 0, w_negative_revenue, 0)
        + if({sql.is_spike("(spike_k * 100)::HUGEINT", 100)}, w_revenue_spike, 0)
        + if(cost > revenue, w_cost_exceeds_revenue, 0)
        + if(coalesce(nullif(sign(revenue), 0) * (profit - loss_margin * revenue) < 0,
            0 < loss_margin), w_severe_loss, 0)
        + if(units_sold = 0 AND revenue > 0, w_units_zero_revenue_exists, 0)
        + if(revenue = 0 AND units_sold > 0, w_zero_revenue, 0)
        + if(coalesce(region, '') = '', w_missing_region, 0) AS score,
        CASE WHEN score >= critical_from THEN 'critical' WHEN score >= high_from THEN 'high'
             WHEN score > 0 THEN 'medium' ELSE 'clean' END AS grade
    FROM audit_policies LEFT JOIN (
        FROM ledger
        LEFT JOIN (SELECT product, {sql.MOMENTS} FROM ledger GROUP BY product) USING (product)
    ) ON true
) GROUP BY ALL"""
