"""Queries for the ledger audit, its summaries and its report tables."""

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.functions.money import margin
from ledger_audit.operators import audit, baselines, report_tables, summaries
from ledger_audit.queries import sql_parts as sql
from ledger_audit.queries.sql_parts import (
    AUDITED,
    FLAG_COLUMNS,
    format_columns,
    percent,
    total,
)
from ledger_audit.sources.tables import read_ledger

_ANOMALIES = "count(*) FILTER (WHERE is_anomaly)"


def audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its seven rule flags, anomaly score and severity."""
    return audit.audit(read_ledger(spark, data_dir))


AUDIT_TABLE_SQL = f"SELECT * FROM {AUDITED}"


def anomaly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records flagged for review, ordered by descending anomaly score."""
    return audit.anomaly_log(audit_table(spark, data_dir))


ANOMALY_LOG_SQL = f"""
SELECT {sql.LOG_COLUMNS}, {FLAG_COLUMNS} FROM {AUDITED} WHERE is_anomaly
ORDER BY anomaly_score DESC, record_id"""


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass all seven rules, for downstream use."""
    return audit.clean_records(audit_table(spark, data_dir))


CLEAN_RECORDS_SQL = f"SELECT {sql.LEDGER_COLUMNS} FROM {AUDITED} WHERE NOT is_anomaly"


def product_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue mean and sample and population standard deviations."""
    return baselines.compute_baseline(read_ledger(spark, data_dir))


PRODUCT_BASELINES_SQL = f"""
SELECT product, n AS revenue_count, {sql.MEAN} AS rev_mean, {sql.SAMPLE_STD} AS rev_std,
    {sql.POPULATION_STD} AS rev_std_pop
FROM (SELECT product, {sql.MOMENTS} FROM ledger WHERE product IS NOT NULL GROUP BY product)"""


def attach_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with the baseline and margin used by the spike and loss rules."""
    ledger = read_ledger(spark, data_dir)
    return baselines.attach_baseline(ledger, baselines.compute_baseline(ledger)).select(
        "record_id",
        "product",
        "revenue",
        "rev_mean",
        "rev_std",
        margin().alias("margin"),
    )


ATTACH_BASELINE_SQL = f"""
SELECT record_id, product, revenue, rev_mean, rev_std,
    coalesce(profit::DOUBLE / nullif(revenue, 0)::DOUBLE, 0) AS margin
FROM ledger LEFT JOIN ({PRODUCT_BASELINES_SQL}) USING (product)"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six audit KPIs."""
    return summaries.kpi_summary(audit_table(spark, data_dir))


KPI_SUMMARY_SQL = f"""
SELECT count(*) AS total_records,
    count(*) FILTER (WHERE anomaly_score = 0) AS clean_records,
    {_ANOMALIES} AS anomalies_detected,
    count(*) FILTER (WHERE anomaly_score >= 5) AS critical,
    count(*) FILTER (WHERE anomaly_score IN (3, 4)) AS high,
    {total("revenue", "revenue > 0 AND NOT revenue_spike")} AS clean_revenue
FROM {AUDITED}"""


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record count, revenue, profit, anomaly count and margin by region."""
    return summaries.region_summary(audit_table(spark, data_dir))


_REGION_TOTALS = f"""(
SELECT region, count(*) AS total_records, {total("revenue", "revenue > 0")} AS total_revenue,
    {total("profit")} AS total_profit, {_ANOMALIES} AS anomalies, {total("revenue")} AS net
FROM {AUDITED} WHERE region <> '' GROUP BY region)"""

REGION_SUMMARY_SQL = f"""
SELECT * EXCLUDE (net), {percent("total_profit", "net", 2, half_even=True)} AS avg_margin
FROM {_REGION_TOTALS}
ORDER BY region"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, profit, anomaly count and margin by month."""
    return summaries.monthly_trend(audit_table(spark, data_dir))


_MONTH_TOTALS = f"""(
SELECT month, {total("revenue")} AS revenue, {total("profit")} AS profit, {_ANOMALIES} AS anomalies
FROM {AUDITED} a WHERE a.revenue > 0 AND month IS NOT NULL GROUP BY month)"""

MONTHLY_TREND_SQL = f"""
SELECT *, {percent("profit", "revenue", 1, half_even=True)} AS margin_pct FROM {_MONTH_TOTALS}
ORDER BY month"""


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units sold and anomaly count by product."""
    return summaries.product_summary(audit_table(spark, data_dir))


PRODUCT_SUMMARY_SQL = f"""
SELECT product, {total("revenue")} AS revenue, coalesce(sum(units_sold), 0)::BIGINT AS units,
    {_ANOMALIES} AS anomalies
FROM {AUDITED} a WHERE a.revenue > 0 AND product IS NOT NULL GROUP BY product
ORDER BY product"""


def issue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the audit rules by violation count."""
    return summaries.issue_breakdown(audit_table(spark, data_dir))


ISSUE_BREAKDOWN_SQL = f"""
SELECT (row_number() OVER (ORDER BY hits DESC, place))::INT AS rank, issue_type, hits AS count,
    {percent("hits", "records", 1, half_even=True)} AS pct_of_total
FROM (
    SELECT count(*) AS records, unnest(range(7)) AS place,
        unnest([{format_columns("count(*) FILTER (WHERE {})", FLAG_COLUMNS)}]) AS hits,
        unnest(['Negative Revenue', 'Revenue Spike', 'Cost Exceeds Revenue', 'Severe Loss',
            'Units Zero Revenue Exists', 'Zero Revenue', 'Missing Region']) AS issue_type
    FROM {AUDITED}
) WHERE hits > 0
ORDER BY rank"""


def flag_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize co-occurring rule flags, since one fault often violates several rules."""
    return summaries.flag_patterns(audit_table(spark, data_dir))


FLAG_PATTERNS_SQL = f"""
SELECT {FLAG_COLUMNS}, anomaly_score, count(*) AS records, {total("revenue")} AS revenue
FROM {AUDITED} GROUP BY ALL"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly signed, positive and clean revenue with the reconciling amounts."""
    return summaries.revenue_bridge(audit_table(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""
SELECT month, {total("revenue")} AS signed_revenue,
    {total("revenue", "revenue < 0")} AS negative_amount,
    {total("revenue", "revenue > 0")} AS positive_revenue,
    {total("revenue", "revenue > 0 AND revenue_spike")} AS spike_amount,
    {total("revenue", "revenue > 0 AND NOT revenue_spike")} AS clean_revenue,
    {total("revenue", "revenue > 0 AND missing_region")} AS no_region_amount
FROM {AUDITED} GROUP BY month"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of totals over month, region, product and channel for dashboard filters."""
    return summaries.dashboard_cube(audit_table(spark, data_dir))


DASHBOARD_CUBE_SQL = f"""
SELECT grouping(month, region, product, channel)::INT AS rolled_up, month, region, product, channel,
    count(*) AS records, {_ANOMALIES} AS anomalies, {total("revenue", "revenue > 0")} AS revenue,
    {total("profit")} AS profit
FROM {AUDITED} GROUP BY CUBE (month, region, product, channel) HAVING count(*) > 0"""


def _format_money_sql(amount: str) -> str:
    rupees = sql.round_quotient(
        f"(abs({amount}) * 100)::HUGEINT", "100", half_even=True
    )
    return f"'₹' || if({amount} < 0, '-', '') || format('{{:,}}', {rupees}::BIGINT)"


def _format_percent_sql(is_negative: str, tenths: str) -> str:
    return f"if({is_negative}, '-', '') || ({tenths} // 10) || '.' || ({tenths} % 10) || '%'"


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's five KPI cards, formatted for display."""
    return report_tables.kpi_cards(audit_table(spark, data_dir))


KPI_CARDS_SQL = f"""
SELECT unnest([1, 2, 3, 4, 5]) AS position,
    unnest(['Total Records', '✅ Clean Records', '🚨 Anomalies', '🔴 Critical',
        '💰 Clean Revenue']) AS label,
    unnest([
        format('{{:,}}', total_records), format('{{:,}}', clean_records),
        format('{{:,}}', anomalies_detected), format('{{:,}}', critical),
        {_format_money_sql("clean_revenue")}]) AS value
FROM ({KPI_SUMMARY_SQL})
ORDER BY position"""


def region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's region table, formatted for display."""
    return report_tables.region_report(audit_table(spark, data_dir))


REGION_REPORT_SQL = f"""
SELECT region, total_records, {_format_money_sql("t.total_revenue")} AS total_revenue,
    {_format_money_sql("t.total_profit")} AS total_profit, anomalies,
    coalesce({_format_percent_sql("sign(t.total_profit) * sign(net) < 0", "tenths")}, 'N/A') AS avg_margin
FROM (
    SELECT *, {sql.percent_digits("total_profit", "net", 2, half_even=True)} AS hundredths,
        {sql.round_quotient("hundredths", "10", half_even=True)} AS tenths
    FROM {_REGION_TOTALS}
) t
ORDER BY region"""


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's monthly trend, formatted for display."""
    return report_tables.monthly_report(audit_table(spark, data_dir))


MONTHLY_REPORT_SQL = f"""
SELECT month, {_format_money_sql("t.revenue")} AS revenue, {_format_money_sql("t.profit")} AS profit, anomalies,
    {_format_percent_sql("t.profit < 0", "tenths")} AS margin_pct
FROM (
    SELECT *, {sql.percent_digits("profit", "revenue", 1, half_even=True)} AS tenths
    FROM {_MONTH_TOTALS}
) t
ORDER BY month"""


def anomaly_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly log formatted for display, with a pass/fail marker per rule."""
    return report_tables.anomaly_log_report(audit_table(spark, data_dir))


ANOMALY_LOG_REPORT_SQL = f"""
SELECT {sql.LOG_COLUMNS}, {format_columns("if({0}, '⚠ FLAG', '✓') AS {0}", FLAG_COLUMNS)}
FROM {AUDITED} WHERE is_anomaly
ORDER BY anomaly_score DESC, record_id"""
