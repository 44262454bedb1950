"""Queries that reconcile the stored ledger internally and against an export."""

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.operators import comparison, exports, reconciliation
from ledger_audit.queries import sql_parts as sql
from ledger_audit.sources.scratch import materialize
from ledger_audit.sources.tables import read_ledger, read_table

SIGNED_TOTALS = "sum(revenue)::DECIMAL(24,2) AS total_revenue, sum(profit)::DECIMAL(24,2) AS total_profit"
MARGIN = (
    sql.percent("sum(profit)", "sum(revenue)", 2, half_even=False) + " AS margin_pct"
)
FAULT_COUNTS = """count(*) AS total_records,
    count(*) FILTER (WHERE revenue < 0) AS neg_revenue,
    count(*) FILTER (WHERE cost > revenue) AS cost_exceeds,
    count(*) FILTER (WHERE units_sold = 0 AND revenue > 0) AS units_zero"""
_WITH_MOMENTS = f"""ledger
    JOIN (SELECT product, {sql.MOMENTS} FROM ledger GROUP BY product) USING (product)"""


def region_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signed revenue, profit and margin by region."""
    return reconciliation.region_reconciliation(read_ledger(spark, data_dir))


REGION_RECONCILIATION_SQL = f"""
SELECT region, count(*) AS records, {SIGNED_TOTALS}, {MARGIN}
FROM ledger WHERE region <> '' GROUP BY region
ORDER BY total_revenue DESC NULLS LAST, region"""


def region_reconciliation_nocase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate totals by case-insensitive region, counting the spellings merged."""
    return reconciliation.region_reconciliation_nocase(read_ledger(spark, data_dir))


REGION_RECONCILIATION_NOCASE_SQL = f"""
SELECT lower(l.region) AS region, count(DISTINCT l.region) AS spellings, count(*) AS records,
    {SIGNED_TOTALS}, {MARGIN}
FROM ledger l WHERE l.region <> '' GROUP BY 1"""


def negative_revenue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with negative revenue, lowest first."""
    return reconciliation.negative_revenue_records(read_ledger(spark, data_dir))


NEGATIVE_REVENUE_RECORDS_SQL = """
SELECT record_id, month, region, product, revenue FROM ledger WHERE revenue < 0
ORDER BY revenue, record_id"""


def cost_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose cost exceeds their revenue, largest excess first."""
    return reconciliation.cost_overruns(read_ledger(spark, data_dir))


COST_OVERRUNS_SQL = """
SELECT record_id, month, region, product, revenue, cost, cost - revenue AS excess_cost
FROM ledger WHERE excess_cost > 0
ORDER BY excess_cost DESC, record_id"""


def revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spikes based on population standard deviation, with their baseline and z-score."""
    return reconciliation.revenue_spikes(read_ledger(spark, data_dir))


REVENUE_SPIKES_SQL = f"""
SELECT record_id, region, product, revenue, {sql.MEAN} AS avg_rev, {sql.POPULATION_STD} AS std_rev,
    round((n * {sql.CENTS} - s) / sqrt(n * q - s * s), 2) AS z_score
FROM {_WITH_MOMENTS} WHERE {sql.is_spike(freedom="n")}
ORDER BY z_score DESC, record_id"""


def zero_unit_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with positive revenue but zero units sold."""
    return reconciliation.zero_unit_sales(read_ledger(spark, data_dir))


ZERO_UNIT_SALES_SQL = f"""
SELECT record_id, month, region, product, units_sold, revenue
FROM {sql.AUDITED} WHERE units_zero_revenue_exists"""


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signed revenue, profit, record count and margin by month."""
    return reconciliation.monthly_reconciliation(read_ledger(spark, data_dir))


MONTHLY_RECONCILIATION_SQL = f"""
SELECT month, {SIGNED_TOTALS}, count(*) AS transactions, {MARGIN} FROM ledger GROUP BY month
ORDER BY month NULLS FIRST"""


def product_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative revenues, cost overruns and zero-unit sales per product, most faults first."""
    return reconciliation.product_issue_counts(read_ledger(spark, data_dir))


PRODUCT_ISSUE_COUNTS_SQL = f"""
SELECT product, {FAULT_COUNTS} FROM ledger GROUP BY product
ORDER BY neg_revenue + cost_exceeds + units_zero DESC, product NULLS FIRST"""


def spike_path_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spikes found by reconciliation (population stddev) but not audit (sample stddev)."""
    return reconciliation.spike_path_disagreement(read_ledger(spark, data_dir))


SPIKE_PATH_DISAGREEMENT_SQL = f"""
SELECT record_id, product, revenue, n AS revenue_count,
    (revenue - {sql.MEAN}) / {sql.SAMPLE_STD} AS z_sample,
    (revenue - {sql.MEAN}) / {sql.POPULATION_STD} AS z_population
FROM {_WITH_MOMENTS} WHERE {sql.is_spike(freedom="n")} AND NOT {sql.is_spike()}"""


def _load_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = exports.deduplicate_candidates(
        read_table(spark, data_dir, "ledger_raw")
    )
    return materialize(exports.get_accepted_records(candidates), "export")


_BOTH_SIDES = f"""WITH e AS {sql.LOADED},
t AS (SELECT * REPLACE ({sql.missing_as_null("month, region, product, channel")}) FROM ledger)"""


def export_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that are missing, added or changed in an export relative to the ledger."""
    export_df = _load_export_records(spark, data_dir)
    return comparison.diff_records(read_ledger(spark, data_dir), export_df)


EXPORT_TABLE_DIFF_SQL = f"""{_BOTH_SIDES}
SELECT record_id,
    CASE WHEN t.record_id IS NULL THEN 'only_export' WHEN e.record_id IS NULL THEN 'only_table'
         ELSE 'differs' END AS status,
    if(status = 'differs',
        concat_ws(',', {sql.format_columns("if(t.{0} IS DISTINCT FROM e.{0}, '{0}', NULL)", sql.VALUE_COLUMNS)}),
        NULL) AS changed_columns,
    (coalesce(e.revenue, 0) - coalesce(t.revenue, 0))::DECIMAL(15,2) AS revenue_diff
FROM t FULL JOIN e USING (record_id)
WHERE status = 'only_export' OR changed_columns <> ''
    OR (status = 'only_table' AND t.month IN (SELECT month FROM e))"""


def discrepancy_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the revenue difference between an export and the ledger by cause."""
    export_df = _load_export_records(spark, data_dir)
    return comparison.revenue_gap_causes(read_ledger(spark, data_dir), export_df)


DISCREPANCY_ROOT_CAUSES_SQL = f"""{_BOTH_SIDES},
stayed AS (
    SELECT record_id, month, region, product FROM t
    INTERSECT SELECT record_id, month, region, product FROM e
), movements AS (
    SELECT *, -1 AS side, record_id IN (SELECT record_id FROM e) AS shared FROM t
    UNION ALL SELECT *, 1, record_id IN (SELECT record_id FROM t) FROM e
)
SELECT month, region, product,
    {sql.total("revenue", "side < 0")} AS table_revenue,
    {sql.total("revenue", "side > 0")} AS export_revenue,
    {sql.total("revenue", "side > 0 AND NOT shared")} AS extra,
    {sql.total("-revenue", "side < 0 AND NOT shared")} AS lost,
    {sql.total("side * revenue", "shared AND NOT stays")} AS moved,
    {sql.total("side * revenue", "stays")} AS changed
FROM (SELECT *, record_id IN (SELECT record_id FROM stayed) AS stays FROM movements)
WHERE month IN (SELECT month FROM e)
GROUP BY ALL HAVING extra <> 0 OR lost <> 0 OR moved <> 0 OR changed <> 0"""
