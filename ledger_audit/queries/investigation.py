"""Investigation queries: bad batches, duplicate postings, hotspots, worklists and trends."""

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.operators import grid, integrity, repairs, segments, trends, worklists
from ledger_audit.plans.journal_audit import audit_journal
from ledger_audit.queries import sql_parts as sql
from ledger_audit.queries.audit import audit_table, clean_records
from ledger_audit.sources.scratch import scratch_path
from ledger_audit.sources.tables import read_ledger, read_table


def measure_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose revenue or profit is inconsistent with their other measures."""
    return integrity.find_inconsistent_measures(read_ledger(spark, data_dir))


MEASURE_CONSISTENCY_SQL = """
SELECT record_id,
    (revenue - units_sold::DECIMAL(20,0) * unit_price)::DECIMAL(22,2) AS revenue_gap,
    (profit + cost - revenue)::DECIMAL(16,2) AS profit_gap,
    coalesce(200 * abs(revenue_gap) > abs(units_sold::BIGINT) + 1, false) AS revenue_mismatch,
    coalesce(profit_gap <> 0, false) AS profit_mismatch
FROM ledger WHERE revenue_mismatch OR profit_mismatch"""


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records posted under a different record ID."""
    return integrity.double_postings(read_ledger(spark, data_dir))


DOUBLE_POSTINGS_SQL = f"""
SELECT record_id, min(record_id) OVER twins AS original_id, count(*) OVER twins AS copies, revenue
FROM ledger WINDOW twins AS (PARTITION BY {sql.VALUE_COLUMNS}) QUALIFY record_id <> original_id"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months for each region, product and channel combination."""
    return integrity.find_coverage_gaps(read_ledger(spark, data_dir))


COVERAGE_GAPS_SQL = f"""
SELECT region, product, channel, strftime(earlier + INTERVAL 1 MONTH, '%Y-%m') AS gap_start,
    strftime(later - INTERVAL 1 MONTH, '%Y-%m') AS gap_end,
    (date_diff('month', earlier, later) - 1)::INT AS gap_months
FROM (
    SELECT *, {sql.MONTH_START} AS later,
        lag(later) OVER (PARTITION BY region, product, channel ORDER BY later) AS earlier
    FROM ledger WHERE {sql.VALID_MONTH} AND region <> '' AND product <> '' AND channel <> ''
) WHERE gap_months > 0"""


def missing_region_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive records missing a region, each suggesting one bad batch."""
    return integrity.missing_region_runs(read_ledger(spark, data_dir))


MISSING_REGION_RUNS_SQL = """
SELECT min(record_id) AS first_record_id, max(record_id) AS last_record_id, count(*) AS records,
    first(earlier ORDER BY record_id) AS region_before,
    last(later ORDER BY record_id) AS region_after
FROM (
    SELECT *, place - row_number() OVER (ORDER BY record_id) AS run
    FROM (
        SELECT record_id, region, row_number() OVER by_id AS place,
            lag(region) OVER by_id AS earlier, lead(region) OVER by_id AS later
        FROM ledger WINDOW by_id AS (ORDER BY record_id)
    ) WHERE coalesce(region, '') = ''
) GROUP BY run"""


def anomaly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments whose anomaly rate is significantly above the ledger-wide rate."""
    return segments.find_anomaly_hotspots(audit_table(spark, data_dir))


ANOMALY_HOTSPOTS_SQL = f"""
WITH audited AS {sql.AUDITED}
SELECT s.*, (anomalies - records * p) / nullif(sqrt(records * p * (1 - p)), 0) AS z_score
FROM (
    SELECT month, region, product, channel, count(*) AS records,
        count(*) FILTER (WHERE is_anomaly) AS anomalies
    FROM audited GROUP BY CUBE (month, region, product, channel)
    HAVING bit_count(grouping(month, region, product, channel)) IN (2, 3)
        AND list_bool_and(
            [{sql.format_columns("grouping({0}) = 1 OR coalesce({0}, '') <> ''", sql.DIMENSIONS)}])
) s, (SELECT avg(is_anomaly::INT) AS p FROM audited)
WHERE records >= 30 AND z_score > 3"""


def root_cause_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five segments by excess anomalies, without double-counting records."""
    return segments.find_root_cause_segments(audit_table(spark, data_dir))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring anomalies per month and region."""
    return worklists.review_queue(audit_table(spark, data_dir))


REVIEW_QUEUE_SQL = f"""
SELECT month, region, (row_number() OVER worst_first)::INT AS queue_position,
    record_id, product, revenue, anomaly_score
FROM {sql.AUDITED} WHERE is_anomaly
WINDOW worst_first AS (PARTITION BY month, region
    ORDER BY anomaly_score DESC, abs(revenue) DESC NULLS LAST, record_id)
QUALIFY queue_position <= 10"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified review sample of up to 25 records per month and severity."""
    return worklists.review_sample(audit_table(spark, data_dir))


REVIEW_SAMPLE_SQL = f"""
SELECT *, stratum_records / count(*) OVER (PARTITION BY month, severity) AS weight
FROM (
    SELECT record_id, month, severity, count(*) OVER stratum AS stratum_records
    FROM {sql.AUDITED} WINDOW stratum AS (PARTITION BY month, severity)
    QUALIFY row_number() OVER (stratum ORDER BY md5('99:review:' || record_id), record_id) <= 25
)"""


def product_month_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly revenue month over month and year over year."""
    return trends.product_month_changes(read_ledger(spark, data_dir))


PRODUCT_MONTH_CHANGES_SQL = f"""
WITH monthly AS (
    SELECT product, month, {sql.MONTH_START} AS first_day, {sql.total("l.revenue")} AS revenue
    FROM ledger l WHERE l.revenue > 0 AND product IS NOT NULL AND {sql.VALID_MONTH} GROUP BY ALL
)
SELECT m.product, m.month, m.revenue, p.revenue AS previous_month_revenue,
    y.revenue AS previous_year_revenue,
    100 * (m.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE AS change_pct,
    (SELECT sum(revenue) FROM monthly WHERE product = m.product
        AND first_day BETWEEN date_trunc('year', m.first_day) AND m.first_day
    )::DECIMAL(24,2) AS year_to_date
FROM monthly m
LEFT JOIN monthly p ON p.product = m.product AND p.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.product = m.product AND y.first_day = m.first_day - INTERVAL 1 YEAR"""


def dimension_grid(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Count records for every dimension combination in a year, including empty ones."""
    return grid.dimension_grid(read_ledger(spark, data_dir), f"{year}-01", f"{year}-12")


DIMENSION_GRID_SQL = f"""
SELECT {sql.DIMENSIONS}, count(record_id) AS records
FROM (
    FROM (SELECT printf('2023-%02d', range) AS month FROM range(1, 13)),
        {sql.format_columns("(SELECT DISTINCT {0} FROM ledger WHERE {0} <> '')", "region, product, channel")}
) LEFT JOIN ledger USING ({sql.DIMENSIONS}) GROUP BY ALL"""


def suggested_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for faulty records where they can be derived from other columns."""
    return repairs.suggest_corrections(read_ledger(spark, data_dir))


def record_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the record ID sequence to check the ledger for completeness."""
    return integrity.record_id_gaps(read_ledger(spark, data_dir))


RECORD_ID_GAPS_SQL = """
SELECT prefix, lag(number) OVER (PARTITION BY prefix ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing, number - first_missing AS missing_ids
FROM (
    SELECT rtrim(record_id, '0123456789') AS prefix,
        try_cast(record_id[length(prefix) + 1:] AS BIGINT) AS number
    FROM ledger WHERE length(record_id) - length(prefix) BETWEEN 1 AND 18
) QUALIFY missing_ids > 0"""


def first_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test leading revenue digits per region against Benford's law to detect fabricated amounts."""
    return integrity.first_digit_test(read_ledger(spark, data_dir))


FIRST_DIGIT_TEST_SQL = """
SELECT region, digit::INT AS digit,
    count(*) FILTER (WHERE ltrim(revenue::VARCHAR, '-0.')[1] = digit::VARCHAR) AS records,
    count(*) * log10(1 + 1 / digit) AS expected_records,
    (records - expected_records) / sqrt(expected_records * (1 - log10(1 + 1 / digit))) AS z_score
FROM ledger, range(1, 10) digits(digit) WHERE revenue <> 0 GROUP BY region, digit"""


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample records with probability proportional to revenue, using 200 draws."""
    return worklists.monetary_unit_sample(read_ledger(spark, data_dir))


MONETARY_UNIT_SAMPLE_SQL = """
WITH sales AS (
    SELECT *, 400 * sum(revenue) OVER (ORDER BY record_id) AS reach FROM ledger WHERE revenue > 0
), points AS (
    SELECT overall, overall * (2 * range + 1) AS point
    FROM range(200), (SELECT sum(revenue) AS overall FROM sales)
)
SELECT record_id, month, product, revenue, count(*)::INT AS hits, sum(overall / 200) AS stands_for
FROM points ASOF JOIN sales ON point <= reach GROUP BY ALL"""


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's year-over-year clean revenue change into price, volume and mix."""
    return trends.price_volume_mix(clean_records(spark, data_dir))


PRICE_VOLUME_MIX_SQL = f"""
WITH sold AS (
    SELECT region, month, product, sum({sql.CENTS}) AS cents, sum(units_sold) AS units
    FROM {sql.AUDITED}
    WHERE NOT is_anomaly AND units_sold > 0 AND revenue > 0 AND product IS NOT NULL
        AND {sql.VALID_MONTH}
    GROUP BY ALL
), prior AS (
    SELECT region, printf('%04d%s', try_cast(month[:4] AS INT) + 1, month[5:]) AS month, product,
        cents AS old_cents, units AS old_units
    FROM sold
), sums AS (
    SELECT region, month, sum(cents) AS revenue, sum(old_cents) AS prior_revenue,
        sum(cents) FILTER (WHERE old_cents IS NULL) AS gained,
        -sum(old_cents) FILTER (WHERE cents IS NULL) AS lost,
        sum(old_cents + 0 * cents) AS a, sum(cents + 0 * old_cents) AS d,
        sum({sql.round_quotient("old_cents * units", "old_units", half_even=True)}) AS c,
        sum(units + 0 * old_units) AS u, sum(old_units + 0 * units) AS old_u
    FROM sold FULL JOIN prior USING (region, month, product)
    GROUP BY ALL
), effects AS (
    SELECT *, {sql.round_quotient("a * u", "old_u", half_even=True)} AS b,
        b - a AS volume_effect, c - b AS mix_effect, d - c AS price_effect
    FROM sums WHERE revenue > 0 AND prior_revenue > 0
)
SELECT region, month,
    (coalesce(COLUMNS('revenue|gained|lost|effect'), 0)::DECIMAL(24,0) * 0.01)::DECIMAL(24,2)
FROM effects"""


def return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to their original sales and write the anomaly log excluding the matches."""
    journal = read_table(spark, data_dir, "sales_journal")
    return audit_journal(journal, scratch_path(spark, "journal"))["returns"]
