"""Spike detection queries that address the limitations of the audit's spike rule."""

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.operators import clipping, drift, spikes
from ledger_audit.queries import sql_parts as sql
from ledger_audit.sources.tables import read_ledger, read_table

_PRICED = "(FROM ledger WHERE product IS NOT NULL AND revenue IS NOT NULL)"


def trailing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against a baseline of each product's preceding six months."""
    return spikes.detect_trailing_spikes(read_ledger(spark, data_dir))


TRAILING_SPIKES_SQL = f"""
SELECT record_id, month, product, revenue, n AS baseline_count, {sql.MEAN} AS rev_mean,
    {sql.SAMPLE_STD} AS rev_std
FROM (
    SELECT *, {sql.moments_over("half_year")} FROM {_PRICED} WHERE {sql.VALID_MONTH}
    WINDOW half_year AS (PARTITION BY product ORDER BY {sql.MONTH_START}
        RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)
) WHERE {sql.is_spike()}"""


def segment_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against baselines grouped by product, region and channel."""
    return spikes.segment_spikes(read_ledger(spark, data_dir))


SEGMENT_SPIKES_SQL = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY product, region, channel) AS size FROM {_PRICED}
)
SELECT record_id, product, region, channel, revenue, baseline_level, {sql.MEAN} AS rev_mean,
    {sql.SAMPLE_STD} AS rev_std
FROM (
    SELECT *, 'segment' AS baseline_level,
        {sql.moments_over("(PARTITION BY product, region, channel)")}
    FROM sized QUALIFY size >= 11
    UNION ALL
    SELECT *, 'product', {sql.moments_over("(PARTITION BY product)")} FROM sized QUALIFY size < 11
) WHERE {sql.is_spike()}"""


def robust_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against each product's median, so that outliers cannot mask them."""
    return spikes.robust_spikes(read_ledger(spark, data_dir))


ROBUST_SPIKES_SQL = f"""
SELECT record_id, product, revenue, middle::DOUBLE AS rev_median, mad::DOUBLE AS rev_mad,
    (revenue - middle)::DOUBLE / (1.4826 * mad)::DOUBLE AS robust_z
FROM (
    SELECT *, median(abs(revenue - middle)) OVER (PARTITION BY product) AS mad
    FROM (
        SELECT *, median(revenue::DECIMAL(20,4)) OVER (PARTITION BY product) AS middle
        FROM {_PRICED}
    )
) WHERE mad > 0 AND revenue - middle > 3 * 1.4826 * mad"""


def sigma_clipped_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes masked by larger ones, using sigma clipping until no spikes remain."""
    return clipping.sigma_clipped_spikes(read_ledger(spark, data_dir))


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each product's new postings for revenue distribution drift from the closed ledger."""
    feed = read_table(spark, data_dir, "ledger_feed")
    postings = feed.select("posting_id", "product", "revenue").distinct()
    return drift.baseline_drift(read_ledger(spark, data_dir), postings)


BASELINE_DRIFT_SQL = f"""
WITH sides AS (
    SELECT product, revenue, 1 AS old, 0 AS new FROM ledger
    UNION ALL SELECT product, revenue, 0, 1 FROM {sql.POSTINGS}
), shares AS (
    SELECT *, sum(old) OVER upto / nullif(sum(old) OVER whole, 0)
        - sum(new) OVER upto / nullif(sum(new) OVER whole, 0) AS gap
    FROM sides WHERE product IS NOT NULL AND revenue IS NOT NULL
    WINDOW whole AS (PARTITION BY product), upto AS (PARTITION BY product ORDER BY revenue)
)
SELECT product, sum(old)::BIGINT AS old_count, sum(new)::BIGINT AS new_count,
    max(abs(gap)) AS distance,
    coalesce(distance > 1.628 * sqrt(1 / old_count + 1 / new_count), false) AS drifted,
    count(*) FILTER (WHERE old = 1 AND {sql.is_spike()}) AS old_spikes,
    count(*) FILTER (WHERE new = 1 AND {sql.is_spike()}) AS new_spikes
FROM shares LEFT JOIN (SELECT product, {sql.MOMENTS} FROM ledger GROUP BY product) USING (product)
GROUP BY product"""
