"""Queries for approximate aggregates and machine learning models.

The `TEST_MONTHS` range is held out from training and used to evaluate the models.
"""

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.functions.months import month_between
from ledger_audit.models import (
    clusters,
    faults,
    forecast,
    margins,
    outliers,
    regions,
    rule_weights,
)
from ledger_audit.operators import estimates
from ledger_audit.queries.audit import audit_table
from ledger_audit.sources.tables import read_ledger, read_table

TEST_MONTHS = ("2024-07", "2024-12")


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate revenue quantiles per product."""
    return estimates.revenue_quantiles(read_ledger(spark, data_dir))


def approx_affected_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of products and segments with anomalies, per month and overall."""
    return estimates.affected_segments(audit_table(spark, data_dir))


def approx_top_issue_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter products that account for at least 2% of all faulty records."""
    return estimates.top_issue_products(read_ledger(spark, data_dir))


def sampled_issue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the issue breakdown from a 10% sample, with error estimates."""
    return estimates.sampled_issue_counts(read_ledger(spark, data_dir))


def fault_classifier(
    spark: SparkSession, data_dir: str, test_months: tuple[str, str] = TEST_MONTHS
) -> DataFrame:
    """Predict each record's fault probability with a classifier trained on auditor labels."""
    ledger = read_ledger(spark, data_dir)
    labels = read_table(spark, data_dir, "ledger_labels")
    return faults.predict_fault_probabilities(
        ledger, labels, month_between(*test_months)
    )


def fault_type_classifier(
    spark: SparkSession, data_dir: str, test_months: tuple[str, str] = TEST_MONTHS
) -> DataFrame:
    """Predict each record's fault type with a classifier trained on auditor labels."""
    ledger = read_ledger(spark, data_dir)
    labels = read_table(spark, data_dir, "ledger_labels")
    return faults.predict_fault_types(ledger, labels, month_between(*test_months))


def learned_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of the seven rules to auditor labels."""
    labels = read_table(spark, data_dir, "ledger_labels")
    return rule_weights.fit_rule_weights(audit_table(spark, data_dir), labels)


def margin_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's margin with one fitted from its month, region, product and channel."""
    return margins.margin_effects(read_ledger(spark, data_dir))


def expected_cost_model(
    spark: SparkSession, data_dir: str, test_months: tuple[str, str] = TEST_MONTHS
) -> DataFrame:
    """Predict each sale's expected cost to detect small overruns and impute missing costs."""
    return margins.predict_costs(
        read_ledger(spark, data_dir), month_between(*test_months)
    )


def unsupervised_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each record without using rules or labels."""
    return outliers.score_outliers(read_ledger(spark, data_dir))


def missing_region_imputation(
    spark: SparkSession, data_dir: str, test_months: tuple[str, str] = TEST_MONTHS
) -> DataFrame:
    """Impute a region for each record that is missing one."""
    return regions.impute_regions(
        read_ledger(spark, data_dir), month_between(*test_months)
    )


def monthly_revenue_forecast(
    spark: SparkSession, data_dir: str, first_month: str = "2024-10"
) -> DataFrame:
    """Compare each region's reported revenue for a quarter with a forecast from prior months."""
    return forecast.forecast_region_revenue(read_ledger(spark, data_dir), first_month)


def anomaly_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster anomalies with similar features, which are likely to share a root cause."""
    return clusters.cluster_anomalies(audit_table(spark, data_dir))
