"""Summary aggregations over an audited ledger.

These follow the audit's conventions, unlike `reconciliation`: revenue means positive revenue
unless described as signed, sums are 0 when there are no values, and percentages round half to
even. The region, month and product summaries exclude null keys.

The `weight` parameter is a SQL expression for the number of records each row represents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.display import label
from ledger_audit.functions.money import rounded_percent, total
from ledger_audit.operators.rules import (
    DEFAULT_POLICY,
    HAS_REGION,
    HAS_REVENUE,
    MISSING_REGION,
    Policy,
)
from ledger_audit.schema import DIMENSIONS


def count_records(records: DataFrame) -> DataFrame:
    """Return one row with the record count of a ledger, anomaly log or clean dataset."""
    return records.selectExpr("count(*) AS records")


def pre_aggregate(audited: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Aggregate to the grain needed by the KPIs, issue breakdown, and region and month totals.

    All four accept the result with `weight="records"`, so they can share one scan of the ledger.
    """
    group_keys = (
        *("month", "region", "is_anomaly", "severity", *policy.rule_names),
        F.expr("sign(revenue) AS revenue_sign"),
        F.expr("nvl2(record_id, '', NULL) AS record_id"),
    )
    return audited.groupBy(*group_keys).agg(
        F.expr("count(*) AS records"),
        F.expr("sum(revenue) AS revenue"),
        F.expr("sum(profit) AS profit"),
    )


def clean_revenue() -> Column:
    """Sum positive revenue excluding spikes, regardless of other rule violations."""
    return total("revenue", f"{HAS_REVENUE} AND NOT revenue_spike")


def kpi_summary(audited: DataFrame, weight: str = "1") -> DataFrame:
    """Return one row with the six audit KPIs."""
    return audited.agg(
        F.expr(_weighted_count_sql("true", weight)).alias("total_records"),
        F.expr(_weighted_count_sql("NOT is_anomaly", weight)).alias("clean_records"),
        F.expr(_weighted_count_sql("is_anomaly", weight)).alias("anomalies_detected"),
        F.expr(_weighted_count_sql("severity = 'CRITICAL'", weight)).alias("critical"),
        F.expr(_weighted_count_sql("severity = 'HIGH'", weight)).alias("high"),
        clean_revenue().alias("clean_revenue"),
    )


def region_totals(audited: DataFrame, weight: str = "1") -> DataFrame:
    """Return `region_summary` with an exact decimal margin and its signed revenue denominator."""
    totals = (
        audited.filter(HAS_REGION)
        .groupBy("region")
        .agg(
            F.expr(_weighted_count_sql("record_id IS NOT NULL", weight)).alias(
                "total_records"
            ),
            total("revenue", HAS_REVENUE).alias("total_revenue"),
            total("profit").alias("total_profit"),
            _anomaly_count(weight),
            total("revenue").alias("signed_revenue"),
        )
    )
    margin = rounded_percent("total_profit", "signed_revenue", 2, half_even=True)
    return totals.withColumn("avg_margin", margin).orderBy("region")


def region_summary(audited: DataFrame, weight: str = "1") -> DataFrame:
    """Return record and anomaly counts, positive revenue, profit and margin per non-empty region.

    The margin is based on signed revenue, so it is not the ratio of the two returned totals.
    """
    totals = region_totals(audited, weight).drop("signed_revenue")
    return totals.withColumn("avg_margin", F.expr("double(avg_margin)"))


def monthly_totals(audited: DataFrame, weight: str = "1") -> DataFrame:
    """Return `monthly_trend` with an exact decimal margin."""
    totals = (
        audited.filter(f"{HAS_REVENUE} AND month IS NOT NULL")
        .groupBy("month")
        .agg(
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
            _anomaly_count(weight),
        )
    )
    margin = rounded_percent("profit", "revenue", 1, half_even=True)
    return totals.withColumn("margin_pct", margin).orderBy("month")


def monthly_trend(audited: DataFrame, weight: str = "1") -> DataFrame:
    """Return monthly revenue, profit, anomaly count and margin for positive-revenue records."""
    return monthly_totals(audited, weight).withColumn(
        "margin_pct", F.expr("double(margin_pct)")
    )


def product_summary(audited: DataFrame) -> DataFrame:
    """Return revenue, units and anomaly count per product for positive-revenue records."""
    return (
        audited.filter(f"{HAS_REVENUE} AND product IS NOT NULL")
        .groupBy("product")
        .agg(
            total("revenue").alias("revenue"),
            F.expr("coalesce(sum(units_sold), 0) AS units"),
            _anomaly_count(),
        )
        .orderBy("product")
    )


def issue_counts(audited: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return violation counts per rule in descending order, omitting rules with no violations."""
    return _rank_issues(audited, policy).select("issue_type", "count")


def issue_breakdown(
    audited: DataFrame, policy: Policy = DEFAULT_POLICY, weight: str = "1"
) -> DataFrame:
    """Return `issue_counts` with each rule's 1-based rank, label and percentage of all records.

    A record counts toward every rule it violates, so the percentages need not sum to 100.
    """
    pct_of_total = rounded_percent("count", "overall", 1, half_even=True)
    return _rank_issues(audited, policy, weight).select(
        "rank",
        label("issue_type").alias("issue_type"),
        "count",
        pct_of_total.cast("double").alias("pct_of_total"),
    )


def flag_patterns(audited: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the record count and signed revenue for each observed combination of flags."""
    return audited.groupBy(*policy.rule_names, "anomaly_score").agg(
        F.expr("count(*) AS records"), total("revenue").alias("revenue")
    )


def revenue_bridge(audited: DataFrame) -> DataFrame:
    """Build the monthly bridge from signed revenue to positive revenue to clean revenue."""
    return audited.groupBy("month").agg(
        total("revenue").alias("signed_revenue"),
        total("revenue", "negative_revenue").alias("negative_amount"),
        total("revenue", HAS_REVENUE).alias("positive_revenue"),
        total("revenue", f"{HAS_REVENUE} AND revenue_spike").alias("spike_amount"),
        clean_revenue().alias("clean_revenue"),
        total("revenue", f"{HAS_REVENUE} AND {MISSING_REGION}").alias(
            "no_region_amount"
        ),
    )


def aggregate_finest_grain(audited: DataFrame) -> DataFrame:
    """Aggregate by month, region, product and channel.

    Each row has the record count, anomaly count, positive revenue and profit.
    """
    return audited.groupBy(*DIMENSIONS).agg(
        F.expr("count(*) AS records"),
        _anomaly_count(),
        total("revenue", HAS_REVENUE).alias("revenue"),
        total("profit").alias("profit"),
    )


def dashboard_cube(audited: DataFrame) -> DataFrame:
    """Return totals for all 16 grouping sets of the four dimensions.

    The `rolled_up` bitmask distinguishes a rolled-up dimension from a null value: 8 for month, 4
    for region, 2 for product and 1 for channel. The cube's 16x expansion applies to pre-aggregated
    rows, never to individual records.
    """
    measures = ("records", "anomalies", "revenue", "profit")
    return (
        aggregate_finest_grain(audited)
        .cube(*DIMENSIONS)
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("sum(records) AS records"),
            F.expr("sum(anomalies) AS anomalies"),
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
        )
        .select("rolled_up", *DIMENSIONS, *measures)
    )


def _weighted_count_sql(condition: str, weight: str) -> str:
    """Build SQL to count records matching `condition`, counting each row as `weight` records."""
    return f"coalesce(sum(if({condition}, {weight}, 0L)), 0)"


def _anomaly_count(weight: str = "1") -> Column:
    return F.expr(_weighted_count_sql("is_anomaly", weight)).alias("anomalies")


def _rank_issues(audited: DataFrame, policy: Policy, weight: str = "1") -> DataFrame:
    """Count violations in one pass and rank the rules within a single row; ties keep rule order."""
    issue_structs = ", ".join(
        f"struct(-{_weighted_count_sql(name, weight)} AS negated, {position} AS position, '{name}' AS name)"
        for position, name in enumerate(policy.rule_names)
    )
    total_count = _weighted_count_sql("true", weight)
    return (
        audited.selectExpr(
            f"{total_count} AS overall", f"sort_array(array({issue_structs})) AS issues"
        )
        .selectExpr("overall", "posexplode(issues) AS (place, issue)")
        .selectExpr(
            "place + 1 AS rank",
            "issue.name AS issue_type",
            "-issue.negated AS count",
            "overall",
        )
        .filter("count > 0")
    )
