"""Reconciliation queries that run directly on the stored ledger, without an audit.

These follow SQL database conventions, unlike `summaries`: sums are signed and are null when there
are no values, null keys form their own group, spike detection uses the population standard
deviation, and percentages round half away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.money import rounded_percent
from ledger_audit.operators import rules
from ledger_audit.operators.baselines import (
    SPIKE_K,
    stddev_from_moments,
    mean,
    compute_moments,
    spike_limit,
)
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.once import repartition_and_sort
from ledger_audit.schema import KEY, TOTAL_TYPE

_ID_COLUMNS = (KEY, "month", "region", "product")


def signed_totals() -> list[Column]:
    """Return aggregate expressions for `total_revenue` and `total_profit`."""
    return [
        F.expr(f"CAST(sum({name}) AS {TOTAL_TYPE}) AS total_{name}")
        for name in ("revenue", "profit")
    ]


def with_margin(totals: DataFrame) -> DataFrame:
    """Add `margin_pct` to signed totals. It is null if either total is null or revenue is 0."""
    margin = rounded_percent("total_profit", "total_revenue", 2, half_even=False)
    return totals.withColumn("margin_pct", margin.cast("double"))


def fault_counts() -> list[Column]:
    """Return aggregate expressions for the total record count and the three fault counts."""
    return [
        F.expr("count(*) AS total_records"),
        F.expr(f"count_if({rules.NEGATIVE_REVENUE}) AS neg_revenue"),
        F.expr(f"count_if({rules.COST_EXCEEDS_REVENUE}) AS cost_exceeds"),
        F.expr(f"count_if({rules.UNITS_ZERO_REVENUE_EXISTS}) AS units_zero"),
    ]


def region_reconciliation(ledger: DataFrame) -> DataFrame:
    """Return signed totals and margin per non-empty region, sorted by revenue descending."""
    totals = (
        ledger.filter(rules.HAS_REGION)
        .groupBy("region")
        .agg(F.expr("count(*) AS records"), *signed_totals())
    )
    return with_margin(totals).orderBy(F.desc("total_revenue"), "region")


def region_reconciliation_nocase(ledger: DataFrame) -> DataFrame:
    """Return case-insensitive region totals, with the number of case variants merged into each."""
    variant_totals = (
        ledger.filter(rules.HAS_REGION)
        .groupBy("region")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("sum(profit) AS profit"),
        )
    )
    # The UNICODE collation lowercases using the root locale, regardless of the executors' locale.
    normalized_region = F.expr(
        "collate(lower(collate(region, 'UNICODE')), 'UTF8_BINARY') AS region"
    )
    totals = variant_totals.groupBy(normalized_region).agg(
        F.expr("count(*) AS spellings"),
        F.expr("sum(records) AS records"),
        *signed_totals(),
    )
    return with_margin(totals)


def negative_revenue_records(ledger: DataFrame) -> DataFrame:
    """Return records with negative revenue, sorted by revenue ascending."""
    negative_records = ledger.filter(rules.NEGATIVE_REVENUE).select(
        *_ID_COLUMNS, "revenue"
    )
    return repartition_and_sort(negative_records, "revenue", KEY)


def cost_overruns(ledger: DataFrame) -> DataFrame:
    """Return records whose cost exceeds revenue, sorted by excess cost descending."""
    overruns = ledger.filter(rules.COST_EXCEEDS_REVENUE).selectExpr(
        *_ID_COLUMNS, "revenue", "cost", "cost - revenue AS excess_cost"
    )
    return repartition_and_sort(overruns, F.desc("excess_cost"), KEY)


def revenue_spikes(
    ledger: DataFrame, k: Decimal | float = SPIKE_K, with_baseline: bool = True
) -> DataFrame:
    """Return records with revenue over `k` population standard deviations above the product mean.

    Results are sorted by z-score descending.
    """
    baselines = compute_moments(ledger).select(
        "product",
        mean().alias("avg_rev"),
        stddev_from_moments(population=True).alias("std_rev"),
        spike_limit(k, population=True).alias("spike_limit"),
    )
    baseline_columns = ("avg_rev", "std_rev") if with_baseline else ()
    z_score = "round((revenue - avg_rev) / std_rev, 2) AS z_score"
    spikes = (
        join_lookup(ledger, baselines, ["product"], "inner")
        .filter(rules.REVENUE_SPIKE)
        .selectExpr(KEY, "region", "product", "revenue", *baseline_columns, z_score)
    )
    return repartition_and_sort(spikes, F.desc("z_score"), KEY)


def zero_unit_sales(ledger: DataFrame) -> DataFrame:
    """Return records with positive revenue and zero units sold, unsorted."""
    return ledger.filter(rules.UNITS_ZERO_REVENUE_EXISTS).select(
        *_ID_COLUMNS, "units_sold", "revenue"
    )


def month_totals(records: DataFrame) -> DataFrame:
    """Compute `monthly_reconciliation` without sorting, so it also supports streaming input."""
    totals = records.groupBy("month").agg(
        *signed_totals(), F.expr("count(*) AS transactions")
    )
    return with_margin(totals)


def monthly_reconciliation(ledger: DataFrame, with_count: bool = True) -> DataFrame:
    """Return signed totals and margin per distinct `month`, sorted by month with nulls first."""
    totals = month_totals(ledger).orderBy("month")
    return totals if with_count else totals.drop("transactions")


def product_issue_counts(ledger: DataFrame) -> DataFrame:
    """Return the three fault counts per product, sorted by their sum descending."""
    counts = ledger.groupBy("product").agg(*fault_counts())
    return counts.orderBy(
        F.expr("neg_revenue + cost_exceeds + units_zero").desc(), "product"
    )


def spike_path_disagreement(
    ledger: DataFrame, k: Decimal | float = SPIKE_K
) -> DataFrame:
    """Return spikes flagged by reconciliation but not by the audit, with both z-scores.

    The reverse cannot happen, because the audit uses the larger sample standard deviation.
    """
    baselines = compute_moments(ledger).select(
        "product",
        "revenue_count",
        mean().alias("rev_mean"),
        stddev_from_moments().alias("rev_std"),
        stddev_from_moments(population=True).alias("rev_std_pop"),
        spike_limit(k).alias("audit_limit"),
        spike_limit(k, population=True).alias("spike_limit"),
    )
    return (
        join_lookup(ledger, baselines, ["product"], "inner")
        .filter(f"{rules.REVENUE_SPIKE} AND revenue <= audit_limit")
        .selectExpr(
            KEY,
            "product",
            "revenue",
            "revenue_count",
            "(revenue - rev_mean) / rev_std AS z_sample",
            "(revenue - rev_mean) / rev_std_pop AS z_population",
        )
    )
