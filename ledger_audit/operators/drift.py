"""Detect products whose new revenue distribution has drifted from their baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.baselines import compute_moments, spike_limit
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.operators.rules import REVENUE_SPIKE
from ledger_audit.operators.spikes import IS_BASELINE_ELIGIBLE
from ledger_audit.sources.scratch import materialize

# Coefficient of the two-sample Kolmogorov-Smirnov test at the 1% significance level.
CRITICAL_COEFFICIENT = 1.628


def baseline_drift(ledger: DataFrame, postings: DataFrame) -> DataFrame:
    """Run a Kolmogorov-Smirnov test between each product's old and new revenues.

    Returns the KS `distance`, a `drifted` flag, and each sample's revenue and spike counts, with
    spikes measured against the ledger's baseline. The distance is null if either sample is empty.
    `postings` must not contain redelivered records.
    """
    old = ledger.filter(IS_BASELINE_ELIGIBLE).selectExpr(
        "product", "revenue", "1 AS old", "0 AS new"
    )
    new = postings.filter(IS_BASELINE_ELIGIBLE).selectExpr(
        "product", "revenue", "0 AS old", "1 AS new"
    )
    counts = old.union(new).groupBy("product", "revenue")
    counts = materialize(
        counts.agg(F.expr("sum(old) old"), F.expr("sum(new) new")), "amounts"
    )

    spike_limits = compute_moments(ledger).select(
        "product", spike_limit().alias("spike_limit")
    )
    sample_sizes = counts.groupBy("product").agg(
        F.expr("sum(old) AS old_count"),
        F.expr("sum(new) AS new_count"),
        F.expr("count(*) amounts"),
    )
    running_sums = {"old_below": "old", "new_below": "new"}
    cumulative_counts = join_lookup(
        scan_in_order(counts, "product", ["revenue"], sums_before=running_sums),
        sample_sizes.join(spike_limits, "product", "left"),
        ["product"],
        frequency="amounts",
    )

    # Cross-multiply the two empirical CDFs to compare them as exact integers.
    cdf_diff = (
        "abs((old_below + old) * 1BD * new_count - (new_below + new) * 1BD * old_count)"
    )
    threshold = f"{CRITICAL_COEFFICIENT}D * sqrt(try_divide(1, old_count) + try_divide(1, new_count))"
    return (
        cumulative_counts.groupBy("product", "old_count", "new_count")
        .agg(
            F.expr(
                f"try_divide(double(max({cdf_diff})), double(old_count) * new_count) AS distance"
            ),
            F.expr(f"sum(if({REVENUE_SPIKE}, old, 0)) AS old_spikes"),
            F.expr(f"sum(if({REVENUE_SPIKE}, new, 0)) AS new_spikes"),
        )
        .selectExpr(
            "product",
            "old_count",
            "new_count",
            "distance",
            f"(distance > {threshold}) IS TRUE AS drifted",
            "old_spikes",
            "new_spikes",
        )
    )
