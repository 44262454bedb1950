"""Spike detection with alternatives to the audit baseline: trailing, per-segment and median."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.functions.months import month_to_index
from ledger_audit.operators.baselines import (
    MOMENTS,
    SPIKE_K,
    stddev_from_moments,
    mean,
    merge_moments,
    moment_aggregates,
    spike_limit,
)
from ledger_audit.operators.lookup import fits_broadcast, join_lookup
from ledger_audit.operators.medians import group_medians
from ledger_audit.operators.rules import REVENUE_SPIKE
from ledger_audit.schema import KEY
from ledger_audit.sources.scratch import materialize

IS_BASELINE_ELIGIBLE = "product IS NOT NULL AND revenue IS NOT NULL"
# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
MAD_SCALE = Decimal("1.4826")


def compute_group_moments(
    records: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Compute moments and `top_revenue` per group, skipping rows with a null product or revenue."""
    return (
        records.filter(IS_BASELINE_ELIGIBLE)
        .groupBy(*keys)
        .agg(*moment_aggregates(), F.expr("max(revenue) AS top_revenue"))
    )


def filter_spikes(
    records: DataFrame,
    group_moments: DataFrame,
    keys: Sequence[str],
    k: Decimal | float = SPIKE_K,
) -> DataFrame:
    """Return records that are spikes relative to their group's moments, with baseline columns.

    Only groups whose `top_revenue` is a spike are joined back, which keeps the lookup table small.
    """
    baselines = group_moments.withColumns(
        {
            "baseline_count": F.col("revenue_count"),
            "rev_mean": mean(),
            "rev_std": stddev_from_moments(),
            "spike_limit": spike_limit(k),
        }
    )
    spike_groups = baselines.filter("top_revenue > spike_limit").drop(
        "top_revenue", *MOMENTS
    )
    return join_lookup(
        records.filter(IS_BASELINE_ELIGIBLE), spike_groups, keys, "inner"
    ).filter(REVENUE_SPIKE)


def detect_trailing_spikes(
    ledger: DataFrame, lookback_months: int = 6, k: Decimal | float = SPIKE_K
) -> DataFrame:
    """Detect spikes against each product's preceding calendar months.

    Records from later months cannot change the baseline.
    """
    keys = ["product", "month"]
    monthly_moments = compute_group_moments(ledger, keys).withColumn(
        "number", month_to_index()
    )
    # Aggregation leaves one row per product and calendar month, which bounds the window size.
    trailing_window = (
        Window.partitionBy("product")
        .orderBy("number")
        .rangeBetween(-lookback_months, -1)
    )
    trailing_moments = monthly_moments.filter("number IS NOT NULL").select(
        *keys,
        "top_revenue",
        *(F.sum(name).over(trailing_window).alias(name) for name in MOMENTS),
    )
    return filter_spikes(ledger, trailing_moments, keys, k).select(
        KEY, "month", "product", "revenue", "baseline_count", "rev_mean", "rev_std"
    )


def segment_spikes(
    ledger: DataFrame, min_records: int = 11, k: Decimal | float = SPIKE_K
) -> DataFrame:
    """Detect spikes per product, region and channel; small segments use the product baseline.

    At three standard deviations, 11 is the smallest sample size that can contain a spike.
    """
    keys = ["product", "region", "channel"]
    segment_moments = materialize(compute_group_moments(ledger, keys), "segments")
    product_moments = segment_moments.groupBy("product").agg(*merge_moments())
    product_moments = product_moments.withColumnsRenamed(
        {name: f"product_{name}" for name in MOMENTS}
    )
    has_min_records = f"revenue_count >= {min_records}"
    baseline_moments = join_lookup(
        segment_moments, product_moments, ["product"]
    ).selectExpr(
        *keys,
        "top_revenue",
        f"if({has_min_records}, 'segment', 'product') AS baseline_level",
        *(
            f"if({has_min_records}, {name}, product_{name}) AS {name}"
            for name in MOMENTS
        ),
    )
    return filter_spikes(ledger, baseline_moments, keys, k).select(
        KEY, *keys, "revenue", "baseline_level", "rev_mean", "rev_std"
    )


def robust_spikes(ledger: DataFrame, k: Decimal | float = SPIKE_K) -> DataFrame:
    """Detect spikes using each product's exact median and median absolute deviation (MAD).

    Both statistics are robust, so outliers cannot mask each other. A product with a MAD of 0 has
    no spikes. Both are computed from one materialized frequency table of revenues per product.
    """
    records = ledger.filter(IS_BASELINE_ELIGIBLE)
    revenue_counts = records.groupBy("product", "revenue").agg(
        F.expr("count(*) AS copies")
    )
    revenue_counts = materialize(revenue_counts, "revenues")
    medians = materialize(
        group_medians(revenue_counts, "product", "revenue", "rev_median"), "medians"
    )
    counts_with_median = join_lookup(
        revenue_counts, medians, ["product"], frequency="size"
    )
    abs_deviations = counts_with_median.selectExpr(
        "product", "abs(revenue - rev_median) AS distance", "copies"
    )
    if not fits_broadcast(medians):
        abs_deviations = materialize(abs_deviations, "distances")
    product_mads = group_medians(abs_deviations, "product", "distance", "rev_mad")
    baselines = medians.join(product_mads.drop("size"), "product")
    return (
        join_lookup(records, baselines, ["product"], "inner", frequency="size")
        .filter("rev_mad > 0")
        .withColumn("lead", F.expr("revenue - rev_median"))
        .filter(f"lead > {Decimal(str(k)) * MAD_SCALE}BD * rev_mad")
        .selectExpr(
            KEY,
            "product",
            "revenue",
            "double(rev_median) AS rev_median",
            "double(rev_mad) AS rev_mad",
            f"double(lead) / double({MAD_SCALE}BD * rev_mad) AS robust_z",
        )
    )
