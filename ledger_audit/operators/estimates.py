"""Approximate statistics with known error, computed from bounded-size sketches or samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.preparation import DEFAULT_SEED
from ledger_audit.operators.rules import DEFAULT_POLICY, FAULTY, Policy
from ledger_audit.operators.spikes import IS_BASELINE_ELIGIBLE
from ledger_audit.schema import KEY


def revenue_quantiles(
    ledger: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate revenue quantiles per product, with relative rank error of about 1 / `accuracy`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        ledger.filter(IS_BASELINE_ELIGIBLE)
        .groupBy("product")
        .agg(
            F.expr("count(*) AS revenue_count"),
            F.percentile_approx("revenue", probabilities, accuracy).alias(
                "revenue_quantile"
            ),
            F.lit(list(percentiles)).alias("pct"),
        )
        .selectExpr(
            "product", "revenue_count", "inline(arrays_zip(pct, revenue_quantile))"
        )
        .select("product", "pct", "revenue_count", "revenue_quantile")
    )


def affected_segments(audited: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate the number of products and (region, product, channel) segments with anomalies.

    Returns one row per month and an overall row that merges the monthly sketches. The HyperLogLog
    sketches have a relative standard error of about 1 / sqrt(2 ^ `lg_config_k`).
    """
    # xxhash64 skips nulls, so include a null indicator for each column in the segment hash.
    segment_sql = ", ".join(
        f"{name}, {name} IS NULL" for name in ("region", "product", "channel")
    )
    product_hash = "if(product IS NULL, NULL, xxhash64(product))"
    monthly = (
        audited.filter("is_anomaly")
        .groupBy("month")
        .agg(
            F.expr("count(*) AS anomalies"),
            F.expr(f"hll_sketch_agg({product_hash}, {lg_config_k}) AS products"),
            F.expr(
                f"hll_sketch_agg(xxhash64({segment_sql}), {lg_config_k}) AS segments"
            ),
        )
    )
    overall = monthly.selectExpr(
        "true AS all_months",
        "CAST(NULL AS string) AS month",
        "coalesce(sum(anomalies), 0) AS anomalies",
        "hll_union_agg(products) AS products",
        "hll_union_agg(segments) AS segments",
    )
    sketches = monthly.selectExpr("false AS all_months", "*").unionByName(overall)
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in ("products", "segments")}
    )


def top_issue_products(ledger: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return products that account for at least `min_share` of faulty records with a product.

    A frequent-items sketch finds candidates with no false negatives and no shuffle by product.
    A second pass counts each candidate exactly and groups all other products together.
    """
    faulty = ledger.filter(f"{FAULTY} AND product IS NOT NULL").select("product")
    # The sketch holds at most 2 / `min_share` products, regardless of product cardinality.
    candidates = faulty.freqItems(["product"], min_share / 2).selectExpr(
        "explode(product_freqItems) AS candidate"
    )
    counts = (
        faulty.join(F.broadcast(candidates), F.expr("product = candidate"), "left")
        .groupBy(F.expr("candidate AS product"))
        .agg(F.expr("count(*) AS estimated_records"))
    )
    return (
        counts.selectExpr(
            "sum(estimated_records) AS all_faulty", "collect_list(struct(*)) AS rows"
        )
        .selectExpr("all_faulty", "inline(rows)")
        .filter(
            f"product IS NOT NULL AND estimated_records >= {min_share}BD * all_faulty"
        )
        .drop("all_faulty")
    )


def sampled_issue_counts(
    ledger: DataFrame,
    num_buckets: int = 10,
    seed: int = DEFAULT_SEED,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate each rule's hit count and its standard error from a 1 / `num_buckets` sample.

    Records are sampled by hashing the seed and record id, so the sample is independent of
    partitioning. The spike rule is excluded because its baselines require a full scan.
    """
    sample = ledger.filter(f"pmod(xxhash64({seed}, {KEY}), {num_buckets}) = 0")
    hit_count_exprs = [
        f"count_if({rule.condition}) AS {rule.name}"
        for rule in policy.rules
        if rule.name != "revenue_spike"
    ]
    return (
        sample.selectExpr(*hit_count_exprs)
        .unpivot([], None, "rule_name", "sample_hits")
        .selectExpr(
            "*",
            f"{num_buckets} * sample_hits AS estimated_hits",
            f"sqrt({num_buckets * (num_buckets - 1)} * sample_hits) AS standard_error",
        )
    )
