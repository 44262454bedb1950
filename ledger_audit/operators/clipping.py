"""Sigma clipping: remove spikes and recompute the threshold until no spikes remain.

A naive implementation scans the data once per iteration, and heavy tails need dozens. However, a
product's remaining records are always those with revenue up to some cutoff, so one cumulative sum
gives the threshold for every possible cutoff. Removing a spike lowers both the mean and the
standard deviation, so clipping converges at the highest amount within its own threshold. All
higher amounts are removed, and a descending scan assigns each to its iteration.
"""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.operators.baselines import (
    MOMENTS,
    SPIKE_K,
    stddev_from_moments,
    mean,
    moment_aggregates,
    spike_limit,
)
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.medians import log_bucket
from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.operators.spikes import IS_BASELINE_ELIGIBLE, compute_group_moments
from ledger_audit.schema import KEY
from ledger_audit.sources.scratch import materialize

AMOUNTS_PER_BLOCK = 100_000

# Scan a block in descending order. The first amount within the current limit is the maximum
# of the next iteration.
_WALK = """aggregate(tops, iterations, (done, top) ->
    if(top.revenue > try_element_at(done, -1).spike_limit, done, array_append(done, top)))"""


def sigma_clipped_spikes(ledger: DataFrame, k: Decimal | float = SPIKE_K) -> DataFrame:
    """Return each clipped record with the iteration and threshold that removed it.

    The first iteration is identical to the audit's spike rule.
    """
    if k < 1:
        raise ValueError(
            "Clipping needs k >= 1, or removing a spike can raise the threshold"
        )
    candidates = _find_spike_candidates(ledger, k)
    clipped_blocks = _chunk_clipped_amounts(_compute_thresholds(candidates, k))
    iterations_passed = "size(filter(iterations, top -> revenue <= top.spike_limit))"
    return (
        join_lookup(
            candidates, _compute_iterations(clipped_blocks), ["product"], "inner"
        )
        .filter("revenue > element_at(iterations, -1).spike_limit")
        .withColumn("round_no", F.expr(f"{iterations_passed} + 1"))
        .selectExpr(
            KEY,
            "product",
            "revenue",
            "round_no",
            "iterations[round_no - 1].threshold AS threshold",
        )
    )


def _find_spike_candidates(ledger: DataFrame, k: Decimal | float) -> DataFrame:
    """Return each product's upper tail, with the moments of its other records in `rest`.

    A coarse histogram finds a high amount that is within its own threshold. Clipping never goes
    below that amount, so the bulk of the records do not need to be sorted.
    """
    bucket_window = Window.partitionBy("product").orderBy("band")
    cumulative = compute_group_moments(
        ledger, ["product", log_bucket("revenue")]
    ).withColumns({name: F.sum(name).over(bucket_window) for name in MOMENTS})
    inlier_moments = (
        cumulative.filter(
            F.coalesce(F.col("top_revenue") <= spike_limit(k), F.lit(True))
        )
        .groupBy("product")
        .agg(F.max(F.struct("top_revenue", *MOMENTS)).alias("rest"))
    )
    eligible = ledger.filter(IS_BASELINE_ELIGIBLE).select(KEY, "product", "revenue")
    joined = join_lookup(eligible, inlier_moments, ["product"])
    return materialize(
        joined.filter("rest IS NULL OR revenue > rest.top_revenue"), "suspects"
    )


def _compute_thresholds(candidates: DataFrame, k: Decimal | float) -> DataFrame:
    """Compute the product's threshold at each distinct amount, excluding all higher amounts."""
    amounts = candidates.groupBy("product", "revenue", "rest").agg(*moment_aggregates())
    prefix_sums = {"position": "1", **{f"lower_{name}": name for name in MOMENTS}}
    cumulative_moments = {
        name: F.expr(f"coalesce(rest.{name}, 0) + lower_{name} + {name}")
        for name in MOMENTS
    }
    thresholds = (
        scan_in_order(amounts, "product", ["revenue"], sums_before=prefix_sums)
        .withColumns(cumulative_moments)
        .select(
            "product",
            "position",
            "revenue",
            spike_limit(k).alias("spike_limit"),
            (mean() + float(k) * stddev_from_moments()).alias("threshold"),
        )
    )
    return materialize(thresholds, "thresholds")


def _chunk_clipped_amounts(thresholds: DataFrame) -> DataFrame:
    """Group the clipped amounts into blocks of bounded size, each sorted in descending order."""
    is_inlier = "spike_limit IS NULL OR revenue <= spike_limit"
    cutoffs = thresholds.groupBy("product").agg(
        F.expr(f"max(if({is_inlier}, position, -1)) AS last_kept")
    )
    amount_struct = "struct(revenue, spike_limit, threshold)"
    blocks = (
        join_lookup(thresholds, cutoffs, ["product"], "inner")
        .filter("position > last_kept")
        .groupBy(
            "product",
            F.expr(f"(position - last_kept - 1) div {AMOUNTS_PER_BLOCK} AS block"),
        )
        .agg(
            F.expr("min(revenue) AS lowest"),
            F.expr(f"sort_array(collect_list({amount_struct}), false) AS tops"),
        )
    )
    return materialize(blocks, "blocks")


def _compute_iterations(blocks: DataFrame) -> DataFrame:
    """Compute each product's `iterations`, an array of decreasing limits and thresholds.

    Each pass scans one block per unfinished product, then skips to the block containing the latest
    limit. One pass is enough unless a product has several blocks, and the number of passes never
    exceeds the number of iterations.
    """
    empty_array = F.array().cast(blocks.schema["tops"].dataType)
    pending = blocks.groupBy("product").agg(
        F.expr("max(block) AS block"), empty_array.alias("iterations")
    )
    pass_results = []
    while True:
        scanned = blocks.join(pending, ["product", "block"])
        scanned = materialize(
            scanned.selectExpr("product", "block", f"{_WALK} iterations"), "walk"
        )
        pass_results.append(scanned)
        unfinished = scanned.filter("block > 0").drop("block")
        if unfinished.isEmpty():
            break
        pending = (
            join_lookup(blocks.drop("tops"), unfinished, ["product"], "inner")
            .filter("lowest <= element_at(iterations, -1).spike_limit")
            .groupBy("product")
            .agg(
                F.expr("max(block) AS block"), F.expr("first(iterations) AS iterations")
            )
        )
    final_iterations = F.expr("max_by(iterations, size(iterations)) AS iterations")
    return (
        reduce(DataFrame.union, pass_results).groupBy("product").agg(final_iterations)
    )
