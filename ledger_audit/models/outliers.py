"""Unsupervised outlier scoring for ledger records.

Implements the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each feature is
binned, and the score sums the rarity of each bin relative to that feature's most frequent bin.
Fitting takes a single count aggregation over the ledger, and scoring needs no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.lookup import join_lookup, join_lookups
from ledger_audit.schema import KEY
from ledger_audit.sources.scratch import materialize


def _magnitude_bin_sql(expr: str) -> str:
    """Build SQL for equal-width bins on a log scale that supports zero and negative values."""
    return f"rint(2 * asinh({expr}))"


def _ratio_bin_sql(numerator: str, denominator: str) -> str:
    return f"rint(10 * asinh(try_divide(double({numerator}), double({denominator}))))"


# Maps each feature to its peer group key (NULL for the whole ledger) and its bin expression.
OUTLIER_FEATURES = {
    "price_fit": ("NULL", _ratio_bin_sql("revenue", "units_sold * unit_price")),
    "cost_share": ("NULL", _ratio_bin_sql("cost", "revenue")),
    "profit_fit": ("NULL", _ratio_bin_sql("cost + profit", "revenue")),
    "units": ("NULL", _magnitude_bin_sql("units_sold")),
    "region": ("NULL", "region"),
    "price": ("product", _magnitude_bin_sql("unit_price")),
    "revenue": ("product", _magnitude_bin_sql("revenue")),
}


def score_outliers(ledger: DataFrame) -> DataFrame:
    """Return each record's `outlier_score`, which is 0 if all features are in their modal bin."""
    # Hash peer groups and bins so that one table can hold the histograms of all features.
    bins = {
        name: f"xxhash64({peer_key}, {expr})"
        for name, (peer_key, expr) in OUTLIER_FEATURES.items()
    }
    bin_structs = ", ".join(
        f"struct('{name}' AS aspect, xxhash64({peer_key}) AS peers, {bins[name]} AS bin)"
        for name, (peer_key, _) in OUTLIER_FEATURES.items()
    )
    bin_scores = _score_bin_rarity(ledger.selectExpr(f"inline(array({bin_structs}))"))

    binned = ledger.selectExpr(
        KEY, *(f"{expr} AS {name}_bin" for name, expr in bins.items())
    )
    lookups = []
    for name in OUTLIER_FEATURES:
        feature_scores = bin_scores.filter(F.col("aspect") == name).select(
            "bin", "rarity"
        )
        lookups.append((feature_scores.toDF(f"{name}_bin", name), [f"{name}_bin"]))
    return join_lookups(binned, lookups).selectExpr(
        KEY, " + ".join(OUTLIER_FEATURES) + " AS outlier_score"
    )


def _score_bin_rarity(bin_assignments: DataFrame) -> DataFrame:
    """Score each bin as ln(peak count / bin count) within its feature and peer group."""
    histogram_keys = ["aspect", "peers"]
    counts = materialize(
        bin_assignments.groupBy(*histogram_keys, "bin").count(), "histograms"
    )
    peaks = counts.groupBy(*histogram_keys).agg(F.expr("max(count) AS peak"))
    joined = join_lookup(counts, peaks, histogram_keys)
    return materialize(
        joined.selectExpr("aspect", "bin", "ln(peak / count) AS rarity"), "bins"
    )
