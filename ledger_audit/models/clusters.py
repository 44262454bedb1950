"""Cluster similar anomalies so that likely root causes can be investigated one at a time."""

from collections import defaultdict

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.models.evidence import PRICE_FIT_LABELS, with_features
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.schema import KEY
from ledger_audit.sources.scratch import materialize
from ledger_audit.sources.tables import create_literal_table

_ASSIGNMENTS_SCHEMA = (
    "pattern bigint, cluster_id int, cluster_records bigint, cluster_profile string"
)


def cluster_anomalies(
    audited_df: DataFrame,
    n_clusters: int = 10,
    policy: Policy = DEFAULT_POLICY,
    seed: int = 0,
) -> DataFrame:
    """Return each anomaly with its cluster ID (from 1, largest first), size and profile.

    Each record is described by binary flags for its rule violations and inconsistent values. These
    allow about 4,000 distinct patterns regardless of ledger size, so k-means runs on one weighted
    row per pattern. `cluster_profile` lists the flags set on at least half of a cluster's records.
    """
    flags = {name.replace("_", " "): name for name in policy.rule_names}
    flags |= {
        label: f"price_fit = {value}" for value, label in PRICE_FIT_LABELS.items()
    }
    flags |= {"stale profit": "profit_fit = 1", "returned units": "units_sign = -1"}
    pattern = " + ".join(
        f"if({condition}, {2**n}L, 0)" for n, condition in enumerate(flags.values())
    )
    anomalies = with_features(audited_df.filter("is_anomaly")).selectExpr(
        KEY, "revenue", "anomaly_score", "severity", f"{pattern} AS pattern"
    )
    anomalies = materialize(anomalies, "anomalies")
    counts = dict(anomalies.groupBy("pattern").count().collect())

    clusters = _cluster_patterns(
        audited_df.sparkSession, counts, len(flags), n_clusters, seed
    )
    sizes = [sum(counts[pattern] for pattern in cluster) for cluster in clusters]
    assignments = []
    for cluster_id, (size, cluster) in enumerate(
        sorted(zip(sizes, clusters), reverse=True), start=1
    ):
        common_flags = (
            flag
            for bit, flag in enumerate(flags)
            if 2 * sum(counts[pattern] for pattern in cluster if pattern >> bit & 1)
            >= size
        )
        profile = ", ".join(common_flags)
        assignments += [(pattern, cluster_id, size, profile) for pattern in cluster]
    lookup = create_literal_table(
        audited_df.sparkSession, assignments, _ASSIGNMENTS_SCHEMA
    )
    return join_lookup(anomalies, lookup, ["pattern"]).drop("pattern")


def _cluster_patterns(
    spark: SparkSession, counts: dict[int, int], n_bits: int, n_clusters: int, seed: int
) -> list[list[int]]:
    """Cluster flag bitmasks with k-means, weighted by record count."""
    if len(counts) <= n_clusters:
        return [[pattern] for pattern in counts]
    # Sort so that the same seed gives the same clusters regardless of input partitioning.
    points = create_literal_table(
        spark, sorted(counts.items()), "pattern bigint, records bigint"
    )
    flag_array = F.expr(
        f"transform(sequence(0, {n_bits - 1}), bit -> double(bit_get(pattern, bit)))"
    )
    points = points.withColumn("features", array_to_vector(flag_array))
    model = KMeans(k=n_clusters, weightCol="records", seed=seed).fit(points)
    clusters = defaultdict(list)
    for pattern, cluster_id in (
        model.transform(points).select("pattern", "prediction").collect()
    ):
        clusters[cluster_id].append(pattern)
    return list(clusters.values())
