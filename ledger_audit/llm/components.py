"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.lookup import join_lookup
from ledger_audit.sources.scratch import drop_materialized, materialize, scratch_scope


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-isolated `node` of the edges `(a, b)` with its component's minimum as `root`.

    The edge count never grows, and the number of iterations is polylogarithmic even for a path
    graph. Neighbours are aggregated rather than collected, so there is no limit on node degree.
    Each iteration is materialized to shared scratch storage and dropped once the next completes.
    """
    ordered = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(ordered.filter("high <> low").distinct(), "links")
    while True:
        with scratch_scope(pairs.sparkSession) as retain:
            endpoints = edges.select(
                F.explode(F.array("high", "low")).alias("node"), "low"
            )
            nodes = endpoints.groupBy("node").agg(
                F.expr("min(low) root"), F.expr("count(*) degree")
            )
            nodes = materialize(nodes, "nodes")
            if nodes.filter("root < node AND degree > 1").isEmpty():
                return retain(nodes).drop("degree")
            large_star_edges = materialize(
                _large_star(edges, nodes.drop("degree")), "links"
            )
            next_edges = retain(
                materialize(_small_star(large_star_edges).distinct(), "links")
            )
        drop_materialized(edges)
        edges = next_edges


def _large_star(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(
        edges, roots.withColumnRenamed("node", "low"), ["low"], "inner"
    )
    return joined.select("high", F.col("root").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("root"))
    joined = join_lookup(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr("IF(low = root, high, low) AS high", "root AS low")
