"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and shipped to the tasks; each row is assigned to a leaf and
materialized. A query traverses the tree in best-bin-first order and is scored against the rows of
the leaves it probes. The probe count is calibrated against an exact search on a query sample.

Rows and queries are cogrouped into cells of bounded size on both sides. Adjacent leaves share a
bucket (`shelf`). To handle skew, a bucket with too many rows is salted by `piece`, and one with too
many queries is salted by `turn`.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.llm.arrays import row_and_position_indices
from ledger_audit.llm.kmeans_tree import KMeansTree
from ledger_audit.llm.tasks import sliced_arrow_udf
from ledger_audit.sources.scratch import drop_materialized, materialize
from ledger_audit.sources.tables import create_literal_table

SAMPLE_ROWS = 32_768
CELL_ROWS = 4_096
CELL_QUERIES = 4_096

_QUERIES_AT_ONCE = 256
# Rounding error varies within a matrix product, so candidates this near the cutoff are rescored.
_ROUNDING = 1e-12
_CANDIDATES = "query_id long, vec_id long, leaf int, score double"

_log = logging.getLogger(__name__)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Index `vectors`, calibrate for `recall`, and find the `k` nearest neighbours of each query.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the double-precision cosine
    similarity of the original vectors. Ties go to the smaller id. A row with the query's own id is
    excluded, and a query gets fewer than `k` rows only if no more exist.

    Ids are integers. Rows are skipped if their id is null or their vector is null, empty, zero or
    contains a null or non-finite value. Duplicate ids keep the smallest vector. Shorter vectors are
    zero-padded. Other columns are not read; empty input gives an empty result.

    Eagerly builds the index and materializes it in the shared folder. The tree is fitted on about
    `sample_rows` rows; on a large table, a bigger sample gives smaller leaves and a cheaper search.
    """
    index = VectorIndex.build(
        select_valid_vectors(vectors, id_col, vector_col), sample_rows=sample_rows
    )
    queries = materialize(select_valid_vectors(queries, id_col, vector_col), "queries")
    n_probes, measured_recall = index.calibrate(queries, k, recall)
    _log.info(
        "Recall is %.3f at %d of %d leaves",
        measured_recall,
        n_probes,
        index.tree.leaves,
    )
    return index.search(queries, k, n_probes)


def select_valid_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select `id` and `vector` for finite, non-zero vectors, with one row per non-null id."""
    df = table.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return df.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, the indexed rows with their `leaf`, and the row count of each leaf.

    Input DataFrames must come from `select_valid_vectors`.
    """

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        leaf_rows: int = 64,
        branching: int = 32,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "VectorIndex":
        """Index every row, targeting `leaf_rows` rows per leaf.

        The tree is fitted on a hash-based sample of about `sample_rows` rows, capped at twice that.
        This also bounds the tree size, so leaves grow once the table is large enough.
        """
        vectors = materialize(vectors, "vectors")
        n_rows, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        sample_df = vectors.filter(
            F.pmod(F.xxhash64("id"), F.lit(max(n_rows, 1))) < sample_rows
        )
        sample = _VectorMatrix(
            sample_df.limit(2 * sample_rows).toArrow()["vector"], dimensions or 1
        ).units
        tree = KMeansTree(
            sample, max(8, leaf_rows * len(sample) / max(n_rows, 1)), branching
        )

        def assign_leaves(values: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaves_of(_VectorMatrix(values, tree.dimensions).units)
            )

        leaf = sliced_arrow_udf(assign_leaves, "int")(F.col("vector"))
        rows = materialize(vectors.withColumn("leaf", leaf), "vector-index")
        drop_materialized(vectors)
        leaf_sizes = np.zeros(tree.leaves, np.int64)
        for leaf_id, size in rows.groupBy("leaf").count().collect():
            leaf_sizes[leaf_id] = size
        return cls(tree, rows, leaf_sizes)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 500
    ) -> tuple[int, float]:
        """Increase the probe count until `recall` is met; return it and the measured recall.

        Recall is measured against an exact search of all rows for at most `sample_queries` queries.
        """
        if k < 1 or not 0 <= recall <= 1:
            raise ValueError(
                f"k must be at least 1 and recall from 0 to 1, not {k} and {recall}"
            )
        dimensions = self.tree.dimensions
        sample = queries.orderBy(F.xxhash64("id"), "id").limit(sample_queries).toArrow()

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_top_k(
                    pa.table(batch), sample, k, dimensions
                ).to_batches()

        ground_truth = _rank_top_k(
            self.rows.mapInArrow(search_exact, _CANDIDATES), k
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        unit_vectors = _VectorMatrix(sample["vector"], dimensions).units
        probes_needed = np.zeros(len(ground_truth))
        for query_id, unit_vector in zip(sample["id"].to_pylist(), unit_vectors):
            leaf_ranks = np.argsort(list(self.tree.best_bins(unit_vector))) + 1
            probes_needed[query_ids == query_id] = leaf_ranks[
                leaves[query_ids == query_id]
            ]

        def recall_at(n_probes: int) -> float:
            return (
                float(np.mean(probes_needed <= n_probes)) if len(ground_truth) else 1.0
            )

        n_probes = 1
        while recall_at(n_probes) < recall:
            n_probes = min(n_probes + n_probes // 16 + 1, self.tree.leaves)
        return n_probes, recall_at(n_probes)

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Find each query's `k` nearest rows in its first `n_probes` leaves, or more if needed."""
        tree, dimensions = self.tree, self.tree.dimensions
        leaf_buckets = _assign_leaf_buckets(self.leaf_sizes)
        routes = materialize(self._routed(queries, leaf_buckets, k, n_probes), "routes")
        probes = routes.select("id", "vector", F.inline("route"))

        query_counts = dict(probes.groupBy("shelf").count().collect())
        bucket_sizes = (
            np.bincount(leaf_buckets, self.leaf_sizes).astype(np.int64).tolist()
        )
        salt_counts = {
            bucket: (
                bucket,
                -(-bucket_sizes[bucket] // CELL_ROWS),
                -(-count // CELL_QUERIES),
            )
            for bucket, count in query_counts.items()
        }
        leaf_salts = [
            (leaf, *salt_counts[bucket])
            for leaf, bucket in enumerate(leaf_buckets)
            if bucket in salt_counts
        ]
        spark = queries.sparkSession
        salt_schema = "shelf int, pieces int, turns int"
        leaf_salts_df = create_literal_table(
            spark, leaf_salts, f"leaf int, {salt_schema}"
        )
        # Safe to broadcast: neither lookup table has more rows than the tree has leaves.
        rows = self.rows.join(F.broadcast(leaf_salts_df), "leaf")
        probes = probes.join(
            F.broadcast(create_literal_table(spark, salt_counts.values(), salt_schema)),
            "shelf",
        )

        def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
            """Salt by id hash, replicate rows for every `replica_col` value, and group by cell."""
            return (
                df.withColumn(salt_col, F.pmod(F.hash("id"), f"{salt_col}s"))
                .withColumn(
                    replica_col,
                    F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
                )
                .drop("pieces", "turns")
                .groupBy("shelf", "piece", "turn")
            )

        def search_cell(cell_rows: pa.Table, cell_queries: pa.Table) -> pa.Table:
            return _search_top_k(cell_rows, cell_queries, k, dimensions)

        cells = salt_and_group(rows, "piece", "turn").cogroup(
            salt_and_group(probes, "turn", "piece")
        )
        neighbours = _rank_top_k(cells.applyInArrow(search_cell, _CANDIDATES), k)
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def _routed(
        self, queries: DataFrame, leaf_buckets: list[int], k: int, n_probes: int
    ) -> DataFrame:
        """Add `route`: the leaves that each query probes, grouped by bucket."""
        tree = self.tree
        leaf_sizes = self.leaf_sizes.tolist()

        def route_query(unit_vector: np.ndarray) -> list[tuple[int, list[int]]]:
            leaves_by_bucket, n_candidates = {}, 0
            for probe_index, leaf in enumerate(tree.best_bins(unit_vector)):
                if probe_index >= n_probes and n_candidates > k:
                    break
                if leaf_sizes[leaf]:
                    leaves_by_bucket.setdefault(leaf_buckets[leaf], []).append(leaf)
                    n_candidates += leaf_sizes[leaf]
            return list(leaves_by_bucket.items())

        def route_slice(values: pa.Array) -> list:
            return [
                route_query(vector)
                for vector in _VectorMatrix(values, tree.dimensions).units
            ]

        result_type = "array<struct<shelf: int, leaves: array<int>>>"
        route_udf = sliced_arrow_udf(
            route_slice, result_type, _QUERIES_AT_ONCE * tree.dimensions
        )
        # Queries are small but compute-heavy; partitioning by file size would give too few tasks.
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return queries.repartition(n_partitions, "id").withColumn(
            "route", route_udf(F.col("vector"))
        )


class _VectorMatrix:
    """An array column as a matrix with `dimensions` columns, plus the untruncated row norms."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, dimensions: int):
        lengths = pc.list_value_length(column).to_numpy()
        values = np.zeros((len(column), lengths.max(initial=dimensions)))
        values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.values = values[:, :dimensions]
        self.norms = np.sqrt((values * values).sum(axis=1))
        self.units = self.values / self.norms[:, None]


def _assign_leaf_buckets(leaf_sizes: np.ndarray) -> list[int]:
    """Map consecutive leaves to buckets of at most `CELL_ROWS` rows; a larger leaf gets its own."""
    leaf_buckets, bucket, bucket_size = [], 0, 0
    for leaf_size in leaf_sizes.tolist():
        if bucket_size + leaf_size > CELL_ROWS:
            bucket, bucket_size = bucket + 1, 0
        bucket_size += leaf_size
        leaf_buckets.append(bucket)
    return leaf_buckets


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {k}"
    )


def _first_n_per_group_mask(groups: np.ndarray, count: int) -> np.ndarray:
    """Return a mask selecting the first `count` entries per group; `groups` must be sorted."""
    return row_and_position_indices(np.bincount(groups))[1] < count


def _search_top_k(
    rows: pa.Table, queries: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Find each query's `k` nearest rows, restricted to its `leaves` if that column is present."""
    # Among duplicate vectors, only the k + 1 smallest ids matter (one may be the query's own).
    rows = rows.sort_by("id")
    group_ids = np.unique(
        _VectorMatrix(rows["vector"], dimensions).values, axis=0, return_inverse=True
    )[1]
    group_order = np.argsort(group_ids, kind="stable")
    rows = rows.take(
        group_order[_first_n_per_group_mask(group_ids[group_order], k + 1)]
    ).sort_by("leaf")
    ids = rows["id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    row_matrix = _VectorMatrix(rows["vector"], dimensions)

    results = []
    for start in range(0, max(len(queries), 1), _QUERIES_AT_ONCE):
        batch = queries.slice(start, _QUERIES_AT_ONCE)
        query_matrix = _VectorMatrix(batch["vector"], dimensions)
        query_ids = batch["id"].to_numpy()
        if "leaves" in batch.column_names:
            approx_scores = _score_probed_leaves(
                query_matrix.units, batch["leaves"], row_matrix.units, leaves
            )
        else:
            approx_scores = query_matrix.units @ row_matrix.units.T
        approx_scores[query_ids[:, None] == ids] = -np.inf
        cutoff = (
            np.partition(approx_scores, -k)[:, -k, None] if len(ids) > k else -np.inf
        )
        query_idx, row_idx = np.nonzero(
            (approx_scores >= cutoff - _ROUNDING) & np.isfinite(approx_scores)
        )

        scores = np.zeros(len(query_idx))
        for offset in range(0, len(query_idx), CELL_ROWS):
            q = query_idx[offset : offset + CELL_ROWS]
            r = row_idx[offset : offset + CELL_ROWS]
            dot_products = (query_matrix.values[q] * row_matrix.values[r]).sum(axis=1)
            scores[offset : offset + CELL_ROWS] = dot_products / (
                query_matrix.norms[q] * row_matrix.norms[r]
            )
        top_k = np.lexsort((ids[row_idx], -scores, query_idx))[
            _first_n_per_group_mask(query_idx, k)
        ]
        columns = (
            query_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            leaves[row_idx[top_k]],
            scores[top_k],
        )
        results.append(pa.table(columns, names=["query_id", "vec_id", "leaf", "score"]))
    return pa.concat_tables(results)


def _score_probed_leaves(
    queries: np.ndarray,
    probed_leaves: pa.ChunkedArray,
    rows: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Compute cosine similarities between each query and the rows in its probed leaves.

    All other pairs score `-inf`. `rows` must be sorted by leaf.
    """
    query_idx, _ = row_and_position_indices(
        pc.list_value_length(probed_leaves).to_numpy()
    )
    probed_leaf_ids = pc.list_flatten(probed_leaves).to_numpy()
    scores = np.full((len(queries), len(rows)), -np.inf)
    for leaf, start, size in zip(
        *np.unique(leaves, return_index=True, return_counts=True)
    ):
        leaf_query_idx = query_idx[probed_leaf_ids == leaf]
        scores[leaf_query_idx, start : start + size] = (
            queries[leaf_query_idx] @ rows[start : start + size].T
        )
    return scores
