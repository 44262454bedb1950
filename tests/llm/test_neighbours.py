"""Test the k-means tree's recall and scores against brute-force nearest-neighbour search."""

from collections import defaultdict
from math import inf, nan

import numpy as np
import pytest

from ledger_audit.llm import neighbours
from ledger_audit.llm.kmeans_tree import KMeansTree
from ledger_audit.llm.neighbours import (
    VectorIndex,
    find_nearest_neighbours,
    select_valid_vectors,
)
from ledger_audit.llm.queries import similar_embeddings
from ledger_audit.sources.tables import create_literal_table
from tests.builders import read_rows
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import with_conflicting_columns


def table(spark, records):
    vectors_df = create_literal_table(
        spark, records, "vec_id long, embedding array<double>"
    )
    return with_conflicting_columns(vectors_df.repartition(3))


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    return centres[rng.integers(40, size=count)] + rng.normal(0, 0.3, (count, 16))


def cosine_similarity(a, b):
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def reference_neighbours(vectors, k=5):
    for query_id in (vec_id for vec_id in vectors if vec_id % 50 == 0):
        scored = sorted(
            (-cosine_similarity(vectors[query_id], v), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        )


def assert_good_recall(actual, vectors):
    exact_pairs = {
        (query_id, vec_id) for query_id, _, vec_id, _ in reference_neighbours(vectors)
    }
    assert len(actual) == len(exact_pairs)
    assert len(
        exact_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(exact_pairs)
    neighbours_by_query = defaultdict(list)
    for query_id, _, vec_id, score in sorted(actual):
        assert score == pytest.approx(
            cosine_similarity(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
        neighbours_by_query[query_id].append((-score, vec_id))
    assert all(ranked == sorted(ranked) for ranked in neighbours_by_query.values())


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = make_clustered_vectors(2000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree(points, leaf_points=20, branching=4)
    leaves = tree.leaves_of(points)
    assert np.bincount(leaves).max() <= 20
    for point, leaf in zip(points[:50], leaves):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf
        assert sorted(visit_order) == list(range(tree.leaves))


def test_recall_on_sample_embeddings(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(medium_dir, "embeddings")
    }
    assert_good_recall(rows(similar_embeddings(spark, medium_dir)), vectors)


def test_calibration_generalizes_to_held_out_queries_with_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(5000).tolist()))
    valid_df = select_valid_vectors(
        table(spark, vectors.items()), "vec_id", "embedding"
    )
    index = VectorIndex.build(valid_df, leaf_rows=32, sample_rows=2000)
    n_probes, recall = index.calibrate(
        valid_df.filter("id % 50 > 0"), 5, 0.95, sample_queries=200
    )
    assert index.leaf_sizes.sum() == len(vectors)
    assert recall >= 0.95
    assert n_probes < index.tree.leaves / 10
    assert_good_recall(
        rows(index.search(valid_df.filter("id % 50 = 0"), 5, n_probes)), vectors
    )


def test_recall_with_small_training_sample(spark):
    vectors = dict(enumerate(make_clustered_vectors(2000).tolist()))
    vectors_df = table(spark, vectors.items())
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), sample_rows=100
    )
    assert_good_recall(rows(result), vectors)


def test_handles_skew_from_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 70)
    monkeypatch.setattr(neighbours, "CELL_QUERIES", 3)
    points = make_clustered_vectors(900).tolist()
    vectors = {i: point if i % 3 else points[0] for i, point in enumerate(points)}
    vectors_df = table(spark, vectors.items())
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), recall=1.0
    )
    assert_rows_equal(result, reference_neighbours(vectors))


def test_edge_case_vectors(spark):
    valid_vectors = {0: [1, 0], -50: [1, 1], 3: [2, 0], 4: [1, 0], 5: [-1, 0]}
    records = [
        *valid_vectors.items(),
        (4, [1, 0]),
        (4, [7, 7]),
        (None, [1, 0]),
        (6, [3]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, nan], [inf, 1], [1, -inf]]
    vectors_df = table(
        spark, records + [(100 + 50 * i, v) for i, v in enumerate(invalid_vectors)]
    )
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), k=9
    )
    assert_rows_equal(result, reference_neighbours({**valid_vectors, 6: [3, 0]}, k=9))


def test_extreme_magnitudes(spark):
    vectors_df = table(spark, [(0, [1e300, 0.0]), (1, [3e-300, 4e-300])])
    assert_rows_equal(
        find_nearest_neighbours(vectors_df, vectors_df),
        [(0, 1, 1, 0.6), (1, 1, 0, 0.6)],
    )


@pytest.mark.parametrize("records", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_without_rows_candidates_or_queries(spark, records):
    vectors_df = table(spark, records)
    assert (
        rows(find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0")))
        == []
    )
