"""Test SimHash fingerprints, Golay keys and connected components against an all-pairs reference."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledger_audit.llm import golay, simhash
from ledger_audit.llm.components import connected_components
from ledger_audit.llm.queries import near_duplicate_groups, read
from ledger_audit.sources.tables import create_literal_table
from tests.builders import read_rows
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import make_documents, edge_case_rows


def signed(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_distance(values, distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_clusters(records):
    fingerprints = [(n, reference_fingerprint(text)) for n, text in records]
    values = {value for _, value in fingerprints}
    components = reference_components(values, pairs_within_hamming_distance(values, 2))
    for n, value in fingerprints:
        yield n, value, min(
            m
            for m, other in fingerprints
            if other in components[value] and m is not None
        )


def test_every_word_decodes_within_three_bits_and_has_one_or_six_nearby_codewords():
    codewords = golay.nearest_codeword(np.arange(1 << 23))
    assert (np.bincount(codewords) == 2048).all()
    assert np.bitwise_count(np.flatnonzero(codewords == 0)).max() == 3
    words = np.random.default_rng(0).integers(1 << 23, size=2000)
    for word, nearby in zip(words, golay.nearby_codewords(words, 23)):
        expected = {codewords[word ^ mask] for mask in (0, *(1 << np.arange(23)))}
        assert set(nearby) - {4096} == expected
        assert len(expected) in (1, 6)


@pytest.mark.parametrize("seed", range(6))
def test_all_fingerprints_within_two_bits_share_a_key(seed):
    base = random.Random(seed).getrandbits(64) if seed else 0
    masks = [0, *(1 << a | 1 << b for a in range(64) for b in range(a + 1))]
    keys, bounds = golay.fuzzy_keys(np.array([signed(base ^ mask) for mask in masks]))
    base_keys, *variant_key_sets = (
        set(keys[start:end]) for start, end in pairwise(bounds)
    )
    assert len(base_keys) <= 33
    assert all(base_keys & variant_keys for variant_keys in variant_key_sets)


@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_sparse_chains_and_dense_clusters(spark, distance):
    rng, values = random.Random(3), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), distance))
            values.add(value)
            value ^= rng.choice([0, 0, 0, 7])
    for _ in range(1200):
        flipped_bits = rng.sample(range(0, 64, 3), rng.randint(1, 5))
        values.add(value ^ sum(1 << bit for bit in flipped_bits))
    values = set(map(signed, values))
    fingerprints_df = create_literal_table(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = rows(simhash.fingerprint_links(fingerprints_df, distance))
    expected_edges = pairs_within_hamming_distance(values, distance)
    assert all(pairs_within_hamming_distance(edge, distance) for edge in edges)
    assert reference_components(values, edges) == reference_components(
        values, expected_edges
    )


@pytest.mark.parametrize(("large", "length"), [(False, 60), (True, 4)])
def test_connected_components_of_chain_and_star_graphs(spark, request, large, length):
    if large:
        request.getfixturevalue("as_if_large")
    chain = random.Random(1).sample(range(-50, 100), length)
    edges = [
        *pairwise(chain),
        *((999, n) for n in range(200, 300)),
        (500, 500),
        (999, 200),
    ]
    actual = connected_components(create_literal_table(spark, edges, "a long, b long"))
    star = [(n, 200) for n in (999, *range(200, 300))]
    assert_rows_equal(actual, [(n, min(chain)) for n in chain] + star)


def test_clusters_match_reference_on_edge_case_rows(spark):
    expected = [
        (n, signed(value), min_id)
        for n, value, min_id in reference_clusters(edge_case_rows())
    ]
    assert_rows_equal(
        simhash.find_near_duplicates(make_documents(spark, edge_case_rows())), expected
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = make_documents(spark, edge_case_rows()).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    min_ids = {min_id for _, _, min_id in reference_clusters(edge_case_rows())}
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        {row for row in edge_case_rows() if row[0] in min_ids},
    )


def test_dedup_shuffles_text_once(spark, small_dir, as_if_large, capsys):
    simhash.drop_near_duplicates(read(spark, small_dir)).explain()
    plan_above_scan, scan, _ = capsys.readouterr().out.partition(
        "FileScan parquet [doc_id"
    )
    assert scan
    assert plan_above_scan.count("Exchange") == 1


def test_query_matches_reference_on_sample_corpus(spark, small_dir):
    records = [
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
    ]
    expected = [
        (n, f"{value:016x}", min_id) for n, value, min_id in reference_clusters(records)
    ]
    assert_rows_equal(near_duplicate_groups(spark, small_dir), expected)


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.fingerprint_links(
            create_literal_table(spark, [], "fingerprint long"), 3
        )


def test_empty_table(spark):
    assert rows(simhash.find_near_duplicates(make_documents(spark, []))) == []
