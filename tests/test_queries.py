"""Tests for catalog queries against their reference SQL on typical, edge-case and empty tables."""

from functools import partial

import pytest

from ledger_audit.queries.catalog import QUERIES, get_reference_sql
from ledger_audit.sources.publication import run_concurrently
from tests.compare import assert_matches_sql

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Queries that use a different code path when a lookup table or group is large.
SIZE_DEPENDENT_QUERIES = [
    "anomaly_case_job",
    "audit_table",
    "audit_refresh",
    "baseline_drift",
    "dimension_grid",
    "double_postings",
    "export_table_diff",
    "missing_region_runs",
    "monetary_unit_sample",
    "period_close_job",
    "record_history",
    "record_id_gaps",
    "review_sample",
    "robust_spikes",
    "segment_spikes",
    "stream_anomaly_incidents",
    "stream_audit_alerts",
    "stream_correction_matches",
    "stream_running_spikes",
    "upload_file_checks",
]


def check(spark, name, data_dir):
    try:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )
    except AssertionError as exc:
        raise AssertionError(f"{name} on {data_dir}: {exc}") from exc


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, name):
    run_concurrently(
        spark, [partial(check, spark, name, d) for d in (small_dir, odd_dir, empty_dir)]
    )


def test_large_data_code_paths_match_reference_sql(spark, odd_dir, as_if_large):
    run_concurrently(
        spark, [partial(check, spark, name, odd_dir) for name in SIZE_DEPENDENT_QUERIES]
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITH_SQL])
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    expected_counts = {"approx_affected_segments": 1, "sampled_issue_estimate": 6}
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_counts.get(
        name, 0
    )
