"""Tests for skew-handling operators and the structure of the main query plans."""

import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledger_audit import audit
from ledger_audit.operators import ordered, what_if
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.queries.catalog import QUERIES, get_reference_sql
from ledger_audit.sources.scratch import (
    drop_materialized,
    materialize,
    scratch_path,
    scratch_scope,
)
from ledger_audit.sources.tables import create_literal_table, read_ledger
from tests.builders import read_rows, make_record, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    groups = ["busy"] * 300 + ["next"] * 100 + [f"rare{n % 40}" for n in range(100)]
    rng.shuffle(groups)
    return [(group, n, rng.choice([n] + [None] * 30)) for n, group in enumerate(groups)]


def reference_prefix_scan(records, grouped):
    for group, position, value in records:
        peers = [
            r for r in records if r[2] is not None and (r[0] == group or not grouped)
        ]
        before = [r[2] for r in peers if r[1] < position]
        after = [r[2] for r in peers if r[1] > position]
        yield group, position, value, sum(before), (before or [None])[-1], (
            after or [None]
        )[0]


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the optimised plan of every DataFrame written, collected or counted in the test."""
    plans = []

    def spy_on(cls, method, get_df):
        original = getattr(cls, method)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().optimizedPlan())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    for method in ("parquet", "save"):
        spy_on(DataFrameWriter, method, lambda writer: writer._df)
    for method in ("collect", "count", "isEmpty"):
        spy_on(type(spark.range(0)), method, lambda df: df)
    return plans


def count_table_scans(name, plans):
    leaves_per_plan = (plan.collectLeaves() for plan in plans)
    leaf_nodes = (
        leaves.apply(n) for leaves in leaves_per_plan for n in range(leaves.size())
    )
    sources = (
        leaf.relation() for leaf in leaf_nodes if leaf.nodeName() == "LogicalRelation"
    )
    return sum(name in source.location().rootPaths().toString() for source in sources)


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize("group", ["name", None])
def test_ordered_scan_equals_brute_force(spark, request, skewed, group, sliced):
    if sliced:
        request.getfixturevalue("as_if_large")
    result = scan_in_order(
        create_literal_table(
            spark, skewed, "name string, place int, value int"
        ).repartition(3),
        group,
        ["place"],
        sums_before={"total": "value"},
        previous={"before": "value"},
        following={"after": "value"},
    )
    assert_rows_equal(result, reference_prefix_scan(skewed, grouped=group is not None))


def test_skewed_group_is_split_into_balanced_slices(
    spark, skewed, as_if_large, monkeypatch
):
    materialized_dfs = []

    def materialize_and_capture(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(ordered, "materialize", materialize_and_capture)
    skewed_df = create_literal_table(spark, skewed, "name string, place int, value int")
    scan_in_order(skewed_df, "name", ["place"], sums_before={"position": "1"})
    slice_sizes = [
        row["count"] for row in materialized_dfs[0].groupBy("_slice").count().collect()
    ]
    assert sum(slice_sizes) == 400
    assert max(slice_sizes) <= 500 / 8


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_does_not_lose_or_duplicate_rows(spark, request, how, large):
    if large:
        request.getfixturevalue("as_if_large")
    keys = (
        ["busy"] * 50 + ["busy and unknown"] * 40 + [None, None, "rare", "unknown", ""]
    )
    values = {"busy": 1, "rare": 2, None: 3, "unused": 4}
    facts = create_literal_table(spark, enumerate(keys), "id int, key string")
    lookup = create_literal_table(spark, values.items(), "key string, value int")
    expected = [
        (n, k, values.get(k))
        for n, k in enumerate(keys)
        if how == "left" or k in values
    ]
    assert_rows_equal(join_lookup(facts, lookup, ["key"], how), expected)


def test_audit_shuffles_only_partial_baselines(spark, medium_dir, capsys):
    plan = get_query_plan(QUERIES["audit_table"](spark, medium_dir), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<product:string,revenue:decimal(14,2)>" in plan
    assert "Window" not in plan
    assert "Python" not in plan


def test_large_baselines_use_sort_merge_join(spark, odd_dir, as_if_large, capsys):
    assert "SortMergeJoin" in get_query_plan(
        QUERIES["audit_table"](spark, odd_dir), capsys
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_table",
        "robust_spikes",
        "double_postings",
        "export_table_diff",
        "discrepancy_root_causes",
        "policy_what_if",
        "report_roundtrip",
    ],
)
def test_large_ledger_is_scanned_at_most_three_times(
    spark, odd_dir, as_if_large, plans_run, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir)
    assert 1 <= count_table_scans("/ledger.parquet", plans_run) <= 3


def test_fault_drill_joins_baselines_once_and_never_on_record_id(
    spark, odd_dir, as_if_large, plans_run
):
    result = QUERIES["fault_drill_job"](spark, odd_dir)
    assert_matches_sql(result, get_reference_sql("fault_drill_job"), odd_dir)
    joins = [re.findall(r"Join .*", plan.toString()) for plan in plans_run]
    assert sum(map(bool, joins)) == 1
    assert "record_id" not in str(joins)


def test_skewed_product_stays_distributed_across_partitions(
    spark, tmp_path, as_if_large
):
    records = [
        make_record(str(n), product="busy" if n % 2 else f"P{n}") for n in range(400)
    ]
    ledger = read_ledger(spark, write_tables(tmp_path, ledger=records)).repartition(8)
    assignments = (
        audit(ledger).select("product", F.spark_partition_id().alias("task")).collect()
    )
    assert (
        len(
            {partition_id for product, partition_id in assignments if product == "busy"}
        )
        == 8
    )


def test_plan_columns_are_independent_of_policy_count(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(what_if, "POLICIES_PER_BLOCK", 100)
    base_policy = read_rows(odd_dir, "audit_policies")[0]
    ledger = read_rows(odd_dir, "ledger")

    def get_plan_columns(num_policies):
        policies = [
            {
                **base_policy,
                "policy_id": n,
                "spike_k": (n - 50) / 100,
                "loss_margin": (n - 400) / 100,
            }
            for n in range(num_policies)
        ]
        data_dir = write_tables(
            tmp_path / str(num_policies), ledger=ledger, audit_policies=policies
        )
        result = QUERIES["policy_what_if"](spark, data_dir)
        assert_matches_sql(result, get_reference_sql("policy_what_if"), data_dir)
        return set(
            re.findall(r"(\w+)#\d+", result._jdf.queryExecution().analyzed().toString())
        )

    assert get_plan_columns(8) == get_plan_columns(500)


def test_filters_are_pushed_down_to_scan(spark, medium_dir, capsys):
    plan = get_query_plan(
        QUERIES["negative_revenue_records"](spark, medium_dir), capsys
    )
    assert "LessThan(revenue,0.00)" in plan


@pytest.mark.parametrize("name", ["review_queue", "review_sample"])
def test_worklists_apply_group_limit_before_shuffle(spark, medium_dir, capsys, name):
    lines = get_query_plan(QUERIES[name](spark, medium_dir), capsys).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in lines
    )


def test_scratch_scope_drops_only_tables_created_inside_it(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(spark.range(3), "inside"))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists()
    assert not scoped_dir.exists()


def test_retained_table_outlives_scratch_scope_until_dropped(spark):
    with scratch_scope(spark) as retain:
        retained_df = retain(materialize(spark.range(3), "kept"))
    table_dir = Path(urlparse(retained_df.inputFiles()[0]).path).parent
    assert retained_df.count() == 3
    drop_materialized(retained_df)
    assert not table_dir.exists()


def test_load_queries_do_not_leak_databases(spark, odd_dir):
    databases_before = spark.catalog.listDatabases()
    assert QUERIES["ledger_table_load"](spark, odd_dir).count() > 0
    assert spark.catalog.listDatabases() == databases_before


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "anything")
