"""End-to-end tests of the CLI commands, chained the way a user would run them."""

import json
import shutil

import pytest

from ledger_audit import cli
from ledger_audit.plans.stored_ledger import StoredLedger
from ledger_audit.queries.streams import (
    STREAM_APPLY_CHANGES_SQL,
    STREAM_LEDGER_INGEST_SQL,
)
from ledger_audit.sources.publication import read_published
from ledger_audit.sources.tables import TABLE_SCHEMAS
from ledger_audit.streaming.postings import read_postings
from tests.compare import assert_matches_sql
from tests.odd_tables import HEADER


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_prepare_then_audit_and_reconcile(spark, run, small_dir, tmp_path):
    rule = {"name": "bulk_order", "weight": 1, "condition": "units_sold > 200"}
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(json.dumps({"spike_k": 2.5, "extra_rules": [rule]}))
    export_path = tmp_path / "ledger"
    report_path = tmp_path / "report"

    assert "Negative Revenue" in run(
        "prepare", f"{small_dir}/bookings.parquet", tmp_path
    )
    assert "clean_revenue" in run(
        "audit", export_path, report_path, "--policy", policy_path, "--format", "csv"
    )
    issues = read_published(spark, str(report_path))["issue_breakdown"]
    assert "Bulk Order" in {row.issue_type for row in issues.collect()}

    assert "cost_overruns" in run(
        "reconcile", export_path, "finance", "sales", tmp_path / "results"
    )
    assert spark.table("finance.sales").count() > 0


def test_upsert(spark, run, small_dir, tmp_path):
    changes_path = f"{small_dir}/ledger_changes.parquet"
    ledger_path = f"{small_dir}/ledger.parquet"
    run("upsert", changes_path, tmp_path, "--start-from", ledger_path)
    stored_ledger = StoredLedger(spark, str(tmp_path))
    assert_matches_sql(stored_ledger.read(), STREAM_APPLY_CHANGES_SQL, small_dir)


def test_stream(spark, run, small_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{small_dir}/ledger_feed.parquet", tmp_path / "inbox")
    run("stream", "ingest", tmp_path / "inbox", tmp_path / "job")
    postings_df = read_postings(spark, str(tmp_path / "job"))
    assert_matches_sql(postings_df, STREAM_LEDGER_INGEST_SQL, small_dir)


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("report {ledger} {out} --format json", "clean_records"),
        ("drill {bookings} {out} --seed 5", "drill/detection"),
        ("ingest {ledger_lines} {out}", "lines/kind=records"),
        ("backfill {ledger} {out} --stop-after 2", "audit/period=2023-02"),
        (
            "refresh {ledger_changes} {out} --start-from {ledger}",
            "score_changes/version=2",
        ),
        (
            "reload {export} {out} --start-from {ledger} --single-line",
            "ledger/period=2030-01",
        ),
        ("close {ledger} {ledger_feed} {ledger_changes} {out}", "closing_ledger"),
        ("cases {ledger} {ledger_changes} {out}", "versions/changes/version=2"),
        ("returns {sales_journal} {out}", "returns"),
        ("stream daily-issues {ledger_feed} {out}", "set_aside"),
        ("stream-alerts {ledger_feed} {ledger} {out}", "alerts"),
        ("stream-uploads {ledger_lines} {ledger} {out}", "lines/batch=0/kind=records"),
        (
            "stream-changes {ledger_changes} {out} --batch-bytes 1000",
            "changes/version=1",
        ),
        (
            "stream-matches {ledger_feed} {ledger_changes} {out}",
            "matches/changes/version=1",
        ),
    ],
)
def test_command_writes_its_output(run, small_dir, tmp_path, command, written):
    paths = {name: tmp_path / name for name in (*TABLE_SCHEMAS, "export", "out")}
    for name in TABLE_SCHEMAS:
        paths[name].mkdir()
        shutil.copy(f"{small_dir}/{name}.parquet", paths[name])
    paths["export"].write_text(f"{HEADER}\nT1,2030-01,North,A,Online,1,5,5,3,2,\n")

    run(*(arg.format(**paths) for arg in command.split()))
    assert list((paths["out"] / written).glob("part-*"))


def test_list_and_run_a_query(run, small_dir):
    assert "kpi_summary" in run("list")
    assert "anomalies_detected" in run("query", "kpi_summary", small_dir)
