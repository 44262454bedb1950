"""Tests for batch job outputs, crash recovery and idempotency."""

import json
import random
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from ledger_audit import Policy, audit, audit_export, write_ledger_csv, write_report
from ledger_audit.operators.baselines import compute_moments
from ledger_audit.operators.exports import cast_rows
from ledger_audit.operators.lookup import join_null_safe
from ledger_audit.plans import backfill, month_reload
from ledger_audit.plans.fault_drill import prepare_ledger
from ledger_audit.plans.month_reload import MonthlyLedger
from ledger_audit.plans.reconciliation import load_export
from ledger_audit.plans.stored_audit import StoredAudit
from ledger_audit.plans.stored_ledger import StoredLedger
from ledger_audit.plans.upload_ingest import ingest_uploads
from ledger_audit.queries.catalog import get_reference_sql
from ledger_audit.queries.maintenance import ledger_upsert
from ledger_audit.schema import LEDGER_COLUMNS
from ledger_audit.sources.keyed_table import KeyedTable
from ledger_audit.sources.monthly_table import write_months, write_period
from ledger_audit.sources.publication import read_published
from ledger_audit.sources.tables import read_ledger, read_table
from tests.builders import (
    timestamp_at,
    make_change,
    read_rows,
    make_record,
    make_sales,
    table,
)
from tests.compare import assert_matches_sql, assert_rows_equal, rows
from tests.odd_tables import HEADER


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def stop(*_, **__):
    raise SimulatedCrash


def write_half_and_stop(records, path, keep_others):
    write_months(records.dropDuplicates(["month"]), path, keep_others)
    raise SimulatedCrash


def write_one_record_and_stop(records, path, period):
    write_period(records.limit(1), path, period)
    raise SimulatedCrash


def list_data_files(directory):
    return set(directory.rglob("*.parquet"))


def test_every_exported_row_is_logged_clean_or_quarantined(spark, odd_dir, tmp_path):
    export = read_table(spark, odd_dir, "ledger_raw")
    write_ledger_csv(export, str(tmp_path / "in"))
    # Add a synthetic, deliberately truncated line.
    (tmp_path / "in/cut.csv").write_text(f"{HEADER}\nT1,2023-01,North\n")

    report = audit_export(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    row_counts = [
        report[name].count() for name in ("anomaly_log", "clean_records", "quarantine")
    ]
    assert sum(row_counts) == export.count() + 1
    quarantined = rows(
        report["quarantine"].select("reason", "revenue", "malformed_text")
    )
    assert ("unreadable", "$5", None) in quarantined
    malformed = [
        text.strip() for reason, _, text in quarantined if reason == "malformed"
    ]
    assert malformed == ["T1,2023-01,North"]


def test_header_mismatch_fails_audit_and_preserves_previous_report(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    output_dir = str(tmp_path / "out")
    export_path.write_text(f"{HEADER}\nT1,2023-01,North,A,Online,1,5,5,3,2,\n")
    audit_export(spark, str(export_path), output_dir)
    export_path.write_text(
        export_path.read_text().replace("Revenue,Cost", "Cost,Revenue")
    )
    with pytest.raises(Py4JJavaError, match="header"):
        audit_export(spark, str(export_path), output_dir)
    assert read_published(spark, output_dir)["kpi_summary"].first().clean_revenue == 5


def test_write_report_overwrites_previous_report(spark, odd_dir, tmp_path):
    write_report(
        table(spark, "ledger", [make_record("A"), make_record("B", revenue=-1)]),
        str(tmp_path),
    )
    outputs = write_report(read_ledger(spark, odd_dir), str(tmp_path))
    assert len(outputs) == 6
    for name, dataset in outputs.items():
        assert_matches_sql(dataset, f"FROM ({get_reference_sql(name)})", odd_dir)


def test_anomaly_log_is_sorted_across_part_files(spark, odd_dir, tmp_path, as_if_large):
    write_report(read_ledger(spark, odd_dir), str(tmp_path), file_format="json")
    part_files = sorted((tmp_path / "anomaly_log").glob("*.json"))
    lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    scores = [json.loads(line)["anomaly_score"] for line in lines]
    assert len(part_files) > 1
    assert scores == sorted(scores, reverse=True)


def test_load_records_quarantine_reasons_and_recreates_dropped_table(spark, tmp_path):
    # The invalid values are synthetic test data.
    export = [
        make_record("SAME", revenue="100.0"),
        make_record("SAME", anomaly_type="note"),
        make_record("SAME", revenue="lots"),
        make_record("CLASH"),
        make_record("CLASH", cost=None),
        make_record("NA"),
        make_record("LONG", region="x" * 21),
    ]
    load_export(
        table(spark, "ledger_raw", [make_record("OLD")]),
        "loads",
        "ledger",
        str(tmp_path),
    )
    spark.sql("DROP TABLE loads.ledger")
    loaded = load_export(
        table(spark, "ledger_raw", export), "loads", "ledger", str(tmp_path)
    )

    assert_rows_equal(loaded, rows(table(spark, "ledger", [make_record("SAME")])))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).select("record_id", "reason"),
        [
            ("SAME", "unreadable"),
            ("CLASH", "conflicting_id"),
            ("CLASH", "conflicting_id"),
            ("NA", "missing_id"),
            ("LONG", "overlong"),
        ],
    )


def test_every_exported_row_is_either_loaded_or_quarantined(spark, odd_dir, tmp_path):
    export = read_table(spark, odd_dir, "ledger_raw")
    loaded = load_export(export, "loads", "odd", str(tmp_path))
    not_loaded = join_null_safe(cast_rows(export), loaded, LEDGER_COLUMNS, "left_anti")
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows_equal(quarantine.drop("reason"), rows(not_loaded.select("written.*")))


def test_uploads_are_split_into_records_and_quarantine(spark, tmp_path):
    # The last two lines are synthetic and deliberately corrupted.
    texts = [HEADER, "", 'T1,,"a,""b""",,,1,1,"2",1,1,']
    texts += ['T2,,a"b,,,1,1,1,1,1,', "T3,,,,,x,1,1,1,1,"]
    lines = [
        {"line_id": n, "file_name": "f.csv", "line": text}
        for n, text in enumerate(texts)
    ]
    ingest_uploads(table(spark, "ledger_lines", lines), str(tmp_path))

    records = spark.read.parquet(str(tmp_path / "lines/kind=records"))
    quarantine = spark.read.parquet(str(tmp_path / "lines/kind=quarantine"))
    assert rows(records.select("record_id", "region", "revenue")) == [
        ("T1", 'a,"b"', 2)
    ]
    assert_rows_equal(
        quarantine.select("file_name", "status", "line"),
        [("f.csv", "malformed", texts[3]), ("f.csv", "unreadable", texts[4])],
    )


def test_injected_faults_are_scored_and_profiled(spark, tmp_path):
    sale = {**make_record(None), "sold_at": timestamp_at(), "cost_ratio": "0.6"}
    bookings = table(
        spark, "bookings", [{**sale, "booking_id": n} for n in range(1500)]
    )
    labelled = prepare_ledger(bookings, str(tmp_path))
    assert_rows_equal(
        audit(labelled).select("anomaly_type", "anomaly_score").distinct(),
        [
            (None, 0),
            ("Negative Revenue", 11),
            ("Revenue Spike", 4),
            ("Zero Revenue", 5),
            ("Cost Exceeds Revenue", 6),
            ("Units Zero but Revenue Non-Zero", 2),
            ("Missing Region", 1),
        ],
    )
    profile = read_published(spark, str(tmp_path / "profile"))
    rate = profile["label_rate"].first()
    assert rate.total_records == 1500
    assert rate.labelled == sum(count for _, count in rows(profile["label_counts"]))
    assert 6 < rate.labelled_pct < 10


def test_backfill_preserves_completed_months_and_overwrites_partial_writes(
    spark, odd_dir, tmp_path, monkeypatch
):
    ledger = read_ledger(spark, odd_dir)
    output_dir = str(tmp_path)
    completed_months = backfill.backfill_audit(ledger, output_dir, stop_after=6)
    completed_files = list_data_files(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(backfill, "write_period", write_one_record_and_stop)
        backfill.backfill_audit(ledger, output_dir)
    assert {
        row.month for row in backfill.read_backfill(spark, output_dir).collect()
    } == set(completed_months)

    # Exclude the completed months, so results only match if the stored baselines are reused.
    remaining = ledger.filter(
        ~ledger.month.isin(completed_months) | ledger.month.isNull()
    )
    backfill.backfill_audit(remaining, output_dir)
    assert backfill.backfill_audit(ledger, output_dir) == []
    assert completed_files <= list_data_files(tmp_path)
    assert_rows_equal(backfill.read_backfill(spark, output_dir), rows(audit(ledger)))


def test_backfill_reads_and_checkpoints_one_partition_per_step(
    spark, tmp_path, monkeypatch
):
    months = ["2023-01", "2023-02", "2023-03"]
    steps = []

    def write_period_spy(records, path, period):
        partitions = {
            name.split("/")[-2]
            for name in records.inputFiles()
            if "/baselines/" not in name
        }
        steps.append(
            (partitions, sorted(marker.name for marker in tmp_path.glob("finished/2*")))
        )
        write_period(records, path, period)

    monkeypatch.setattr(backfill, "write_period", write_period_spy)
    ledger = table(
        spark, "ledger", [make_record(month, month=month) for month in months]
    )
    backfill.backfill_audit(ledger, str(tmp_path), parallel_steps=1)
    assert steps == [
        ({f"period={month}"}, months[:n]) for n, month in enumerate(months)
    ]


def test_stored_jobs_resume_only_with_equivalent_policy(spark, tmp_path):
    ledger = table(
        spark,
        "ledger",
        [make_record("A", revenue=-1), make_record("B", month="2023-02")],
    )
    changes = table(
        spark, "ledger_changes", [make_change(1, timestamp_at(), "B", revenue=-1)]
    )
    strict_policy = Policy({"negative_revenue": 50}, spike_k=2.5)
    equivalent_policy = Policy(
        {"missing_region": 1, "negative_revenue": 50}, spike_k=Decimal("2.50")
    )
    backfill_dir = str(tmp_path / "months")
    audit_dir = str(tmp_path / "stored")
    backfill.backfill_audit(ledger, backfill_dir, strict_policy, stop_after=1)
    StoredAudit(spark, audit_dir, strict_policy).store(ledger)

    with pytest.raises(ValueError, match="another policy"):
        backfill.backfill_audit(ledger, backfill_dir)
    with pytest.raises(ValueError, match="another policy"):
        StoredAudit(spark, audit_dir).refresh(changes)
    assert backfill.backfill_audit(ledger, backfill_dir, equivalent_policy) == [
        "2023-02"
    ]
    assert rows(StoredAudit(spark, audit_dir, equivalent_policy).refresh(changes)) == [
        ("B", 0, 56, True)
    ]


@pytest.mark.parametrize("stopped", [False, True])
def test_reload_overwrites_only_affected_partitions(
    spark, tmp_path, monkeypatch, stopped
):
    months = {
        "KEPT": "2023-01",
        "MOVED": "2023-02",
        "PEER1": "2023-02",
        "PEER2": "2023-02",
    }
    months |= {"GONE": "2023-03", "ALONE": "Oct-24", "NULL": None, "EMPTY": ""}
    monthly_ledger = MonthlyLedger(spark, str(tmp_path))
    monthly_ledger.store(
        table(spark, "ledger", [make_record(key, month=m) for key, m in months.items()])
    )
    files_before = list_data_files(tmp_path / "ledger/period=2023-01")
    exported = [make_record(key, month="2023-03") for key in ("MOVED", "ALONE")]
    export = table(
        spark, "ledger_raw", [*exported, make_record("KEPT", month="2023-1")]
    )

    if stopped:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(month_reload, "write_months", write_half_and_stop)
            monthly_ledger.reload(export)
    monthly_ledger.reload(export)

    unchanged = [
        (key, months[key], False) for key in ("KEPT", "PEER1", "PEER2", "NULL", "EMPTY")
    ]
    reloaded = [("MOVED", "2023-03", True), ("ALONE", "2023-03", True)]
    assert_rows_equal(
        monthly_ledger.read().select("record_id", "month", "reloaded"),
        unchanged + reloaded,
    )
    assert files_before == list_data_files(tmp_path / "ledger/period=2023-01")
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rows(quarantine.select("record_id", "reason")) == [("KEPT", "invalid_month")]


def test_stale_and_duplicate_changes_are_ignored(spark, tmp_path):
    stored_ledger = StoredLedger(spark, str(tmp_path))
    stored_ledger.store(table(spark, "ledger", [make_record(key) for key in "ABC"]))
    newer = [
        make_change(5, timestamp_at(hours=2), "A", revenue=5),
        make_change(6, timestamp_at(hours=2), "B", "delete"),
    ]
    older = [
        make_change(4, timestamp_at(hours=2), "A", revenue=4),
        make_change(9, timestamp_at(hours=1), "B"),
    ]
    for batch in (newer, older, newer):
        stored_ledger.apply(table(spark, "ledger_changes", batch))
        current = stored_ledger.read().select("record_id", "revenue", "last_change_id")
        assert_rows_equal(current, [("A", 5, 5), ("C", 100, None)])


def test_refresh_matches_full_audit_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    ledger = read_ledger(spark, odd_dir)
    changes = read_table(spark, odd_dir, "ledger_changes")
    stored_audit = StoredAudit(spark, str(tmp_path))
    stored_audit.store(ledger)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "merge", stop)
        stored_audit.refresh(changes)
    assert_rows_equal(
        stored_audit.baselines(),
        rows(compute_moments(ledger).filter("revenue_count > 0")),
    )

    score_changes = rows(stored_audit.refresh(changes))
    corrected = ledger_upsert(spark, odd_dir)
    assert_rows_equal(stored_audit.read(), rows(audit(corrected)))
    assert_rows_equal(
        stored_audit.baselines(),
        rows(compute_moments(corrected).filter("revenue_count > 0")),
    )

    files_before = list_data_files(tmp_path)
    assert rows(stored_audit.refresh(changes)) == []
    assert list_data_files(tmp_path) == files_before
    assert score_changes
    assert_rows_equal(StoredAudit(spark, str(tmp_path)).score_changes(), score_changes)


def test_refresh_matches_stored_ledger_after_late_and_duplicate_changes(
    spark, odd_dir, tmp_path
):
    changes = read_rows(odd_dir, "ledger_changes")
    random.Random(5).shuffle(changes)
    newer = [
        make_change(-1, timestamp_at(days=10), "R", revenue=5),
        make_change(-2, timestamp_at(days=10), "X", "delete"),
    ]
    older = [
        make_change(-3, timestamp_at(days=5), "R", revenue=-7),
        make_change(-4, timestamp_at(days=5), "X"),
    ]
    stored_audit = StoredAudit(spark, str(tmp_path / "audit"))
    stored_ledger = StoredLedger(spark, str(tmp_path / "ledger"))
    stored_audit.store(read_ledger(spark, odd_dir))
    stored_ledger.store(read_ledger(spark, odd_dir))
    for batch in (
        changes[::3] + newer,
        changes[1::3] + older,
        changes[2::3] + changes[::6],
    ):
        stored_audit.refresh(table(spark, "ledger_changes", batch))
        stored_ledger.apply(table(spark, "ledger_changes", batch))

    assert_rows_equal(
        stored_audit.read(), rows(audit(stored_ledger.read().drop("last_change_id")))
    )
    target_records = stored_audit.read().filter("record_id IN ('R', 'X')")
    assert rows(target_records.select("record_id", "revenue")) == [("R", 5)]


def test_noop_change_still_supersedes_older_change(spark, tmp_path):
    stored_audit = StoredAudit(spark, str(tmp_path))
    stored_audit.store(table(spark, "ledger", [make_record("A")]))
    for change in (
        make_change(2, timestamp_at(days=2), "A"),
        make_change(1, timestamp_at(days=1), "A", revenue=-1),
    ):
        assert (
            rows(stored_audit.refresh(table(spark, "ledger_changes", [change]))) == []
        )
    assert rows(stored_audit.read().select("revenue")) == [(100,)]


def test_refresh_reports_score_change_caused_only_by_baseline_shift(spark, tmp_path):
    stored_audit = StoredAudit(spark, str(tmp_path))
    stored_audit.store(
        table(spark, "ledger", make_sales("A", [100] * 20 + [500, 90000]))
    )
    deletion = table(
        spark, "ledger_changes", [make_change(1, timestamp_at(), "A021", "delete")]
    )
    assert_rows_equal(
        stored_audit.refresh(deletion), [("A020", 0, 4, False), ("A021", 4, None, True)]
    )
