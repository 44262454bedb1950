"""Streaming job tests with arbitrary batch boundaries, late redeliveries and a pre-commit crash."""

import random
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ledger_audit.operators.baselines import compute_moments
from ledger_audit.plans.stored_ledger import StoredLedger
from ledger_audit.queries import streams
from ledger_audit.queries.sql_parts import PARSED_LINES, audit_sql
from ledger_audit.sources.tables import TABLE_SCHEMAS, read_ledger
from ledger_audit.streaming import (
    corrections,
    incidents,
    postings,
    running_spikes,
    totals,
    uploads,
)
from ledger_audit.streaming.runtime import await_all, read_parquet_stream
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    make_change,
    make_posting,
    read_rows,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows_equal, rows


@dataclass
class StreamingTestHarness:
    """Manage test-populated input directories and the working directory of a streaming job."""

    spark: SparkSession
    data_dir: str
    root: Path

    @property
    def folder(self) -> str:
        return str(self.root / "job")

    def stream(self, name: str) -> DataFrame:
        (self.root / name).mkdir(exist_ok=True)
        return read_parquet_stream(
            self.spark, str(self.root / name), TABLE_SCHEMAS[name]
        )

    def deliver(self, name: str, records: list[dict]) -> None:
        # Write to a temporary name, then rename, so a running query never reads a partial file.
        input_dir = self.root / name
        pq.write_table(make_arrow_table(name, records), input_dir / "_arriving")
        (input_dir / "_arriving").rename(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )

    def play(self, start_job, *table_names: str, order=None) -> None:
        """Run the job on three shuffled batches, simulating a crash before the second commits."""
        tables = {name: read_rows(self.data_dir, name) for name in table_names}
        for records in tables.values():
            random.Random(3).shuffle(records)
            if order:
                records.sort(key=order)
        for batch_id in range(3):
            for name, records in tables.items():
                batch_size = len(records) // 3 + 1
                self.deliver(
                    name, records[batch_size * batch_id : batch_size * (batch_id + 1)]
                )
            queries = start_job()
            for query in queries if isinstance(queries, tuple) else [queries]:
                query.awaitTermination()
            if batch_id == 1:
                self.forget_commit(batch_id)

    def forget_commit(self, batch_id: int) -> None:
        commits = list(Path(self.folder).glob(f"checkpoints/*/commits/*{batch_id}*"))
        assert commits
        for commit in commits:
            commit.unlink()

    def check(self, result: DataFrame, reference_sql: str) -> None:
        assert_matches_sql(result, reference_sql, self.data_dir)


@pytest.fixture
def rig(spark, odd_dir, tmp_path):
    return StreamingTestHarness(spark, odd_dir, tmp_path)


@pytest.fixture
def feed(rig):
    return rig.stream("ledger_feed")


def test_ingest(spark, rig, feed):
    rig.play(lambda: postings.start_ingest(feed, rig.folder), "ledger_feed")
    rig.check(
        postings.read_postings(spark, rig.folder), streams.STREAM_LEDGER_INGEST_SQL
    )


def test_state_store_config_applies_to_query_without_leaking_into_session(
    spark, rig, feed
):
    original_conf = dict(spark.conf.getAll)
    rig.deliver("ledger_feed", [make_posting(1)])
    query = postings.start_ingest(feed, rig.folder)
    query.awaitTermination()
    assert "rocksdb" in str(query.lastProgress["stateOperators"])
    assert dict(spark.conf.getAll) == original_conf


def test_alerts(spark, rig, feed):
    baselines = compute_moments(read_ledger(spark, rig.data_dir))
    rig.play(lambda: postings.start_alerts(feed, baselines, rig.folder), "ledger_feed")
    rig.check(postings.read_alerts(spark, rig.folder), streams.STREAM_AUDIT_ALERTS_SQL)


def test_monthly_totals(spark, rig, feed):
    rig.play(lambda: totals.start_monthly_totals(feed, rig.folder), "ledger_feed")
    monthly_totals = totals.read_monthly_totals(spark, rig.folder)
    rig.check(monthly_totals, streams.STREAM_MONTHLY_RECONCILIATION_SQL)


def test_daily_issues_and_their_side_output(spark, rig, feed):
    rig.play(lambda: totals.start_daily_issues(feed, rig.folder), "ledger_feed")
    rig.check(
        totals.read_daily_issues(spark, rig.folder),
        streams.STREAM_DAILY_ISSUE_COUNTS_SQL,
    )
    rig.check(
        totals.read_excluded_postings(spark, rig.folder),
        """SELECT DISTINCT * FROM ledger_feed
        WHERE posted_at IS NULL OR received_at - posted_at > INTERVAL 2 DAY""",
    )


def test_upload_audit_and_its_side_outputs(spark, rig):
    lines = rig.stream("ledger_lines")
    baselines = compute_moments(read_ledger(spark, rig.data_dir))
    rig.play(
        lambda: uploads.start_upload_audit(lines, baselines, rig.folder), "ledger_lines"
    )
    file_counts = uploads.read_file_counts(spark, rig.folder)
    rig.check(file_counts, streams.STREAM_UPLOAD_AUDIT_SQL)
    rig.check(
        uploads.read_audited_uploads(spark, rig.folder),
        f"""SELECT * EXCLUDE (status, anomaly_type) FROM {audit_sql(PARSED_LINES, "ledger")}
        WHERE status = 'ok'""",
    )
    rig.check(
        uploads.read_quarantined_lines(spark, rig.folder),
        f"""SELECT line_id, file_name, status, line FROM {PARSED_LINES} NATURAL JOIN ledger_lines
        WHERE status IN ('malformed', 'unreadable')""",
    )


def test_running_spikes(spark, rig, feed):
    rig.play(
        lambda: running_spikes.start_running_spikes(feed, rig.folder),
        "ledger_feed",
        order=lambda row: row["received_at"],
    )
    spikes = running_spikes.read_running_spikes(spark, rig.folder)
    rig.check(spikes, streams.STREAM_RUNNING_SPIKES_SQL)


def test_running_baseline_excludes_timestamp_ties_across_batches(spark, rig, feed):
    early = [
        make_posting(1, timestamp_at(), revenue=99),
        make_posting(2, timestamp_at(), revenue=101),
    ]
    tied = [make_posting(n, timestamp_at(hours=1), revenue=900) for n in (3, 4, 5)]
    for batch in ([*early, tied[0]], [tied[1], early[0]], [tied[2]]):
        rig.deliver("ledger_feed", batch)
        running_spikes.start_running_spikes(feed, rig.folder).awaitTermination()
    spikes = running_spikes.read_running_spikes(spark, rig.folder)
    assert_rows_equal(spikes, [(n, "A", 900, 2, 100.0, 2**0.5) for n in (3, 4, 5)])


def test_out_of_order_posting_is_routed_to_side_output(spark, rig, feed):
    first_batch = [
        make_posting(1, timestamp_at(days=10), revenue=99),
        make_posting(2, timestamp_at(days=11), revenue=101),
    ]
    late = [
        make_posting(3, timestamp_at(days=1), revenue=900),
        make_posting(4, timestamp_at(days=1), product="B"),
    ]
    for batch in (
        first_batch,
        [*late, make_posting(5, timestamp_at(days=12), revenue=800)],
    ):
        rig.deliver("ledger_feed", batch)
        running_spikes.start_running_spikes(feed, rig.folder).awaitTermination()
    spikes = running_spikes.read_running_spikes(spark, rig.folder)
    assert_rows_equal(spikes, [(5, "A", 800, 2, 100.0, 2**0.5)])
    assert rows(running_spikes.read_out_of_order(spark, rig.folder)) == [
        (3, "A", timestamp_at(days=1), 900)
    ]


def test_incidents(spark, rig, feed):
    rig.play(lambda: incidents.start_incidents(feed, rig.folder), "ledger_feed")
    rig.check(
        incidents.read_incidents(spark, rig.folder),
        streams.STREAM_ANOMALY_INCIDENTS_SQL,
    )


def test_late_posting_merges_two_incidents_in_running_query(spark, rig, feed):
    query = incidents.start_incidents(feed, rig.folder, every="100 milliseconds")
    try:
        rig.deliver(
            "ledger_feed",
            [make_posting(n, timestamp_at(minutes=n), revenue=-1) for n in (120, 180)],
        )
        query.processAllAvailable()
        assert incidents.read_incidents(spark, rig.folder).count() == 2
        rig.deliver(
            "ledger_feed", [make_posting(150, timestamp_at(minutes=150), revenue=-1)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    merged_df = incidents.read_incidents(spark, rig.folder)
    assert rows(merged_df) == [
        ("North", "A", timestamp_at(minutes=120), timestamp_at(minutes=180), 3)
    ]


def test_applying_changes(spark, rig):
    stored_ledger = StoredLedger(spark, rig.folder)
    changes = rig.stream("ledger_changes")
    stored_ledger.store(read_ledger(spark, rig.data_dir))
    rig.play(
        lambda: corrections.start_applying_changes(changes, rig.folder),
        "ledger_changes",
    )
    rig.check(stored_ledger.read(), streams.STREAM_APPLY_CHANGES_SQL)


def test_matching_corrections(spark, rig, feed):
    changes = rig.stream("ledger_changes")
    table_names = ("ledger_feed", "ledger_changes")
    rig.play(
        lambda: corrections.start_matching(feed, changes, rig.folder), *table_names
    )
    rig.check(
        corrections.read_matches(spark, rig.folder),
        streams.STREAM_CORRECTION_MATCHES_SQL,
    )


@pytest.mark.parametrize("match_id", [1, 2])
def test_change_predating_posting_does_not_overwrite_match(spark, tmp_path, match_id):
    changes = [
        make_change(match_id, timestamp_at(days=25), "R"),
        make_change(3 - match_id, timestamp_at(days=14), "R"),
    ]
    feed = [make_posting(7, timestamp_at(days=20), record_id="R", revenue=-5)]
    data_dir = write_tables(tmp_path, ledger_feed=feed, ledger_changes=changes)
    matches = streams.stream_correction_matches(spark, data_dir)
    assert rows(matches.select("posting_id", "change_id")) == [(7, match_id)]


def test_matches_and_incidents_over_sixty_days_of_out_of_order_batches(
    spark, rig, feed
):
    rng = random.Random(8)
    changes = rig.stream("ledger_changes")

    def generate_timestamp(index):
        """Return a random timestamp, within 40 minutes of a batch boundary at every third index."""
        near_boundary = timestamp_at(
            days=12 * rng.randint(1, 4), minutes=rng.randint(-40, 40)
        )
        return (
            timestamp_at(hours=rng.randrange(60 * 24)) if index % 3 else near_boundary
        )

    posting_rows = [
        make_posting(n, generate_timestamp(n), record_id=f"R{n % 20}", revenue=-1)
        for n in range(200)
    ]
    change_rows = [
        make_change(n, generate_timestamp(n), f"R{n % 20}") for n in range(100)
    ]
    for interval_index in (3, 1, 4, 0, 2):
        start, end = timestamp_at(days=12 * interval_index), timestamp_at(
            days=12 * interval_index + 12
        )
        rig.deliver(
            "ledger_feed", [p for p in posting_rows if start <= p["posted_at"] < end]
        )
        rig.deliver(
            "ledger_changes", [c for c in change_rows if start <= c["changed_at"] < end]
        )
        await_all(
            corrections.start_matching(feed, changes, rig.folder),
            incidents.start_incidents(feed, rig.folder),
        )

    def find_expected_match(row):
        start = row["posted_at"]
        end = row["posted_at"] + timedelta(days=7)
        record_changes = [c for c in change_rows if c["record_id"] == row["record_id"]]
        candidates = [c for c in record_changes if start <= c["changed_at"] <= end]
        return min(
            ((c["changed_at"], c["change_id"]) for c in candidates),
            default=(None, None),
        )

    matches = corrections.read_matches(spark, rig.folder)
    expected = [(row["posting_id"], *find_expected_match(row)) for row in posting_rows]
    assert_rows_equal(matches.select("posting_id", "changed_at", "change_id"), expected)

    session_windows = []
    for posted_at in sorted(row["posted_at"] for row in posting_rows):
        if not session_windows or posted_at - session_windows[-1][-1] > timedelta(
            minutes=30
        ):
            session_windows.append([])
        session_windows[-1].append(posted_at)
    expected = [
        ("North", "A", window[0], window[-1], len(window)) for window in session_windows
    ]
    assert_rows_equal(incidents.read_incidents(spark, rig.folder), expected)
