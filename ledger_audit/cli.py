"""Command-line interface: run with `python -m ledger_audit <command>` or via `spark-submit`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.operators.baselines import (
    compute_moments,
    compute_moments_with_counts,
)
from ledger_audit.operators.preparation import DEFAULT_SEED
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy, Rule
from ledger_audit.plans import audit_report, backfill, fault_drill, reconciliation
from ledger_audit.plans.case_register import CaseRegister
from ledger_audit.plans.journal_audit import audit_journal
from ledger_audit.plans.month_reload import MonthlyLedger
from ledger_audit.plans.period_close import close_period
from ledger_audit.plans.stored_audit import StoredAudit
from ledger_audit.plans.stored_ledger import StoredLedger
from ledger_audit.plans.upload_ingest import ingest_uploads
from ledger_audit.queries.catalog import QUERIES
from ledger_audit.session import build_session
from ledger_audit.sources.csv import read_export_csv
from ledger_audit.sources.publication import read_published
from ledger_audit.sources.scratch import materialize, scratch_scope
from ledger_audit.sources.tables import TABLE_SCHEMAS
from ledger_audit.streaming import (
    corrections,
    incidents,
    postings,
    running_spikes,
    totals,
    uploads,
)
from ledger_audit.streaming.runtime import await_all, read_parquet_stream

Args = argparse.Namespace

# Streaming jobs whose only input is the postings feed.
_FEED_JOBS = {
    "ingest": postings.start_ingest,
    "monthly-totals": totals.start_monthly_totals,
    "daily-issues": totals.start_daily_issues,
    "running-spikes": running_spikes.start_running_spikes,
    "incidents": incidents.start_incidents,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:31}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledger_audit").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_scope(spark):
        args.run(spark, args)


def _audit(spark: SparkSession, args: Args) -> None:
    """Audit a CSV export and write the report."""
    report = audit_report.audit_export(
        spark, args.export, args.output, args.policy, args.format, **_csv_options(args)
    )
    report["kpi_summary"].show()


def _run_report(spark: SparkSession, args: Args) -> None:
    """Audit a Parquet ledger and write the report."""
    ledger = _read(spark, args.ledger, "ledger")
    audit_report.write_report(ledger, args.output, args.policy, args.format)[
        "kpi_summary"
    ].show()


def _run_reconcile(spark: SparkSession, args: Args) -> None:
    """Load a CSV export into a keyed table and write the seven reconciliation results."""
    export = read_export_csv(spark, args.export, **_csv_options(args))
    results = reconciliation.reconcile_export(
        export, args.database, args.table, args.output, args.format
    )
    control_totals = audit_report.compute_control_totals(
        results, reconciliation.RESULT_REVENUE_COLUMNS, "result"
    )
    control_totals.show(truncate=False)


def _run_prepare(spark: SparkSession, args: Args) -> None:
    """Convert bookings into a ledger CSV with labelled faults."""
    fault_drill.prepare_ledger(
        _read(spark, args.bookings, "bookings"), args.output, args.seed
    )
    for profile in read_published(spark, f"{args.output}/profile").values():
        profile.show(truncate=False)


def _run_drill(spark: SparkSession, args: Args) -> None:
    """Inject faults into a ledger built from bookings and count those the audit detects."""
    bookings = _read(spark, args.bookings, "bookings")
    fault_drill.run_fault_injection(bookings, args.output, args.policy, args.seed).show(
        truncate=False
    )


def _run_ingest(spark: SparkSession, args: Args) -> None:
    """Parse uploaded CSV lines into typed records and quarantine invalid lines."""
    parsed = ingest_uploads(_read(spark, args.lines, "ledger_lines"), args.output)
    parsed.groupBy("status").count().show()


def _run_backfill(spark: SparkSession, args: Args) -> None:
    """Backfill a ledger's audit table month by month, skipping completed months."""
    ledger = _read(spark, args.ledger, "ledger")
    completed_months = backfill.backfill_audit(
        ledger, args.output, args.policy, args.parallel_steps, args.stop_after
    )
    print(f"Finished {len(completed_months)} months: {', '.join(completed_months)}")


def _run_upsert(spark: SparkSession, args: Args) -> None:
    """Merge corrections into a stored ledger."""
    stored_ledger = StoredLedger(spark, args.output)
    if args.start_from:
        stored_ledger.store(_read(spark, args.start_from, "ledger"))
    stored_ledger.apply(_read(spark, args.changes, "ledger_changes"))


def _run_refresh(spark: SparkSession, args: Args) -> None:
    """Refresh a stored audit after corrections."""
    stored_audit = StoredAudit(spark, args.output, args.policy)
    if args.start_from:
        stored_audit.store(_read(spark, args.start_from, "ledger"))
    changed_scores = stored_audit.refresh(_read(spark, args.changes, "ledger_changes"))
    print(f"{changed_scores.count()} scores changed")


def _run_reload(spark: SparkSession, args: Args) -> None:
    """Overwrite the months of a stored ledger that are present in a CSV export."""
    monthly_ledger = MonthlyLedger(spark, args.output)
    if args.start_from:
        monthly_ledger.store(_read(spark, args.start_from, "ledger"))
    monthly_ledger.reload(read_export_csv(spark, args.export, **_csv_options(args)))


def _run_close(spark: SparkSession, args: Args) -> None:
    """Merge postings and corrections into a ledger, audit it, and reconcile its monthly totals."""
    ledger = _read(spark, args.ledger, "ledger")
    feed = _read(spark, args.feed, "ledger_feed")
    changes = _read(spark, args.changes, "ledger_changes")
    close_period(ledger, feed, changes, args.output, args.policy)["balances"].sort(
        "month"
    ).show()


def _run_cases(spark: SparkSession, args: Args) -> None:
    """Open cases for a ledger's flagged records and apply corrections to the case register."""
    register = CaseRegister(spark, args.output, args.policy)
    register.open(_read(spark, args.ledger, "ledger"))
    register.apply(_read(spark, args.changes, "ledger_changes"))
    register.read().groupBy("outcome").count().show()


def _run_returns(spark: SparkSession, args: Args) -> None:
    """Match a journal's returns to their sales and write the anomaly log, excluding matches."""
    audit_journal(_read(spark, args.journal, "sales_journal"), args.output, args.policy)


def _run_stream_feed(spark: SparkSession, args: Args) -> None:
    """Run a streaming job on a directory of incoming postings."""
    feed = _read_input_stream(spark, args, "feed")
    queries = _FEED_JOBS[args.job](feed, args.output, every=args.every)
    await_all(*(queries if isinstance(queries, tuple) else [queries]))


def _run_stream_alerts(spark: SparkSession, args: Args) -> None:
    """Score a stream of postings against a closed ledger's baselines and raise alerts."""
    feed = _read_input_stream(spark, args, "feed")
    baselines = materialize(
        compute_moments_with_counts(_read(spark, args.ledger, "ledger")), "baselines"
    )
    await_all(
        postings.start_alerts(feed, baselines, args.output, args.policy, args.every)
    )


def _run_stream_uploads(spark: SparkSession, args: Args) -> None:
    """Parse a stream of CSV lines and audit them against a closed ledger's baselines."""
    lines = _read_input_stream(spark, args, "lines")
    baselines = materialize(
        compute_moments(_read(spark, args.ledger, "ledger")), "baselines"
    )
    await_all(
        uploads.start_upload_audit(
            lines, baselines, args.output, args.policy, args.every
        )
    )


def _run_stream_changes(spark: SparkSession, args: Args) -> None:
    """Merge a stream of corrections into a stored ledger."""
    changes = _read_input_stream(spark, args, "changes")
    await_all(corrections.start_applying_changes(changes, args.output, args.every))


def _run_stream_matches(spark: SparkSession, args: Args) -> None:
    """Match faulty postings in the feed with a stream of corrections."""
    feed = _read_input_stream(spark, args, "feed")
    changes = _read_input_stream(spark, args, "changes")
    await_all(corrections.start_matching(feed, changes, args.output, every=args.every))


def _run_query(spark: SparkSession, args: Args) -> None:
    """Run a predefined query, and save its result or show the first rows."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def _csv_options(args: Args) -> dict[str, bool]:
    return {"labelled": not args.unlabelled, "multiline": not args.single_line}


def _read_input_stream(spark: SparkSession, args: Args, source: str) -> DataFrame:
    schema = TABLE_SCHEMAS[f"ledger_{source}"]
    return read_parquet_stream(spark, getattr(args, source), schema, args.batch_bytes)


def _load_policy(path: str) -> Policy:
    settings = json.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)
    extra_rules = tuple(Rule(**rule) for rule in settings.pop("extra_rules", ()))
    return Policy(**settings, extra_rules=extra_rules)


_ARGUMENTS = {
    "export": {"help": "CSV file, or folder of CSV files, with a header"},
    "ledger": {"help": "Parquet ledger"},
    "journal": {"help": "Parquet journal of sales and returns"},
    "bookings": {"help": "Parquet bookings"},
    "changes": {"help": "Parquet corrections"},
    "lines": {"help": "Parquet table of uploaded lines"},
    "feed": {"help": "folder that Parquet files of postings arrive in"},
    "output": {"help": "folder that the job owns and writes to"},
    "database": {},
    "table": {},
    "job": {"choices": _FEED_JOBS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "see the command 'list'"},
    "data_dir": {"help": "folder of the input tables"},
    "--save": {"help": "new folder for the result as Parquet"},
    "--policy": {
        "type": _load_policy,
        "default": DEFAULT_POLICY,
        "help": "JSON audit settings",
    },
    "--format": {"choices": ("parquet", "csv", "json", "orc"), "default": "parquet"},
    "--unlabelled": {
        "action": "store_true",
        "help": "the export has no Anomaly_Type column",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no cell has a line break: split files",
    },
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--parallel-steps": {
        "type": int,
        "default": 4,
        "help": "months to audit side by side",
    },
    "--stop-after": {
        "type": int,
        "help": "number of months after which to end this run",
    },
    "--start-from": {"help": "Parquet ledger to store first, replacing the stored one"},
    "--batch-bytes": {
        "type": int,
        "help": "about how much input one batch takes at most",
    },
    "--every": {"help": "keep running, with a batch this often, such as '1 minute'"},
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Args], None], str]] = {
    "audit": (_audit, "export output --policy --format --unlabelled --single-line"),
    "report": (_run_report, "ledger output --policy --format"),
    "reconcile": (
        _run_reconcile,
        "export database table output --format --unlabelled --single-line",
    ),
    "prepare": (_run_prepare, "bookings output --seed"),
    "drill": (_run_drill, "bookings output --policy --seed"),
    "ingest": (_run_ingest, "lines output"),
    "backfill": (_run_backfill, "ledger output --policy --parallel-steps --stop-after"),
    "upsert": (_run_upsert, "changes output --start-from"),
    "refresh": (_run_refresh, "changes output --start-from --policy"),
    "reload": (_run_reload, "export output --start-from --unlabelled --single-line"),
    "close": (_run_close, "ledger feed changes output --policy"),
    "cases": (_run_cases, "ledger changes output --policy"),
    "returns": (_run_returns, "journal output --policy"),
    "stream": (_run_stream_feed, "job feed output --every --batch-bytes"),
    "stream-alerts": (
        _run_stream_alerts,
        "feed ledger output --policy --every --batch-bytes",
    ),
    "stream-uploads": (
        _run_stream_uploads,
        "lines ledger output --policy --every --batch-bytes",
    ),
    "stream-changes": (_run_stream_changes, "changes output --every --batch-bytes"),
    "stream-matches": (
        _run_stream_matches,
        "feed changes output --every --batch-bytes",
    ),
    "query": (_run_query, "name data_dir --save"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledger_audit", description="Audit sales ledgers on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
