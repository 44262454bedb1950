"""Audit, reconcile and report on sales ledgers with PySpark."""

from ledger_audit.operators.audit import anomaly_log, audit, clean_records
from ledger_audit.operators.rules import Policy, Rule
from ledger_audit.plans.audit_report import audit_export, write_report
from ledger_audit.session import build_session
from ledger_audit.sources.csv import read_ledger_csv, write_ledger_csv

__all__ = [
    "Policy",
    "Rule",
    "anomaly_log",
    "audit",
    "audit_export",
    "build_session",
    "clean_records",
    "read_ledger_csv",
    "write_ledger_csv",
    "write_report",
]
