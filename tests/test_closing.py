"""Tests for period close, case tracking, return matching and price-volume-mix analysis."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledger_audit import anomaly_log, audit
from ledger_audit.operators.trends import price_volume_mix
from ledger_audit.plans import period_close
from ledger_audit.plans.case_register import CaseRegister
from ledger_audit.plans.journal_audit import audit_journal
from ledger_audit.queries.catalog import get_reference_sql
from ledger_audit.sources.publication import read_published
from ledger_audit.sources.tables import read_ledger, read_table
from tests.builders import (
    timestamp_at,
    make_change,
    make_posting,
    read_rows,
    make_record,
    table,
)
from tests.compare import assert_matches_sql, assert_rows_equal, rows


def reference_return_matches(journal):
    """Match returns to sales in LIFO order, giving (return_id, sale_id, sold_at) per return."""
    stacks, matches = defaultdict(list), {}
    valid_entries = [
        e for e in journal if e["posted_at"] and e["revenue"] and e["units_sold"]
    ]
    for entry in sorted(
        valid_entries, key=lambda entry: (entry["posted_at"], entry["entry_id"])
    ):
        segment = entry["region"], entry["product"], entry["channel"]
        units = entry["units_sold"]
        revenue = entry["revenue"]
        if units > 0 and revenue > 0:
            stacks[segment, units, revenue].append(
                (entry["entry_id"], entry["posted_at"])
            )
        elif stacks[segment, -units, -revenue]:
            matches[entry["entry_id"]] = stacks[segment, -units, -revenue].pop()
    return_ids = [
        entry["entry_id"] for entry in journal if (entry["units_sold"] or 0) < 0
    ]
    return [
        (return_id, *matches.get(return_id, (None, None))) for return_id in return_ids
    ]


@pytest.mark.parametrize(
    ("tables", "large"), [("medium_dir", False), ("odd_dir", False), ("odd_dir", True)]
)
def test_anomaly_log_excludes_matched_returns(spark, request, tmp_path, tables, large):
    if large:
        request.getfixturevalue("as_if_large")
    data_dir = request.getfixturevalue(tables)
    journal = read_table(spark, data_dir, "sales_journal")
    outputs = audit_journal(journal, str(tmp_path))

    expected = reference_return_matches(read_rows(data_dir, "sales_journal"))
    assert_rows_equal(
        outputs["returns"].select("return_id", "sale_id", "sold_at"), expected
    )
    matched_ids = [
        return_id for return_id, sale_id, _ in expected if sale_id is not None
    ]
    assert 0 < len(matched_ids) < len(expected)
    remaining = audit(journal).filter(~journal.entry_id.isin(matched_ids))
    assert_rows_equal(outputs["anomaly_log"], rows(anomaly_log(remaining)))


def test_close_quarantines_postings_and_publishes_only_if_balanced(
    spark, tmp_path, monkeypatch
):
    ids = ["NEW", "NEW", "OLD", None]
    feed = [
        make_posting(n, timestamp_at(hours=-n), record_id=key, revenue=n)
        for n, key in enumerate(ids)
    ]
    changes = [
        make_change(1, timestamp_at(), "OLD", month="2023-02", revenue=70),
        make_change(2, timestamp_at(), "X", "delete"),
    ]
    inputs = (
        table(spark, "ledger", [make_record("OLD"), make_record("X")]),
        table(spark, "ledger_feed", feed + feed),
        table(spark, "ledger_changes", changes),
    )
    period_close.close_period(*inputs, str(tmp_path))
    monkeypatch.setattr(
        period_close, "_corrected", lambda records, latest_changes: records
    )
    with pytest.raises(period_close.UnbalancedCloseError):
        period_close.close_period(*inputs, str(tmp_path))

    published = read_published(spark, str(tmp_path))
    assert_rows_equal(
        published["closing_ledger"].select("record_id", "revenue"),
        [("NEW", 1), ("OLD", 70)],
    )
    assert_rows_equal(
        published["quarantine"].select("posting_id", "reason"),
        [(0, "repeated_id"), (2, "already_in_ledger"), (3, "missing_id")],
    )
    balances = [
        ("2023-01", 200, 1, -200, 1, 3, 1, 1),
        ("2023-02", 0, 0, 70, 70, 0, 1, 0),
    ]
    assert_rows_equal(published["balances"], balances)
    assert rows(published["anomaly_log"].select("record_id")) == [("NEW",)]


def test_case_register_handles_out_of_order_changes_and_partial_writes(
    spark, odd_dir, tmp_path
):
    changes = read_rows(odd_dir, "ledger_changes")
    random.Random(2).shuffle(changes)
    register = CaseRegister(spark, str(tmp_path))
    register.open(read_ledger(spark, odd_dir))
    initial_cases = rows(register.read())

    register.apply(table(spark, "ledger_changes", changes))
    (tmp_path / "versions/changes/version=2/_SUCCESS").unlink()
    assert_rows_equal(register.read(), initial_cases)
    for batch in (changes[::2], changes[1::2] + changes[::6]):
        register.open(read_ledger(spark, odd_dir))
        register.apply(table(spark, "ledger_changes", batch))
    assert_matches_sql(register.read(), get_reference_sql("anomaly_case_job"), odd_dir)


def test_price_volume_mix_rounds_components_half_to_even(spark):
    sales = [
        ("2023-01", "A", 2, "0.05"),
        ("2023-01", "B", 2, 10),
        ("2023-01", "LOST", 1, 3),
    ]
    sales += [("2024-01", "A", 1, 1), ("2024-01", "B", 5, 30), ("2024-01", "NEW", 1, 7)]
    sales += [("2024-02", "A", 1, 1)]
    records = [
        make_record(m + p, month=m, product=p, units_sold=u, revenue=r)
        for m, p, u, r in sales
    ]
    # Revenue is 10.05 x 6 / 4 = 15.075 at the prior-year mix and 0.025 + 25 at prior-year prices.
    expected = map(Decimal, ["38", "13.05", "7", "-3", "5.03", "9.94", "5.98"])
    assert rows(price_volume_mix(table(spark, "ledger", records))) == [
        ("North", "2024-01", *expected)
    ]
