"""Tests that suggested corrections reverse injected faults and skip all other records."""

from ledger_audit.operators.integrity import find_inconsistent_measures
from ledger_audit.operators.preparation import derive_measures, inject_faults
from ledger_audit.operators.repairs import suggest_corrections
from ledger_audit.schema import LEDGER_COLUMNS
from ledger_audit.sources.tables import read_ledger, read_table
from tests.builders import make_record, table
from tests.compare import assert_rows_equal, rows

REPAIRABLE_FAULTS = {
    "Negative Revenue": "sign_flip",
    "Revenue Spike": "extra_digit",
    "Zero Revenue": "amount_lost",
    "Units Zero but Revenue Non-Zero": "units_lost",
}


def test_corrections_exactly_reverse_injected_faults(spark, medium_dir):
    bookings = read_table(spark, medium_dir, "bookings")
    valid_df = derive_measures(bookings).filter("revenue > 0 AND cost IS NOT NULL")
    faulty_df = inject_faults(valid_df)
    labels = dict(faulty_df.select("record_id", "anomaly_type").collect())
    expected = [
        (*r, REPAIRABLE_FAULTS[labels[r[0]]])
        for r in rows(valid_df)
        if labels[r[0]] in REPAIRABLE_FAULTS
    ]
    assert len(expected) > 300
    assert_rows_equal(
        suggest_corrections(faulty_df).select(*LEDGER_COLUMNS, "fault"), expected
    )


def test_skips_returns_missing_prices_and_unexplained_discrepancies(spark):
    records = [
        make_record("RETURN", units_sold=-10, revenue=-100),
        make_record("NO PRICE", unit_price=None, revenue=-100),
        make_record("FREE", unit_price=0, units_sold=0),
        make_record("UNCLEAR", revenue=123),
        make_record("TWO DIGITS", revenue=10000),
    ]
    suggestions = suggest_corrections(table(spark, "ledger", records))
    assert rows(suggestions.select("record_id", "revenue", "revenue_change")) == [
        ("TWO DIGITS", 100, -9900)
    ]


def test_suggestions_for_edge_case_records_are_consistent(spark, odd_dir):
    suggestions = suggest_corrections(read_ledger(spark, odd_dir))
    assert suggestions.count() > 0
    assert rows(find_inconsistent_measures(suggestions)) == []


def test_corrects_sign_of_return_with_positive_revenue(spark):
    ledger = table(
        spark, "ledger", [make_record("RETURN", units_sold=-10, revenue=100)]
    )
    assert rows(suggest_corrections(ledger).select("revenue", "fault")) == [
        (-100, "sign_flip")
    ]
