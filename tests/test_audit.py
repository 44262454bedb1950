"""Test audit rules, summaries and reconciliation against hand-calculated results."""

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_audit import Policy, Rule, anomaly_log, audit, clean_records
from ledger_audit.operators import (
    baselines,
    reconciliation,
    report_tables,
    summaries,
    what_if,
)
from ledger_audit.operators.rules import DEFAULT_WEIGHTS
from ledger_audit.sources.tables import create_literal_table, read_ledger, read_table
from tests.builders import make_record, make_sales, table
from tests.compare import assert_rows_equal, rows

EDGE_COLUMNS = ("month", "region", "product", "units_sold", "revenue", "cost", "profit")
# Each record's input values, followed by its expected score and severity.
EDGE_CASES = {
    "E01": ("2023-01", "North", "A", 10, 100, 60, 40, 0, "CLEAN"),
    "E02": ("2023-01", "North", "A", 10, -100, 60, 40, 11, "CRITICAL"),
    "E03": ("2023-01", "South", "A", 10, 0, 60, 40, 5, "CRITICAL"),
    "E04": ("2023-02", "South", "A", 10, 100, 150, -50, 6, "CRITICAL"),
    "E05": ("2023-02", "North", "A", 0, 100, 60, 40, 2, "MEDIUM"),
    "E06": ("2023-02", None, "A", 10, 100, 60, 40, 1, "MEDIUM"),
    "E07": ("2023-02", "South", "A", 10, 100, 120, -20, 3, "HIGH"),
    "E08": ("2023-03", "East", "A", 0, 0, 0, 0, 0, "CLEAN"),
    "E09": ("2023-02", "", "A", 0, 100, 60, 40, 3, "HIGH"),
    "E10": ("2023-01", "West", "B", 10, None, 60, None, 0, "CLEAN"),
    "E11": ("2023-02", "North", "C", 10, 1000, 600, 400, 0, "CLEAN"),
    "E12": ("2023-01", "North", "A", 10, -200, 60, -260, 8, "CRITICAL"),
}


@pytest.fixture(scope="module")
def edge(spark):
    records = [
        make_record(key, **dict(zip(EDGE_COLUMNS, case)))
        for key, case in EDGE_CASES.items()
    ]
    return table(spark, "ledger", records)


@pytest.fixture(scope="module")
def audited(edge):
    return audit(edge)


def ids(df):
    return [row.record_id for row in df.collect()]


def test_scores_and_severities(audited):
    expected = [(key, *case[-2:]) for key, case in EDGE_CASES.items()]
    assert_rows_equal(
        audited.select("record_id", "anomaly_score", "severity"), expected
    )


def test_anomaly_log_sorts_by_descending_score_and_complements_clean_records(audited):
    assert ids(anomaly_log(audited)) == [
        "E02",
        "E12",
        "E04",
        "E03",
        "E07",
        "E09",
        "E05",
        "E06",
    ]
    assert sorted(ids(clean_records(audited))) == ["E01", "E08", "E10", "E11"]
    assert rows(summaries.count_records(anomaly_log(audited))) == [(8,)]


def test_summaries_sum_only_positive_revenue(audited):
    assert rows(summaries.kpi_summary(audited)) == [(12, 4, 8, 4, 2, 1600)]
    assert rows(summaries.region_summary(audited)) == [
        ("East", 1, 0, 0, 0, None),
        ("North", 5, 1200, 260, 3, 28.89),
        ("South", 3, 200, -30, 3, -15.0),
        ("West", 1, 0, 0, 0, None),
    ]
    assert rows(summaries.monthly_trend(audited)) == [
        ("2023-01", 100, 40, 0, 40.0),
        ("2023-02", 1500, 450, 5, 30.0),
    ]
    assert rows(summaries.product_summary(audited)) == [
        ("A", 600, 40, 5),
        ("C", 1000, 10, 0),
    ]


def test_issue_counts_break_ties_by_rule_order_and_omit_rules_without_violations(
    audited,
):
    assert rows(summaries.issue_counts(audited)) == [
        ("cost_exceeds_revenue", 5),
        ("negative_revenue", 2),
        ("severe_loss", 2),
        ("units_zero_revenue_exists", 2),
        ("missing_region", 2),
        ("zero_revenue", 1),
    ]


def test_reconciliation_sums_signed_revenue(edge):
    assert rows(reconciliation.region_reconciliation(edge)) == [
        ("North", 5, 900, 260, 28.89),
        ("South", 3, 200, -30, -15.0),
        ("East", 1, 0, 0, None),
        ("West", 1, None, None, None),
    ]
    assert rows(reconciliation.monthly_reconciliation(edge, with_count=False)) == [
        ("2023-01", -200, -140, 70.0),
        ("2023-02", 1500, 450, 30.0),
        ("2023-03", 0, 0, None),
    ]
    assert rows(reconciliation.product_issue_counts(edge)) == [
        ("A", 10, 2, 5, 2),
        ("B", 1, 0, 0, 0),
        ("C", 1, 0, 0, 0),
    ]


def test_reconciliation_lists(edge):
    assert ids(reconciliation.negative_revenue_records(edge)) == ["E12", "E02"]
    assert ids(reconciliation.cost_overruns(edge)) == [
        "E12",
        "E02",
        "E03",
        "E04",
        "E07",
    ]
    assert sorted(ids(reconciliation.zero_unit_sales(edge))) == ["E05", "E09"]


def test_report_tables_format_values_for_display(audited):
    assert rows(report_tables.kpi_cards(audited))[-1] == (
        5,
        "💰 Clean Revenue",
        "₹1,600",
    )
    assert rows(report_tables.region_report(audited))[:3] == [
        ("East", 1, "₹0", "₹0", 0, "N/A"),
        ("North", 5, "₹1,200", "₹260", 3, "28.9%"),
        ("South", 3, "₹200", "₹-30", 3, "-15.0%"),
    ]
    top_anomaly = report_tables.anomaly_log_report(audited).first()
    assert (top_anomaly.negative_revenue, top_anomaly.revenue_spike) == ("⚠ FLAG", "✓")


def test_audit_and_reconciliation_use_different_standard_deviations(spark):
    ledger = table(
        spark,
        "ledger",
        make_sales("BOTH", [100] * 10 + [1000])
        + make_sales("SPLIT", [100] * 9 + [130, 200])
        + make_sales("SMALL", [100] * 4 + [100000])
        + make_sales("DIP", [1000] * 10 + [100])
        + make_sales("FLAT", ["0.07"] * 11)
        + make_sales("EXACTLY3", ["19.99"] * 9 + ["199.90"]),
    )
    spikes = reconciliation.revenue_spikes(ledger, with_baseline=False)
    assert ids(audit(ledger).filter("revenue_spike")) == ["BOTH010"]
    assert spikes.columns == ["record_id", "region", "product", "revenue", "z_score"]
    assert rows(spikes.select("record_id", "z_score")) == [
        ("BOTH010", 3.16),
        ("SPLIT010", 3.02),
    ]
    assert ids(reconciliation.spike_path_disagreement(ledger)) == ["SPLIT010"]


def test_null_product_never_spikes_and_whitespace_region_is_not_missing(spark):
    records = [
        {**row, "product": None}
        for row in make_sales("X", [100] * 20 + [9999], region=" ")
    ]
    assert ids(anomaly_log(audit(table(spark, "ledger", records)))) == []


def test_margin_exactly_at_threshold_is_not_severe_loss(spark):
    records = [
        make_record("ON", revenue="0.70", profit="-0.14"),
        make_record("BELOW", revenue="0.70", profit="-0.15"),
    ]
    assert ids(audit(table(spark, "ledger", records)).filter("severe_loss")) == [
        "BELOW"
    ]


def test_nan_counts_as_missing_and_extra_columns_pass_through(edge):
    nan_cost_df = edge.withColumns({"cost": F.lit(float("nan")), "note": F.lit("kept")})
    row = audit(nan_cost_df).filter("record_id = 'E01'").first()
    assert (row.cost, row.severity, row.note) == (None, "CLEAN", "kept")


def test_policy_changes_weights_and_adds_rules(edge):
    policy = Policy(
        weights={"missing_region": 0},
        critical_from=7,
        extra_rules=(Rule("large_sale", 7, "revenue >= 1000"),),
    )
    anomalies = {
        row.record_id: row for row in anomaly_log(audit(edge, policy), policy).collect()
    }
    assert "E06" not in anomalies
    assert (anomalies["E11"].large_sale, anomalies["E11"].severity) == (
        True,
        "CRITICAL",
    )
    assert anomalies["E04"].severity == "HIGH"


def test_policy_what_if_matches_separate_audits(spark, odd_dir):
    ledger = read_ledger(spark, odd_dir)
    policies = read_table(spark, odd_dir, "audit_policies")
    agg_exprs = ("count_if(severity = 'CRITICAL')", "sum(anomaly_score)")
    expected = [
        (
            row.policy_id,
            *audit(ledger, Policy.from_row(row)).selectExpr(*agg_exprs).first(),
        )
        for row in policies.collect()
    ]
    comparison_df = what_if.policy_what_if(ledger, policies)
    assert_rows_equal(
        comparison_df.select("policy_id", "critical", "score_sum"), expected
    )


def test_policy_rejects_unknown_and_duplicate_rule_names():
    with pytest.raises(ValueError, match="unknown rules: spike"):
        Policy(weights={"spike": 1})
    with pytest.raises(ValueError, match="name of its own"):
        Policy(extra_rules=(Rule("severe_loss", 1, "true"),))


def test_scores_match_weighted_issue_counts_and_do_not_depend_on_partitioning(
    spark, odd_dir
):
    ledger = read_ledger(spark, odd_dir)
    result = audit(ledger)
    issue_counts = dict(summaries.issue_counts(result).collect())
    total_flags, total_score = result.selectExpr(
        "sum(flag_count)", "sum(anomaly_score)"
    ).first()
    assert total_flags == sum(issue_counts.values())
    assert total_score == sum(
        DEFAULT_WEIGHTS[name] * count for name, count in issue_counts.items()
    )
    assert_rows_equal(audit(ledger.repartition(7)), rows(result))


def test_moments_are_exact_over_full_amount_range(spark):
    cents = [
        sign * (base**n - 1)
        for sign in (1, -1, 1)
        for base in (2, 8, 10)
        for n in range(15)
    ]
    ledger = table(
        spark, "ledger", make_sales("A", [Decimal(c) / 100 for c in cents] + [None])
    )
    expected = ("A", len(cents), sum(cents), sum(c * c for c in cents))
    assert rows(baselines.compute_moments(ledger)) == [expected]


CENTS = st.integers(-9, 9) | st.integers(-(10**9), 10**9)
COPIES = st.sampled_from([1, 9, 15, 10**9])
AMOUNTS_WITH_COPIES = st.lists(st.tuples(CENTS, COPIES), min_size=2, max_size=4)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    groups=st.lists(AMOUNTS_WITH_COPIES, min_size=30, max_size=30),
    k=st.sampled_from(["3", "2.75", "1"]),
    population=st.booleans(),
)
def test_spike_limit_is_largest_cent_amount_within_threshold(
    spark, groups, k, population
):
    sums = [
        [sum(c**power * n for c, n in group) for power in range(3)] for group in groups
    ]
    moments = create_literal_table(
        spark,
        [(n, Decimal(s), Decimal(q)) for n, s, q in sums],
        baselines.MOMENTS_SCHEMA,
    )
    limits = rows(moments.select(baselines.spike_limit(Decimal(k), population)))

    for (n, s, q), (limit,) in zip(sums, limits):
        variance = (q - Fraction(s * s, n)) / (n if population else n - 1)
        deviations = [int(limit * 100) + offset - Fraction(s, n) for offset in (0, 1)]
        exceeds_threshold = [
            d > 0 and d**2 > Fraction(k) ** 2 * variance for d in deviations
        ]
        assert exceeds_threshold == [False, True]
