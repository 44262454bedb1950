"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ledger_audit import audit
from ledger_audit.operators import estimates
from ledger_audit.sources.tables import read_ledger
from tests.compare import assert_rows_equal, rows


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def ledger(spark, request):
    return read_ledger(spark, request.getfixturevalue(request.param)).repartition(
        5, "record_id"
    )


@pytest.fixture(scope="module")
def records(ledger):
    return audit(ledger).collect()


def test_quantiles_are_within_rank_error(ledger, records):
    revenues = defaultdict(list)
    for row in records:
        if row.product is not None and row.revenue is not None:
            revenues[row.product].append(row.revenue)
    quantiles = estimates.revenue_quantiles(ledger).collect()
    assert len(quantiles) == 5 * len(revenues)
    for product, pct, count, value in quantiles:
        values = sorted(revenues[product])
        ranks = range(bisect_left(values, value) + 1, bisect_right(values, value) + 1)
        assert count == len(values)
        assert any(abs(rank - count * pct / 100) <= 0.002 * count + 1 for rank in ranks)


def test_distinct_product_and_segment_counts_are_within_tolerance(ledger, records):
    groups = defaultdict(list)
    for row in records:
        if row.is_anomaly:
            groups[False, row.month].append(row)
            groups[True, None].append(row)
    result = estimates.affected_segments(audit(ledger)).collect()
    assert len(result) == len(groups)
    for all_months, month, anomalies, products, segments in result:
        group = groups[all_months, month]
        assert anomalies == len(group)
        assert products == pytest.approx(
            len({r.product for r in group} - {None}), rel=0.02
        )
        exact = len({(r.region, r.product, r.channel) for r in group})
        assert segments == pytest.approx(exact, rel=0.02)


@pytest.mark.parametrize("share", [0.02, 0.1])
def test_top_issue_products_are_exact(ledger, records, share):
    counts = Counter(
        row.product
        for row in records
        if row.negative_revenue
        or row.cost_exceeds_revenue
        or row.units_zero_revenue_exists
        if row.product is not None
    )
    expected = [pair for pair in counts.items() if pair[1] >= share * counts.total()]
    assert_rows_equal(estimates.top_issue_products(ledger, share), expected)


def test_sampled_counts_are_deterministic_and_within_tolerance(ledger, records):
    sampled = rows(estimates.sampled_issue_counts(ledger))
    assert len(sampled) == 6
    assert sampled == rows(estimates.sampled_issue_counts(ledger.coalesce(1)))
    assert sampled != rows(estimates.sampled_issue_counts(ledger, seed=1))
    for rule, sample_count, estimate, std_error in sampled:
        exact = sum(row[rule] for row in records)
        assert (estimate, std_error) == (
            10 * sample_count,
            pytest.approx((90 * sample_count) ** 0.5),
        )
        assert abs(estimate - exact) <= 15 * exact**0.5 + 20
