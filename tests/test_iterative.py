"""Tests for iterative algorithms with no SQL equivalent, using brute-force references."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ledger_audit import audit
from ledger_audit.models import additive
from ledger_audit.models.margins import margin_effects
from ledger_audit.models.progress import ConvergenceMonitor
from ledger_audit.models.rule_weights import fit_rule_weights
from ledger_audit.operators import clipping
from ledger_audit.operators.rules import DEFAULT_WEIGHTS
from ledger_audit.operators.segments import (
    find_anomaly_hotspots,
    find_root_cause_segments,
)
from ledger_audit.schema import DIMENSIONS
from ledger_audit.sources.tables import read_ledger, read_table
from tests.builders import read_rows, make_record, table
from tests.compare import assert_rows_equal, rows


def reference_sigma_clip(ledger):
    revenues_by_product = defaultdict(list)
    for row in ledger:
        if row["product"] is not None and row["revenue"] is not None:
            revenues_by_product[row["product"]].append(
                (row["record_id"], Fraction(row["revenue"]))
            )
    for product, remaining in revenues_by_product.items():
        iteration = 0
        while len(remaining) > 1:
            iteration += 1
            mean = sum(value for _, value in remaining) / len(remaining)
            variance = sum((value - mean) ** 2 for _, value in remaining) / (
                len(remaining) - 1
            )
            spikes = [
                (k, v)
                for k, v in remaining
                if v > mean and (v - mean) ** 2 > 9 * variance
            ]
            if not spikes:
                break
            for key, value in spikes:
                remaining.remove((key, value))
                yield key, product, value, iteration, mean + 3 * variance**0.5


def reference_drilldown(audited):
    remaining = [row.asDict() for row in audited.collect()]
    grouping_sets = [*combinations(DIMENSIONS, 1), *combinations(DIMENSIONS, 2)]
    for rank in range(1, 6):
        segments = defaultdict(list)
        for row in remaining:
            for group_cols in grouping_sets:
                if all(row[name] for name in group_cols):
                    segments[
                        tuple(row[d] if d in group_cols else "" for d in DIMENSIONS)
                    ].append(row)
        base_rate = Fraction(
            sum(row["is_anomaly"] for row in remaining), len(remaining) or 1
        )
        anomaly_counts = {
            key: sum(row["is_anomaly"] for row in group)
            for key, group in segments.items()
        }
        excess = {
            key: anomaly_counts[key] - len(segments[key]) * base_rate
            for key in segments
        }
        best = min(segments, key=lambda key: (-excess[key], key), default=None)
        if best is None or excess[best] <= 0:
            return
        yield rank, *(v or None for v in best), len(segments[best]), anomaly_counts[
            best
        ], float(excess[best])
        remaining = [row for row in remaining if row not in segments[best]]


def reference_least_squares(ledger):
    sales = [row for row in ledger if row["revenue"] and row["profit"] is not None]
    sales = [row for row in sales if abs(row["profit"]) <= row["revenue"]]
    cells = [tuple(row[name] for name in DIMENSIONS) for row in sales]
    levels = list({level for cell in cells for level in enumerate(cell)})
    design = np.array(
        [[cell[index] == value for index, value in levels] for cell in cells], float
    )
    margins = np.array([float(row["profit"]) / float(row["revenue"]) for row in sales])
    fitted = design @ np.linalg.lstsq(design, margins, rcond=1e-10)[0]
    return Counter(cells), dict(zip(cells, fitted))


def assert_least_squares(result, ledger):
    counts, fitted = reference_least_squares(ledger)
    actual = {tuple(row[:4]): row for row in result.collect()}
    assert {cell: row.records for cell, row in actual.items()} == counts
    assert (
        max(abs(row.expected_margin - fitted[cell]) for cell, row in actual.items())
        < 1e-7
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_sigma_clipping(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = list(reference_sigma_clip(read_rows(data_dir, "ledger")))
    assert max(row[3] for row in expected) > 2
    assert_rows_equal(
        clipping.sigma_clipped_spikes(read_ledger(spark, data_dir)), expected
    )


def test_sigma_clipping_across_slices_and_blocks(
    spark, odd_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(clipping, "AMOUNTS_PER_BLOCK", 4)
    result = clipping.sigma_clipped_spikes(read_ledger(spark, odd_dir))
    assert_rows_equal(result, reference_sigma_clip(read_rows(odd_dir, "ledger")))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_drilldown(spark, request, tables):
    audited = audit(read_ledger(spark, request.getfixturevalue(tables)))
    assert_rows_equal(
        find_root_cause_segments(audited), reference_drilldown(audited), ordered=True
    )


def test_drilldown_prefers_broader_segment_and_stops_when_no_anomalies_remain(spark):
    ledger = [make_record("OK"), make_record("BAD", channel="Retail", units_sold=0)]
    result = find_root_cause_segments(audit(table(spark, "ledger", ledger)))
    assert rows(result) == [(1, None, None, None, "Retail", 1, 1, 0.5)]


@pytest.mark.parametrize(("faulty", "listed"), [(19, False), (20, True)])
def test_hotspot_threshold_is_exclusive(spark, faulty, listed):
    # At a 10% overall anomaly rate, 19 in 100 is exactly three standard deviations above the mean.
    ledger = [
        make_record(f"S{n}", region="South", units_sold=int(n >= faulty))
        for n in range(100)
    ]
    ledger += [
        make_record(f"N{n}", units_sold=int(n >= 30 - faulty)) for n in range(200)
    ]
    assert (
        bool(rows(find_anomaly_hotspots(audit(table(spark, "ledger", ledger)))))
        == listed
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_margin_effects(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fitted = margin_effects(read_ledger(spark, data_dir))
    assert_least_squares(fitted, read_rows(data_dir, "ledger"))


def test_margin_effects_with_too_many_levels_to_solve_directly(spark, monkeypatch):
    monkeypatch.setattr(additive, "MAX_DIRECT_LEVELS", 2)
    cases = [("A", "North", 10), ("A", None, 30), ("A", None, 35), (None, "North", 60)]
    cases += [(None, None, 20), ("B", "South", -50)]
    ledger = [
        make_record(f"R{n}", product=product, region=region, profit=profit)
        for n, (product, region, profit) in enumerate(cases)
    ]
    assert_least_squares(margin_effects(table(spark, "ledger", ledger)), ledger)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_gradient_is_zero_at_fitted_weights(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    audited = audit(read_ledger(spark, data_dir))
    labels = read_table(spark, data_dir, "ledger_labels")
    coefficients = dict(fit_rule_weights(audited, labels).collect())

    labelled = audited.join(labels, "record_id").collect()
    flags = np.array(
        [[row[name] for name in DEFAULT_WEIGHTS] for row in labelled], float
    )
    weights = np.array([coefficients[name] for name in DEFAULT_WEIGHTS])
    predicted = 1 / (1 + np.exp(-(flags @ weights + coefficients["intercept"])))
    errors = predicted - np.array([bool(row.anomaly_type) for row in labelled])
    assert abs(errors.sum()) < 1e-7
    assert np.abs(flags.T @ errors + weights).max() < 1e-7


def test_fit_rule_weights_returns_empty_for_single_class_labels(spark):
    audited = audit(table(spark, "ledger", [make_record("A")]))
    labels = table(
        spark, "ledger_labels", [{"record_id": "A", "anomaly_type": "sign_flip"}]
    )
    assert rows(fit_rule_weights(audited, labels)) == []


def test_convergence_monitor_allows_progress_and_raises_on_stall():
    monitor = ConvergenceMonitor("Solver", patience=3)
    for error in [*range(1000, 0, -1), 5, 4]:
        monitor.report(error)
    with pytest.raises(ArithmeticError, match="Solver stalled"):
        monitor.report(1)
    with pytest.raises(ArithmeticError):
        ConvergenceMonitor("Solver").report(float("nan"))


def test_fit_rule_weights_raises_instead_of_looping_on_nan_penalty(spark, odd_dir):
    audited = audit(read_ledger(spark, odd_dir))
    labels = read_table(spark, odd_dir, "ledger_labels")
    with pytest.raises(ArithmeticError, match="stalled"):
        fit_rule_weights(audited, labels, penalty=float("nan"))
