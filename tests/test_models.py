"""Tests for model accuracy on held-out months, data leakage and edge-case inputs."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import partial
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from ledger_audit.models import faults
from ledger_audit.models.forecast import forecast_region_revenue
from ledger_audit.queries import estimates
from ledger_audit.queries.audit import anomaly_log
from ledger_audit.sources.publication import run_concurrently
from tests.builders import read_rows, make_record, table, write_tables
from tests.compare import assert_rows_equal, rows

TEST_MONTHS = {f"2024-{month:02}" for month in range(7, 13)}


@pytest.fixture(scope="module")
def ledger(medium_dir):
    return {row["record_id"]: row for row in read_rows(medium_dir, "ledger")}


@pytest.fixture(scope="module")
def verdicts(medium_dir):
    labels = read_rows(medium_dir, "ledger_labels")
    return {row["record_id"]: row["anomaly_type"] or None for row in labels}


def area_under_curve(scores, labels):
    negatives = sorted(score for key, score in scores.items() if not labels[key])
    positives = [score for key, score in scores.items() if labels[key]]
    return fmean(
        (bisect_left(negatives, s) + bisect_right(negatives, s)) / 2 for s in positives
    ) / len(negatives)


def held_out_predictions(result):
    return {row[0]: row[-1] for row in result.filter("data_split = 'test'").collect()}


def test_fault_classifier_has_high_auc_and_is_calibrated(
    spark, medium_dir, ledger, verdicts
):
    scores = held_out_predictions(estimates.fault_classifier(spark, medium_dir))
    assert set(scores) == {
        k for k in ledger if k in verdicts and ledger[k]["month"] in TEST_MONTHS
    }
    assert area_under_curve(scores, verdicts) > 0.96
    fault_rate = fmean(bool(verdicts[key]) for key in scores)
    assert fmean(scores.values()) == pytest.approx(fault_rate, abs=0.01)


def test_fault_type_classifier_has_low_error_rate(spark, medium_dir, verdicts):
    predicted = held_out_predictions(estimates.fault_type_classifier(spark, medium_dir))
    error_count = sum(label != verdicts[key] for key, label in predicted.items())
    assert error_count <= 0.2 * sum(bool(verdicts[key]) for key in predicted)


def test_rare_fault_types_are_used_in_training_but_never_predicted(spark, monkeypatch):
    weight_totals, original_judge = [], faults._judge

    def judge_spy(records, examples, *args, **kwargs):
        weight_totals.append(examples.agg(F.sum("weight")).first()[0])
        return original_judge(records, examples, *args, **kwargs)

    monkeypatch.setattr(faults, "_judge", judge_spy)
    fault_types = ["sign_flip"] * 3 + ["a", "b", "c", "d", "e"] + [None] * 4
    records = [
        make_record(str(n), revenue=-100 if name else 100)
        for n, name in enumerate(fault_types)
    ]
    labels = [
        {"record_id": n, "anomaly_type": name} for n, name in enumerate(fault_types)
    ]
    predicted = faults.predict_fault_types(
        table(spark, "ledger", records),
        table(spark, "ledger_labels", labels),
        F.lit(False),
    )
    assert Counter(row.predicted_type for row in predicted.collect()) == {
        "sign_flip": 8,
        None: 4,
    }
    assert weight_totals == [len(fault_types)]


def test_outlier_scores_detect_faults_without_labels(spark, medium_dir, verdicts):
    scores = dict(estimates.unsupervised_outlier_scores(spark, medium_dir).collect())
    assert (
        area_under_curve({k: s for k, s in scores.items() if k in verdicts}, verdicts)
        > 0.9
    )


def test_expected_cost_model_beats_global_ratio_baseline(spark, medium_dir, ledger):
    sales = [
        r for r in ledger.values() if (r["revenue"] or 0) > 0 and r["cost"] is not None
    ]
    ratios = {row["record_id"]: float(row["cost"] / row["revenue"]) for row in sales}
    global_ratio = median(
        ratios[r["record_id"]] for r in sales if r["month"] not in TEST_MONTHS
    )
    predicted = held_out_predictions(estimates.expected_cost_model(spark, medium_dir))
    errors = [
        abs(cost / float(ledger[k]["revenue"]) - ratios[k])
        for k, cost in predicted.items()
    ]
    assert median(errors) < 0.6 * median(
        abs(global_ratio - ratios[key]) for key in predicted
    )


def test_region_imputation_is_no_worse_than_per_product_mode(spark, medium_dir, ledger):
    region_counts = defaultdict(Counter)
    for row in ledger.values():
        if row["region"] and row["month"] not in TEST_MONTHS:
            region_counts[row["product"]][row["region"]] += 1
    mode_by_product = {
        product: counts.most_common(1)[0][0]
        for product, counts in region_counts.items()
    }
    imputed = estimates.missing_region_imputation(spark, medium_dir)
    predicted = held_out_predictions(imputed.drop("confidence"))
    correct_count = sum(
        ledger[key]["region"] == region for key, region in predicted.items()
    )
    test_rows = [ledger[key] for key in predicted]
    assert correct_count >= sum(
        row["region"] == mode_by_product.get(row["product"]) for row in test_rows
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir, ledger):
    revenue = Counter()
    for row in ledger.values():
        revenue[row["region"], row["month"]] += max(row["revenue"] or 0, 0)
    error = naive_error = 0
    forecasts = estimates.monthly_revenue_forecast(spark, medium_dir)
    for region, month, actual, forecast in rows(forecasts):
        assert actual == revenue[region, month]
        error += abs(forecast - float(actual))
        naive_error += abs(revenue[region, month.replace("2024", "2023")] - actual)
    assert 0 < error < naive_error


def test_forecast_falls_back_to_mean_for_short_history(spark):
    history = [
        make_record("A", month="2024-08"),
        make_record("B", month="2024-09", revenue=300),
    ]
    new_region_record = make_record("C", month="2024-10", region="South")
    result = forecast_region_revenue(
        table(spark, "ledger", [*history, new_region_record]), "2024-10", 1
    )
    assert_rows_equal(result, [("North", "2024-10", 0, 200.0)])


def test_clusters_cover_all_anomalies_with_high_purity(spark, medium_dir, verdicts):
    clustered = estimates.anomaly_clusters(spark, medium_dir).collect()
    anomaly_ids = rows(anomaly_log(spark, medium_dir).select("record_id"))
    assert_rows_equal([(row.record_id,) for row in clustered], anomaly_ids)
    sizes = Counter(row.cluster_id for row in clustered)
    assert all(row.cluster_records == sizes[row.cluster_id] for row in clustered)

    label_counts = defaultdict(Counter)
    for row in clustered:
        if row.record_id in verdicts:
            label_counts[row.cluster_id][verdicts[row.record_id]] += 1
    majority_count = sum(max(counts.values()) for counts in label_counts.values())
    assert majority_count > 0.8 * sum(
        counts.total() for counts in label_counts.values()
    )


def test_large_data_code_paths_give_same_predictions(spark, odd_dir, request):
    queries = (
        estimates.expected_cost_model,
        estimates.missing_region_imputation,
        estimates.unsupervised_outlier_scores,
    )
    expected = {query: rows(query(spark, odd_dir)) for query in queries}
    request.getfixturevalue("as_if_large")

    def assert_same_predictions(query):
        assert_rows_equal(query(spark, odd_dir), expected[query])

    run_concurrently(
        spark, [partial(assert_same_predictions, query) for query in queries]
    )


@pytest.mark.parametrize(
    ("query", "hidden", "shown"),
    [
        (estimates.fault_classifier, {}, "fault_probability"),
        (estimates.fault_type_classifier, {}, "predicted_type"),
        (estimates.expected_cost_model, {"cost": 1, "profit": 1}, "expected_cost"),
        (
            estimates.missing_region_imputation,
            {"region": "Elsewhere"},
            "predicted_region",
        ),
    ],
)
def test_held_out_targets_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, query, hidden, shown
):
    records = read_rows(odd_dir, "ledger")
    labels = read_rows(odd_dir, "ledger_labels")
    held_out = {row["record_id"]: row for row in records if row["month"] in TEST_MONTHS}
    for row in held_out.values():
        row.update({name: value for name, value in hidden.items() if row[name]})
    for row in labels:
        if row["record_id"] in held_out:
            row["anomaly_type"] = "something_else"
    altered_dir = write_tables(tmp_path, ledger=records, ledger_labels=labels)
    before, after = (
        query(spark, d).select("record_id", shown) for d in (odd_dir, altered_dir)
    )
    assert_rows_equal(after, rows(before))


@pytest.mark.parametrize(
    ("query", "column", "lowest", "highest"),
    [
        (estimates.fault_classifier, "fault_probability", 0, 1),
        (estimates.unsupervised_outlier_scores, "outlier_score", 0, math.inf),
        (estimates.expected_cost_model, "expected_cost", -math.inf, math.inf),
        (estimates.missing_region_imputation, "confidence", 0, 1),
        (estimates.monthly_revenue_forecast, "forecast_revenue", 0, math.inf),
        (estimates.anomaly_clusters, "cluster_id", 1, 10),
    ],
)
@pytest.mark.parametrize(
    "tables", ["odd", "nothing to learn from", "one record to learn from"]
)
def test_predictions_are_finite_and_in_range(
    spark, odd_dir, tmp_path, tables, query, column, lowest, highest
):
    records = [make_record("TEST", month="2024-07", product=None, units_sold=0)]
    records += [make_record("TRAIN")] if tables == "one record to learn from" else []
    labels = [
        {"record_id": row["record_id"], "anomaly_type": "units_lost"} for row in records
    ]
    minimal_dir = write_tables(tmp_path, ledger=records, ledger_labels=labels)
    result = query(spark, odd_dir if tables == "odd" else minimal_dir)
    values = [row[column] for row in result.collect()]
    assert values
    assert all(math.isfinite(value) and lowest <= value <= highest for value in values)
