"""Fit rule weights from auditor labels for comparison with the manually configured weights."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.models.progress import ConvergenceMonitor
from ledger_audit.operators.labels import get_ground_truth
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.schema import KEY
from ledger_audit.sources.tables import create_literal_table


def fit_rule_weights(
    audited: DataFrame,
    labels: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    penalty: float = 1.0,
) -> DataFrame:
    """Return each rule's contribution to the log odds of a fault, plus an `intercept`.

    Fits an L2-regularized logistic regression that adds `penalty` / 2 times the squared rule
    weights to the loss. Label counts per flag combination are sufficient statistics, so one
    aggregation to at most 2 ^ rules rows replaces a ledger scan per iteration. The result is
    empty unless the labels include both faulty and valid records.
    """
    flags = policy.rule_names
    label_counts = (
        audited.join(get_ground_truth(labels), KEY)
        .groupBy(*flags)
        .agg(F.expr("count_if(faulty)"), F.expr("count_if(NOT faulty)"))
    )
    counts = np.array(sorted(label_counts.collect()), dtype=float).reshape(
        -1, len(flags) + 2
    )
    n_faulty, n_valid = counts[:, -2], counts[:, -1]
    rows = []
    if n_faulty.any() and n_valid.any():
        design = np.column_stack([counts[:, :-2], np.ones(len(counts))])
        penalties = np.append(np.full(len(flags), penalty), 0.0)
        rows = zip(
            (*flags, "intercept"),
            _fit_logistic_regression(design, n_faulty, n_valid, penalties).tolist(),
        )
    return create_literal_table(
        audited.sparkSession, rows, "term string, weight double"
    )


def _fit_logistic_regression(
    design: np.ndarray, n_faulty: np.ndarray, n_valid: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit with damped Newton steps. Each changes any log odds by at most 1, so the loss falls."""
    weights = np.zeros(design.shape[1])
    monitor = ConvergenceMonitor("Newton's method")
    while True:
        log_odds = design @ weights
        p_faulty = 1 / (1 + np.exp(-log_odds))
        p_valid = 1 / (1 + np.exp(log_odds))
        gradient = (
            design.T @ (n_valid * p_faulty - n_faulty * p_valid) + penalties * weights
        )
        curvature = (n_faulty + n_valid) * p_faulty * p_valid
        step = np.linalg.solve(
            (design.T * curvature) @ design + np.diag(penalties), gradient
        )
        weights -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-6:
            return weights
        monitor.report(np.linalg.norm(gradient))
