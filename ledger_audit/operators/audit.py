"""Check records against the rules, score them, and split them into flagged and clean."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.baselines import (
    compute_moments_with_counts,
    with_spike_limit,
)
from ledger_audit.operators.once import repartition_and_sort
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.schema import KEY, LEDGER_COLUMNS, LEDGER_SCHEMA, cast_to_ledger_types

LOG_COLUMNS = tuple(name for name in LEDGER_COLUMNS if name != "unit_price")


def audit(
    ledger: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    product_moments: DataFrame | None = None,
) -> DataFrame:
    """Add a flag per rule, `anomaly_score`, `is_anomaly`, `severity` and `flag_count`.

    Spikes are detected against `product_moments`, which defaults to the moments of `ledger`.
    Filter after auditing, since filtering first changes the baselines. Streaming input requires
    explicit `product_moments`.

    If the baselines can be broadcast, the ledger is scanned twice and never shuffled. Otherwise it
    is scanned three times, and all records except those with hot product keys are shuffled.

    On a large ledger, the first scan runs eagerly to size the baselines, which are materialized in
    the shared directory. They are only cleaned up if this is called within a `scratch_scope`.
    """
    ledger = cast_to_ledger_types(ledger)
    if product_moments is None:
        product_moments = compute_moments_with_counts(ledger)
    with_limits = with_spike_limit(ledger, product_moments, policy.spike_k)
    flagged = apply_rules(with_limits, policy).drop("spike_limit")
    return flagged.withColumn("anomaly_score", anomaly_score(policy)).withColumns(
        {
            "is_anomaly": is_anomaly(),
            "severity": severity(policy),
            "flag_count": flag_count(policy),
        }
    )


def audited_schema(policy: Policy = DEFAULT_POLICY) -> str:
    """Return the output schema of `audit` for an input with only the ledger columns."""
    flag_fields = ", ".join(f"{name} boolean" for name in policy.rule_names)
    score_fields = (
        "anomaly_score int, is_anomaly boolean, severity string, flag_count int"
    )
    return f"{LEDGER_SCHEMA}, {flag_fields}, {score_fields}"


def apply_rules(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add a non-null flag column per rule. Requires a `spike_limit` column."""
    return df.withColumns({rule.name: F.expr(rule.flag) for rule in policy.rules})


def anomaly_score(policy: Policy = DEFAULT_POLICY) -> Column:
    """Sum the weights of the rules that a flagged record violates."""
    return F.expr(
        " + ".join(f"if({rule.name}, {rule.weight}, 0)" for rule in policy.rules)
    )


def flag_count(policy: Policy = DEFAULT_POLICY) -> Column:
    """Count the rules that a flagged record violates."""
    return F.expr(" + ".join(f"int({name})" for name in policy.rule_names))


def is_anomaly() -> Column:
    """Return whether a record has a positive `anomaly_score` and needs review."""
    return F.expr("anomaly_score > 0")


def severity(policy: Policy = DEFAULT_POLICY) -> Column:
    """Map `anomaly_score` to a severity level: CRITICAL, HIGH, MEDIUM or CLEAN."""
    return F.expr(f"""CASE WHEN anomaly_score >= {policy.critical_from} THEN 'CRITICAL'
                 WHEN anomaly_score >= {policy.high_from} THEN 'HIGH'
                 WHEN anomaly_score > 0 THEN 'MEDIUM'
                 ELSE 'CLEAN' END""")


def anomaly_log(audited: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return anomalous records with their rule flags, sorted by descending score."""
    anomalies = audited.filter("is_anomaly")
    log = anomalies.selectExpr(
        *LOG_COLUMNS, "anomaly_score", "severity", *policy.rule_names
    )
    return repartition_and_sort(log, F.desc("anomaly_score"), KEY)


def clean_records(audited: DataFrame) -> DataFrame:
    """Return the ledger columns of all non-anomalous records, unordered."""
    return audited.filter("NOT is_anomaly").selectExpr(*LEDGER_COLUMNS)
