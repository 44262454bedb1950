"""Compare audit policies by the review workload each would generate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.baselines import (
    join_by_product,
    compute_moments_with_counts,
    spike_limits,
)
from ledger_audit.operators.rules import DEFAULT_POLICY
from ledger_audit.sources.tables import create_literal_table

POLICIES_PER_BLOCK = 1_000

# Predicates that evaluate the two threshold rules on an outcome. Other rules have flag columns.
_BY_THRESHOLD = {
    "revenue_spike": "spike_k * 100 <= highest_k_exceeded",
    "severe_loss": "loss_margin * 100 >= lowest_margin_undercut",
}
_GRADES = ("critical", "high", "medium", "clean")


def policy_what_if(ledger: DataFrame, policies: DataFrame) -> DataFrame:
    """Return record counts by severity and the total score for each `audit_policies` row.

    The ledger is audited once, regardless of the number of policies. Records are counted by
    outcome (their flags and the most extreme thresholds they cross), and policies are applied to
    those counts in blocks. Thresholds have four digits, so fewer than 20,000 are distinct.
    """
    policy_count, spike_ks, loss_margins = policies.selectExpr(
        "count(*)",
        "collect_set(int(CAST(spike_k AS decimal(4,2)) * 100))",
        "collect_set(int(CAST(loss_margin AS decimal(4,2)) * 100))",
    ).first()
    outcomes = _count_outcomes(ledger, spike_ks or [0], loss_margins or [0])
    score = " + ".join(
        f"if({_BY_THRESHOLD.get(name, name)}, w_{name}, 0L)"
        for name in DEFAULT_POLICY.rule_names
    )
    severity = """CASE WHEN score >= critical_from THEN 'critical'
                    WHEN score >= high_from THEN 'high'
                    WHEN score > 0 THEN 'medium'
                    ELSE 'clean' END"""
    block_count = policy_count // POLICIES_PER_BLOCK + 1
    return (
        outcomes.withColumn("block", F.expr(f"explode(sequence(0, {block_count - 1}))"))
        .join(
            policies.withColumn(
                "block", F.expr(f"pmod(hash(policy_id), {block_count})")
            ),
            "block",
        )
        .withColumn("score", F.expr(score))
        .withColumn("grade", F.expr(severity))
        .groupBy("policy_id", "policy_name")
        .agg(
            *(
                F.expr(f"sum(if(grade = '{name}', records, 0)) AS {name}")
                for name in _GRADES
            ),
            F.expr("sum(score * records) AS score_sum"),
        )
    )


def _count_outcomes(
    ledger: DataFrame, spike_ks: Sequence[int], loss_margins: Sequence[int]
) -> DataFrame:
    """Count records per outcome. Thresholds are in hundredths.

    Only records that cross the least extreme threshold are checked against the other thresholds.
    """
    k_array = _array_sql(sorted(spike_ks))
    margin_array = _array_sql(sorted(loss_margins))
    max_k_crossed = (
        f"element_at({k_array}, size(filter(limits, amount -> revenue > amount)))"
    )
    min_margin_crossed = (
        f"filter({margin_array}, bound -> {_margin_below_sql('bound')})[0]"
    )
    outcome_exprs = {
        **{
            rule.name: rule.flag
            for rule in DEFAULT_POLICY.rules
            if rule.name not in _BY_THRESHOLD
        },
        "highest_k_exceeded": f"if(revenue > limits[0], {max_k_crossed}, NULL)",
        "lowest_margin_undercut": f"if({_margin_below_sql(max(loss_margins))}, {min_margin_crossed}, NULL)",
    }
    counts = (
        join_by_product(
            ledger,
            compute_moments_with_counts(ledger),
            spike_limits(k_array).alias("limits"),
        )
        .groupBy(*(F.expr(f"{expr} AS {name}") for name, expr in outcome_exprs.items()))
        .agg(F.expr("count(*) AS records"))
    )
    # Add a zero-count outcome so that an empty ledger still produces one row per policy.
    placeholder = create_literal_table(ledger.sparkSession, [(0,)], "records bigint")
    return counts.unionByName(placeholder, allowMissingColumns=True)


def _margin_below_sql(threshold_pct: int | str) -> str:
    """Build the equivalent of `rules.margin_below_sql` for a threshold that can vary by row."""
    scaled_profit = "if(revenue < 0, -profit, profit) * 100"
    return f"coalesce({scaled_profit} < abs(nullif(revenue, 0)) * {threshold_pct}, 0 < {threshold_pct})"


def _array_sql(values: Sequence[int]) -> str:
    return f"array({', '.join(map(str, values))})"
