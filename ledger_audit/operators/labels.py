"""Profile fault labels and evaluate the rules against them.

A label is an auditor's finding or the name of an injected fault. Null and empty both mean no fault.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.money import rounded_percent
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.schema import KEY, LABEL

_HAS_LABEL = f"{LABEL} != ''"


def label_rate(labels: DataFrame, weight: str = "1") -> DataFrame:
    """Return one row with the total record count and the count and percentage with a fault label.

    `weight` is a SQL expression for the number of records that each row represents.
    """
    counts = labels.selectExpr(
        f"coalesce(sum({weight}), 0) AS total_records",
        f"coalesce(sum({weight}) FILTER (WHERE {_HAS_LABEL}), 0) AS labelled",
    )
    labelled_pct = rounded_percent("labelled", "total_records", 1, half_even=True)
    return counts.withColumn("labelled_pct", labelled_pct.cast("double"))


def label_counts(labels: DataFrame, weight: str = "1") -> DataFrame:
    """Count records per fault label, most frequent first."""
    counts = (
        labels.filter(_HAS_LABEL).groupBy(LABEL).agg(F.expr(f"sum({weight}) AS count"))
    )
    return counts.orderBy(F.desc("count"), LABEL)


def get_ground_truth(labels: DataFrame) -> DataFrame:
    """Return each reviewed record's label (null if it has no fault) and a `faulty` flag."""
    return labels.selectExpr(
        KEY,
        f"nullif({LABEL}, '') AS {LABEL}",
        f"coalesce({_HAS_LABEL}, false) AS faulty",
    )


def rule_label_evaluation(
    audited: DataFrame, labels: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count each rule's hits and the records flagged by any rule, per ground-truth label."""
    return (
        audited.join(get_ground_truth(labels), KEY)
        .groupBy(LABEL)
        .agg(
            F.expr("count(*) AS records"),
            *(F.expr(f"count_if({name}) AS {name}") for name in policy.rule_names),
            F.expr("count_if(flag_count > 0) AS flagged"),
        )
        .withColumn("flagged_share", F.expr("flagged / records"))
    )


def score_threshold_curve(
    audited: DataFrame, labels: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute precision and recall on the reviewed records at every possible score threshold.

    Records are first aggregated to counts by score and `faulty` flag, which the rule weights limit
    to a few dozen rows. Thresholds are evaluated on those counts.
    """
    max_score = sum(max(rule.weight, 0) for rule in policy.rules)
    counts = (
        audited.join(get_ground_truth(labels), KEY)
        .groupBy("anomaly_score", "faulty")
        .count()
    )

    def count_sql(condition: str) -> str:
        return f"aggregate(counts, 0L, (sum, c) -> sum + if({condition}, c.count, 0))"

    return (
        counts.selectExpr("collect_list(struct(*)) AS counts")
        .selectExpr("counts", f"explode(sequence(1, {max(max_score, 1)})) AS min_score")
        .selectExpr(
            "min_score",
            count_sql("c.faulty AND c.anomaly_score >= min_score")
            + " AS true_positives",
            count_sql("NOT c.faulty AND c.anomaly_score >= min_score")
            + " AS false_positives",
            count_sql("c.faulty AND c.anomaly_score < min_score")
            + " AS false_negatives",
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
            "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
        )
    )


def detection_by_label(classified: DataFrame) -> DataFrame:
    """Count total and flagged records per label, with a breakdown by `severity`."""
    return classified.groupBy(LABEL).agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(severity != 'CLEAN') AS flagged"),
        F.expr("count_if(severity = 'CRITICAL') AS critical"),
        F.expr("count_if(severity = 'HIGH') AS high"),
        F.expr("count_if(severity = 'MEDIUM') AS medium"),
    )
