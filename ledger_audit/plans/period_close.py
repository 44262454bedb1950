"""Close a period: apply its postings and corrections, audit the result, and reconcile totals."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.money import total
from ledger_audit.operators.corrections import IS_DELETE, get_latest_changes
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.plans.audit_report import audit_for_report, build_report_datasets
from ledger_audit.schema import KEY, LEDGER_COLUMNS
from ledger_audit.sources.publication import publish, read_published
from ledger_audit.sources.scratch import materialize, scratch_scope

_REVENUES = (
    "opening_revenue",
    "posted_revenue",
    "corrected_revenue",
    "closing_revenue",
)


class UnbalancedCloseError(Exception):
    """Raised when a month's opening revenue plus movements does not equal its closing revenue."""


def close_period(
    ledger: DataFrame,
    feed: DataFrame,
    changes: DataFrame,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> dict[str, DataFrame]:
    """Publish `closing_ledger`, its report, the postings' `quarantine` and monthly `balances`.

    The closing ledger is first staged and validated in the shared scratch directory. If a month
    does not balance, `UnbalancedCloseError` is raised and `output_dir` is left unchanged. Returns
    the published datasets.
    """
    spark = ledger.sparkSession
    with scratch_scope(spark):
        postings = materialize(validate_postings(feed, ledger), "postings")
        valid_postings = postings.filter("reason IS NULL")
        posted_ledger = ledger.select(*LEDGER_COLUMNS).union(
            valid_postings.select(*LEDGER_COLUMNS)
        )
        latest_changes = materialize(get_latest_changes(changes), "changes")
        closing_ledger = materialize(
            _corrected(posted_ledger, latest_changes), "closing-ledger"
        )
        audited = audit_for_report(closing_ledger, policy)

        superseded = posted_ledger.join(latest_changes, KEY, "left_semi")
        balances = _compute_balances(
            ledger.selectExpr("month", "revenue AS opening_revenue"),
            postings.selectExpr(
                "month", "reason", "if(isnull(reason), revenue, 0) posted_revenue"
            ),
            latest_changes.filter(f"NOT {IS_DELETE}").selectExpr(
                "month", "revenue AS corrected_revenue"
            ),
            superseded.selectExpr("month", "-revenue AS corrected_revenue"),
            audited.selectExpr("month", "revenue AS closing_revenue", "is_anomaly"),
        )
        unbalanced = balances.filter("{} + {} + {} != {}".format(*_REVENUES)).first()
        if unbalanced:
            raise UnbalancedCloseError(
                f"Nothing was published, as this month is off: {unbalanced.asDict()}"
            )

        closing_datasets = {
            "closing_ledger": closing_ledger,
            "quarantine": postings.filter("reason IS NOT NULL"),
            "balances": balances,
        }
        publish(
            {**closing_datasets, **build_report_datasets(audited, policy)}, output_dir
        )
    return read_published(spark, output_dir)


def validate_postings(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deduplicate postings and add a rejection `reason`, which is null for valid postings.

    The reason is `missing_id`, `already_in_ledger`, or `repeated_id` if a posting with the same
    `record_id` was received earlier.
    """
    postings = materialize(feed.distinct(), "postings")
    arrival_order = "struct(received_at, posting_id)"
    id_stats = postings.groupBy(KEY).agg(
        F.expr(f"min({arrival_order}) AS first"), F.expr("count(*) AS uses")
    )
    id_stats = id_stats.join(ledger.selectExpr(KEY, "true AS taken"), KEY, "left")
    reason = f"""CASE WHEN {KEY} IS NULL THEN 'missing_id'
                      WHEN taken THEN 'already_in_ledger'
                      WHEN {arrival_order} != first THEN 'repeated_id' END"""
    joined = join_lookup(postings, id_stats, [KEY], frequency="uses")
    return joined.selectExpr(*postings.columns, f"{reason} AS reason")


def _corrected(records: DataFrame, latest_changes: DataFrame) -> DataFrame:
    upserts = latest_changes.filter(f"NOT {IS_DELETE}").select(*LEDGER_COLUMNS)
    return records.join(latest_changes, KEY, "left_anti").unionByName(upserts)


def _compute_balances(*dfs: DataFrame) -> DataFrame:
    movements = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    monthly_balances = movements.groupBy("month").agg(
        *(total(name).alias(name) for name in _REVENUES),
        F.expr("count(reason) AS rejected_postings"),
        F.expr("count(is_anomaly) AS closing_records"),
        F.expr("count_if(is_anomaly) AS anomalies"),
    )
    return materialize(monthly_balances, "balances")
