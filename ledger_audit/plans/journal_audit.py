"""Audit a journal of sales and returns without flagging returns that match a sale."""

from pyspark.sql import DataFrame

from ledger_audit.operators.audit import anomaly_log, audit
from ledger_audit.operators.returns import match_returns_to_sales
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.sources.publication import publish, read_published
from ledger_audit.sources.scratch import materialize, scratch_scope


def audit_journal(
    journal: DataFrame, output_dir: str, policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Publish `returns` with their matching sales, and an `anomaly_log` excluding matched returns.

    All entries, matched or not, contribute to the baselines. Returns the published datasets.
    """
    spark = journal.sparkSession
    with scratch_scope(spark):
        returns = materialize(match_returns_to_sales(journal), "returns")
        matched_return_ids = returns.filter("sale_id IS NOT NULL").selectExpr(
            "return_id AS entry_id"
        )
        reportable = audit(journal, policy).join(
            matched_return_ids, "entry_id", "left_anti"
        )
        publish(
            {"returns": returns, "anomaly_log": anomaly_log(reportable, policy)},
            output_dir,
        )
    return read_published(spark, output_dir)
