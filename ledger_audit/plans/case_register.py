"""Track cases for flagged records: when each opened, what closed it, and whether it recurred.

A case is a run of consecutive versions of a record that all score above 0. A late-arriving change
can split, merge or renumber a record's cases, so every version's score is retained. Each case is
stored on the version that opens it, so a single merge updates both versions and cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.operators.audit import audit
from ledger_audit.operators.baselines import compute_moments
from ledger_audit.operators.corrections import CHANGE_ORDER, IS_DELETE
from ledger_audit.operators.lookup import join_lookup, join_null_safe
from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.plans.stored_policy import require_matching_policy, store_policy
from ledger_audit.schema import KEY
from ledger_audit.sources.keyed_table import KeyedTable
from ledger_audit.sources.scratch import materialize, scratch_scope
from ledger_audit.sources.tables import create_literal_table

# The initial ledger version has null change columns, and a deleted version has a null score.
_VERSION_COLUMNS = (KEY, *CHANGE_ORDER, "score")
_SCHEMA = (
    "record_id string, changed_at timestamp_ntz, change_id bigint, score int, case_no int, "
    "versions bigint, worst_score int, outcome string, closed_at timestamp_ntz, "
    "closing_change_id bigint"
)
_LIFECYCLE_COLUMNS = (
    "versions",
    "worst_score",
    "outcome",
    "closed_at",
    "closing_change_id",
)


class CaseRegister:
    """Case register in `base_dir`. Scores all versions against the initial ledger's baselines."""

    def __init__(
        self, spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self._spark = spark
        self._baselines = f"{base_dir}/baselines"
        self._policy = policy
        self._table = KeyedTable(
            spark, f"{base_dir}/versions", _SCHEMA, [KEY, "change_id"]
        )

    def open(self, ledger: DataFrame) -> None:
        """Open a case for each flagged record. No-op if the register already exists."""
        if self._table.version():
            return
        compute_moments(ledger).write.parquet(self._baselines, mode="overwrite")
        store_policy(self._spark, self._baselines, self._policy)
        with scratch_scope(self._spark):
            cases = self._audit(ledger).filter("is_anomaly")
            cases = cases.selectExpr(
                KEY,
                "anomaly_score AS score",
                "1 AS case_no",
                "1L AS versions",
                "anomaly_score AS worst_score",
                "'open' AS outcome",
            )
            empty_table = create_literal_table(self._spark, [], _SCHEMA)
            self._table.replace(
                empty_table.unionByName(cases, allowMissingColumns=True)
            )

    def apply(self, changes: DataFrame) -> None:
        """Atomically apply a batch of changes and recompute the affected records' cases."""
        require_matching_policy(self._spark, self._baselines, self._policy)
        with scratch_scope(self._spark):
            score = F.expr(f"if({IS_DELETE}, NULL, anomaly_score)")
            incoming = (
                self._audit(changes)
                .withColumn("score", score)
                .select(*_VERSION_COLUMNS)
            )
            changed_keys = changes.select(KEY).distinct()
            existing = self._table.read(
                only=lambda df: join_lookup(df, changed_keys, [KEY], "inner")
            )
            versions = materialize(
                existing.select(*_VERSION_COLUMNS).union(incoming).distinct(),
                "versions",
            )
            self._table.merge(
                join_null_safe(
                    versions, _build_cases(versions), self._table.keys, "left"
                )
            )

    def read(self) -> DataFrame:
        """Return one row per case. `outcome` is `open`, `corrected` or `deleted`."""
        cases = self._table.read().filter("case_no IS NOT NULL")
        return cases.selectExpr(
            KEY, "case_no", "changed_at AS opened_at", *_LIFECYCLE_COLUMNS
        )

    def _audit(self, records: DataFrame) -> DataFrame:
        return audit(records, self._policy, self._spark.read.parquet(self._baselines))


def _build_cases(versions: DataFrame) -> DataFrame:
    """Return one row per case, keyed by record id and the `change_id` of its opening version."""
    # Gaps and islands: a run and its closing version share the same count of prior closing versions.
    closes_case = "(score > 0) IS NOT TRUE"
    runs = (
        scan_in_order(
            versions, KEY, CHANGE_ORDER, sums_before={"run": f"int({closes_case})"}
        )
        .groupBy(KEY, "run")
        .agg(
            F.expr("min(struct(changed_at, change_id)).change_id AS change_id"),
            F.expr("count_if(score > 0) AS versions"),
            F.expr("max(score) AS worst_score"),
            F.expr(
                """CASE WHEN bool_or(score IS NULL) THEN 'deleted'
                        WHEN bool_or(score <= 0) THEN 'corrected' ELSE 'open' END AS outcome"""
            ),
            F.expr(f"max(changed_at) FILTER (WHERE {closes_case}) AS closed_at"),
            F.expr(f"max(change_id) FILTER (WHERE {closes_case}) AS closing_change_id"),
        )
    )
    cases = materialize(runs.filter("versions > 0"), "cases")
    numbered = scan_in_order(cases, KEY, ["run"], sums_before={"earlier": "1"})
    return numbered.selectExpr(
        KEY, "change_id", "int(earlier + 1) AS case_no", *_LIFECYCLE_COLUMNS
    )
