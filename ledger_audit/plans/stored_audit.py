"""A persisted audit that is refreshed incrementally as corrections arrive."""

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.operators.audit import audit, audited_schema
from ledger_audit.operators.baselines import (
    MOMENTS,
    MOMENTS_SCHEMA,
    merge_moments,
    compute_moments,
    spike_limit,
)
from ledger_audit.operators.corrections import (
    AS_LAST_CHANGE,
    IS_DELETE,
    IS_NEWER,
    LAST_CHANGE_SCHEMA,
    NEVER_CHANGED,
    get_latest_changes,
)
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.rules import DEFAULT_POLICY, REVENUE_SPIKE, Policy
from ledger_audit.plans.stored_policy import require_matching_policy, store_policy
from ledger_audit.schema import KEY, LEDGER_COLUMNS, VALUE_COLUMNS
from ledger_audit.sources.keyed_table import KeyedTable
from ledger_audit.sources.scratch import materialize, scratch_scope
from ledger_audit.sources.tables import create_literal_table

_VALUES_STRUCT = f"struct({', '.join(VALUE_COLUMNS)})"
_IS_LIVE = "anomaly_score IS NOT NULL"
_LAST_CHANGE_COLUMNS = ("last_change_id", "last_changed_at")
_SCORE_CHANGES_SCHEMA = (
    "record_id string, old_score int, new_score int, touched boolean"
)


class StoredAudit:
    """Audited records in `<base_dir>/audit`, stored alongside `baselines` and `score_changes`.

    Those two datasets are written first, under the audit table's next version number. Writing the
    audit table then commits all three atomically.

    As in `StoredLedger`, each record tracks its last applied change, and deleted records remain as
    tombstones with a null score. Changes can therefore be batched arbitrarily and replayed safely.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self._spark = spark
        self._folder = base_dir
        self._policy = policy
        schema = f"{audited_schema(policy)}, {LAST_CHANGE_SCHEMA}"
        self._table = KeyedTable(spark, f"{base_dir}/audit", schema, [KEY])

    def store(self, ledger: DataFrame) -> None:
        """Run a full audit of `ledger` and overwrite the stored audit."""
        version = self._table.version() + 1
        baselines = self._write_baselines(compute_moments(ledger), version)
        self._write_score_changes(
            create_literal_table(self._spark, [], _SCORE_CHANGES_SCHEMA), version
        )
        with scratch_scope(self._spark):
            records = ledger.selectExpr(*LEDGER_COLUMNS, *NEVER_CHANGED)
            self._table.replace(audit(records, self._policy, baselines))

    def read(self) -> DataFrame:
        """Return the audited records, excluding tombstones."""
        return self._table.read().filter(_IS_LIVE).drop(*_LAST_CHANGE_COLUMNS)

    def baselines(self) -> DataFrame:
        """Return the moments for each product with at least one revenue value."""
        return self._read_baselines(self._table.version())

    def score_changes(self) -> DataFrame:
        """Return the result of the last `refresh` that applied changes. Empty after `store`."""
        path = self._path("score_changes", self._table.version())
        return self._spark.read.schema(_SCORE_CHANGES_SCHEMA).parquet(path)

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Apply corrections and return every record whose score changed.

        Baselines are updated exactly by subtracting the replaced revenues and adding the new ones.
        Writes the changed records, plus any unchanged records whose spike flag flips under the
        updated baselines. If no change is newer than its record's last applied change, nothing is
        written, the result is empty, and `score_changes` still returns the previous run's result.

        Raises a ValueError if the policy differs from that of the stored audit.
        """
        version = self._table.version() + 1
        require_matching_policy(
            self._spark, self._path("baselines", version - 1), self._policy
        )
        stored = self._table.read()
        with scratch_scope(self._spark):
            newer_changes = _filter_newer_changes(
                materialize(get_latest_changes(changes), "changes"), stored
            )
            if newer_changes.isEmpty():
                return create_literal_table(self._spark, [], _SCORE_CHANGES_SCHEMA)

            baselines = self._write_baselines(
                self._moved_baselines(newer_changes), version
            )
            updates = self._rescored(stored.filter(_IS_LIVE), newer_changes, baselines)
            score_changes = updates.filter(
                "NOT old_score <=> anomaly_score"
            ).selectExpr(KEY, "old_score", "anomaly_score AS new_score", "touched")
            self._write_score_changes(score_changes, version)
            self._table.merge(updates, version=version)
        return self.score_changes()

    def _moved_baselines(self, changes: DataFrame) -> DataFrame:
        added = compute_moments(changes.filter(f"NOT {IS_DELETE}"))
        retracted = compute_moments(changes.select("old.*")).selectExpr(
            "product", *(f"-{name} AS {name}" for name in MOMENTS)
        )
        partial_moments = self.baselines().unionByName(added).unionByName(retracted)
        return partial_moments.groupBy("product").agg(*merge_moments())

    def _rescored(
        self, stored: DataFrame, changes: DataFrame, baselines: DataFrame
    ) -> DataFrame:
        """Return the rows to merge, with `old_score` and `touched`. Deletes have a null score."""
        affected_products = changes.selectExpr(
            "explode(array(product, old.product)) AS product"
        ).distinct()
        updated_limits = baselines.join(
            affected_products, "product", "left_semi"
        ).select("product", spike_limit(self._policy.spike_k).alias("spike_limit"))
        reclassified = (
            join_lookup(stored, updated_limits, ["product"], "inner")
            .filter(f"coalesce({REVENUE_SPIKE}, false) != revenue_spike")
            .join(changes.select(KEY), KEY, "left_anti")
            .selectExpr(
                *LEDGER_COLUMNS,
                *_LAST_CHANGE_COLUMNS,
                "anomaly_score old_score",
                "false touched",
            )
        )
        changed_records = changes.selectExpr("*", *AS_LAST_CHANGE, "true AS touched")
        upserts = changed_records.filter(f"NOT {IS_DELETE}").select(
            *reclassified.columns
        )
        deletes = changed_records.filter(IS_DELETE).select(
            KEY, *_LAST_CHANGE_COLUMNS, "old_score", "touched"
        )
        rescored = audit(
            upserts.union(materialize(reclassified, "flipped")), self._policy, baselines
        )
        return rescored.unionByName(deletes, allowMissingColumns=True)

    def _write_baselines(self, baselines: DataFrame, version: int) -> DataFrame:
        path = self._path("baselines", version)
        baselines.filter("revenue_count > 0").write.parquet(path, mode="overwrite")
        store_policy(self._spark, path, self._policy)
        return self._read_baselines(version)

    def _write_score_changes(self, score_changes: DataFrame, version: int) -> None:
        score_changes.write.parquet(
            self._path("score_changes", version), mode="overwrite"
        )

    def _read_baselines(self, version: int) -> DataFrame:
        reader = self._spark.read.schema(f"product string, {MOMENTS_SCHEMA}")
        return reader.parquet(self._path("baselines", version))

    def _path(self, dataset: str, version: int) -> str:
        return f"{self._folder}/{dataset}/version={version}"


def _filter_newer_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return changes newer than the stored record, with its `old` values and `old_score`.

    Only stored records whose key appears in `changes` are shuffled.
    """
    matched = stored.join(changes.select(KEY), KEY, "left_semi")
    previous = matched.selectExpr(
        KEY,
        f"{_VALUES_STRUCT} AS old",
        "anomaly_score AS old_score",
        *_LAST_CHANGE_COLUMNS,
    )
    newer_changes = changes.join(previous, KEY, "left").filter(IS_NEWER)
    return materialize(newer_changes.drop(*_LAST_CHANGE_COLUMNS), "changes")
