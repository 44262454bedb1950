"""A persisted ledger that merges corrections from batch or streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.operators.corrections import (
    AS_LAST_CHANGE,
    IS_DELETE,
    IS_NEWER,
    LAST_CHANGE_SCHEMA,
    NEVER_CHANGED,
    get_latest_changes,
)
from ledger_audit.schema import KEY, LEDGER_COLUMNS, LEDGER_SCHEMA
from ledger_audit.sources.keyed_table import KeyedTable

_SCHEMA = f"{LEDGER_SCHEMA}, {LAST_CHANGE_SCHEMA}, is_deleted boolean"


class StoredLedger:
    """Ledger table that tracks each record's last applied change and keeps deletes as tombstones.

    Duplicate changes, and changes that arrive after a newer one, therefore have no effect.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = KeyedTable(spark, table_dir, _SCHEMA, [KEY])

    def store(self, ledger: DataFrame) -> None:
        """Overwrite the entire table with `ledger`, discarding earlier changes."""
        self._table.replace(
            ledger.selectExpr(*LEDGER_COLUMNS, *NEVER_CHANGED, "false is_deleted")
        )

    def apply(self, changes: DataFrame) -> None:
        """Atomically merge a batch of changes. Only the changed records are written."""
        changed_keys = changes.select(KEY).distinct()
        applied = self._table.read(
            only=lambda df: df.filter("last_change_id IS NOT NULL").join(
                changed_keys, KEY, "left_semi"
            )
        )
        newer_changes = (
            get_latest_changes(changes)
            .join(applied.select(KEY, "last_changed_at", "last_change_id"), KEY, "left")
            .filter(IS_NEWER)
        )
        self._table.merge(
            newer_changes.selectExpr(
                *LEDGER_COLUMNS, *AS_LAST_CHANGE, f"{IS_DELETE} AS is_deleted"
            )
        )

    def read(self) -> DataFrame:
        """Return the current records with `last_change_id`, which is null if never changed."""
        return (
            self._table.read()
            .filter("NOT is_deleted")
            .select(*LEDGER_COLUMNS, "last_change_id")
        )
