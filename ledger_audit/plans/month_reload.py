"""A ledger partitioned by month that supports overwriting re-exported months."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.months import is_valid_month
from ledger_audit.operators import exports
from ledger_audit.schema import KEY, LEDGER_COLUMNS, LEDGER_SCHEMA
from ledger_audit.sources import files
from ledger_audit.sources.monthly_table import (
    truncate_partition,
    collect_partitions,
    read_months,
    write_months,
)
from ledger_audit.sources.publication import run_concurrently
from ledger_audit.sources.scratch import materialize, scratch_scope

_SCHEMA = f"{LEDGER_SCHEMA}, reloaded boolean"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthlyLedger:
    """Ledger table in `<folder>/ledger`, stored alongside the latest reload's `quarantine`.

    A partition that only has records removed is rewritten from its own files, so an interrupted
    write could lose data. The new contents of all affected partitions are therefore staged first,
    and each reload starts by completing any earlier reload that was staged but not committed.
    """

    spark: SparkSession
    folder: str

    def store(self, ledger: DataFrame) -> None:
        """Overwrite the entire table with `ledger`."""
        files.write_marker(self.spark, self._pending)
        write_months(
            ledger.selectExpr(*LEDGER_COLUMNS, "false AS reloaded"), self._table
        )

    def read(self) -> DataFrame:
        """Return all records. `reloaded` is true for those loaded from an export."""
        return read_months(self.spark, self._table, _SCHEMA)

    def reload(self, export: DataFrame) -> None:
        """Replace every stored record that shares a month or an id with a record in the export.

        Only partitions with added or removed records are rewritten.
        """
        self._finish_pending()
        with scratch_scope(self.spark):
            incoming, rejected = _validate_export(export)
            quarantine_dir = f"{self.folder}/quarantine"
            run_concurrently(
                self.spark,
                [
                    lambda: self._stage(incoming),
                    lambda: rejected.write.parquet(quarantine_dir, mode="overwrite"),
                ],
            )
        self._finish_pending()

    def _stage(self, incoming: DataFrame) -> None:
        reloaded_months = collect_partitions(incoming)
        incoming_ids = incoming.select(KEY)
        delete_only_months = set(
            collect_partitions(self.read().join(incoming_ids, KEY, "left_semi"))
        ) - set(reloaded_months)
        _log.info(
            "Reloading %s; records leave %s",
            reloaded_months,
            sorted(delete_only_months),
        )
        affected = read_months(
            self.spark, self._table, _SCHEMA, sorted(delete_only_months)
        )
        retained = affected.join(incoming_ids, KEY, "left_anti")
        staged = incoming.withColumn("reloaded", F.lit(True)).unionByName(retained)
        staged.write.parquet(self._staged, mode="overwrite")
        files.write_marker(
            self.spark,
            self._pending,
            json.dumps({"losing": sorted(delete_only_months)}),
        )

    def _finish_pending(self) -> None:
        pending = files.read_marker(self.spark, self._pending)
        if not pending:
            return
        staged = self.spark.read.schema(_SCHEMA).parquet(self._staged)
        write_months(staged, self._table, keep_others=True)
        for period in set(json.loads(pending)["losing"]) - set(
            collect_partitions(staged)
        ):
            truncate_partition(self.spark, self._table, _SCHEMA, period)
        files.write_marker(self.spark, self._pending)

    @property
    def _table(self) -> str:
        return f"{self.folder}/ledger"

    @property
    def _staged(self) -> str:
        return f"{self.folder}/staged"

    @property
    def _pending(self) -> str:
        return f"{self.folder}/_pending.json"


def _validate_export(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an export into valid records and rejected rows with their rejection reasons."""
    valid_month = F.coalesce(is_valid_month(), F.lit(False))
    reason = F.when(F.col("conflicting"), "conflicting_id").when(
        ~valid_month, "invalid_month"
    )
    candidates = exports.deduplicate_candidates(export).withColumn("reason", reason)
    candidates = materialize(candidates, "candidates")
    return (
        candidates.filter("reason IS NULL").select(*LEDGER_COLUMNS),
        exports.get_rejected_rows(export, candidates.filter("reason IS NOT NULL")),
    )
