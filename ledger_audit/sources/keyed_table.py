"""A Parquet table with one row per key that supports atomic upserts and deletes (merge-on-read).

Plain Parquet has no MERGE, and rewriting a large table for every batch of changes would cost far
more than the batch. Each merge is therefore written as a delta directory, `changes/version=N`, and
reads apply the deltas to the latest `snapshot/version=N`. A directory is committed only once Spark
writes its `_SUCCESS` marker, so an interrupted write never leaves the table partially updated.

To limit read amplification, every 8th version also writes `folded/version=N`, which compacts the
last 8 deltas; every 64th compacts the last 64, and so on. After a million merges a read opens
fewer than 50 directories, and a changed row has been rewritten at most six times.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledger_audit.operators.lookup import join_null_safe
from ledger_audit.sources import files
from ledger_audit.sources.scratch import estimated_bytes
from ledger_audit.sources.tables import create_literal_table

Selection = Callable[[DataFrame], DataFrame]

DELETED = "_deleted"
# Write a new snapshot once the deltas reach both this count and this fraction of the snapshot size.
COMPACT_AFTER_MERGES = 20
COMPACT_AT_SHARE = 0.1

_FOLD = 8
_LATEST = "_latest"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table stored at `path`. Supports a single writer and concurrent readers."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def version(self) -> int:
        """Return the latest committed version, or 0 before the first write."""
        # The marker is only a hint to avoid listing deltas. A crash can leave it empty or stale.
        version = int(files.read_marker(self.spark, f"{self.path}/{_LATEST}") or 0)
        if not self._is_written(version):
            return max(self._latest("snapshot"), self._latest("changes"))
        while self._is_written(version + 1):
            version += 1
        return version

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows` by writing a new snapshot."""
        self._write(rows.select(*self._columns()), "snapshot", self.version() + 1)

    def merge(
        self, rows: DataFrame, delete_if: str = "false", version: int | None = None
    ) -> None:
        """Upsert `rows`, which must be unique by key, and delete those matching `delete_if`.

        Pass `version` to make retries idempotent: if it is the current version, nothing is
        written. An older version means the writer is out of sync and raises `ValueError`.
        """
        current_version = self.version()
        if version == current_version:
            return
        if version is not None and version < current_version:
            raise ValueError(
                f"{self.path} is at version {current_version}; cannot write version {version}"
            )
        changes = rows.selectExpr(
            *self._columns(), f"({delete_if}) IS TRUE AS {DELETED}"
        )
        version = version or current_version + 1
        self._write(changes, "changes", version)
        self._tidy(version)

    def read(
        self, version: int | None = None, only: Selection = lambda rows: rows
    ) -> DataFrame:
        """Read the table as of `version` (default: latest). It is empty before the first write.

        `only` filters rows before versions are reconciled, so excluded rows are not shuffled. If
        it keeps one version of a row, it must also keep all later versions.
        """
        version = self.version() if version is None else version
        base_version = self._latest("snapshot", version)
        snapshot = only(self._snapshot(base_version))
        layers = self._layers(base_version, version)
        if not layers:
            return snapshot
        changes = only(self._changes(layers))
        unchanged = join_null_safe(
            snapshot, changes.select(*self.keys), self.keys, "left_anti"
        )
        if len(layers) > 1:
            changes = self._newest(changes)
        return unchanged.union(
            changes.filter(f"NOT {DELETED}").select(*snapshot.columns)
        )

    def compact(self) -> None:
        """Compact all deltas into a new snapshot, retaining old directories for active readers."""
        version = self.version()
        if version > self._latest("snapshot"):
            self._write(self.read(version), "snapshot", version)

    def _tidy(self, version: int) -> None:
        """After a merge, write a new snapshot or a compacted delta if one is due."""
        base_version = self._latest("snapshot")
        if version - base_version >= COMPACT_AFTER_MERGES:
            delta_bytes = estimated_bytes(
                self._changes(self._layers(base_version, version))
            )
            if delta_bytes >= COMPACT_AT_SHARE * estimated_bytes(
                self._snapshot(base_version)
            ):
                self.compact()
                return
        if version % _FOLD == 0:
            layers = self._layers(
                max(base_version, version - _compaction_span(version)), version
            )
            self._write(self._newest(self._changes(layers)), "folded", version)

    def _layers(self, after: int, version: int) -> list[tuple[str, int]]:
        """Return the fewest committed deltas that cover the range (`after`, `version`]."""
        layers = []
        while version > after:
            if version % _FOLD == 0 and self._is_finished("folded", version):
                layers.append(("folded", version))
                version -= _compaction_span(version)
                continue
            if self._is_finished("changes", version):
                layers.append(("changes", version))
            version -= 1
        return layers

    def _snapshot(self, version: int) -> DataFrame:
        if not version:
            return create_literal_table(self.spark, [], self.schema)
        return self._read("snapshot", [version], self.schema).drop("version")

    def _changes(self, layers: list[tuple[str, int]]) -> DataFrame:
        schema = f"{self.schema}, {DELETED} boolean"
        deltas = (
            self._read(
                kind,
                [version for layer_kind, version in layers if layer_kind == kind],
                schema,
            )
            for kind in dict(layers)
        )
        return reduce(DataFrame.union, deltas)

    def _newest(self, changes: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        ranked = changes.withColumn("_rank", F.row_number().over(key_window))
        return ranked.filter("_rank = 1").drop("_rank", "version")

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _latest(self, kind: str, max_version: int | None = None) -> int:
        committed = (
            v for v in self._numbers(kind, max_version) if self._is_finished(kind, v)
        )
        return next(committed, 0)

    def _numbers(self, kind: str, max_version: int | None) -> list[int]:
        names = files.list_names(self.spark, f"{self.path}/{kind}")
        versions = (
            int(name.split("=")[1]) for name in names if name.startswith("version=")
        )
        return sorted(
            (v for v in versions if max_version is None or v <= max_version),
            reverse=True,
        )

    def _is_written(self, version: int) -> bool:
        return self._is_finished("changes", version) or self._is_finished(
            "snapshot", version
        )

    def _is_finished(self, kind: str, version: int) -> bool:
        return files.exists(
            self.spark, f"{self.path}/{kind}/version={version}/_SUCCESS"
        )

    def _read(self, kind: str, versions: list[int], schema: str) -> DataFrame:
        base_path = f"{self.path}/{kind}"
        reader = self.spark.read.schema(f"{schema}, version bigint").option(
            "basePath", base_path
        )
        return reader.parquet(
            *(f"{base_path}/version={version}" for version in versions)
        )

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{kind}/version={version}", mode="overwrite")
        files.write_marker(self.spark, f"{self.path}/{_LATEST}", str(version))
        _log.info("Wrote %s %d of %s", kind, version, self.path)


def _compaction_span(version: int) -> int:
    """Return how many deltas to compact: the highest power of `_FOLD` that divides `version`."""
    span = 1
    while version % (span * _FOLD) == 0:
        span *= _FOLD
    return span
