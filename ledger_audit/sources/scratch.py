"""Materialize intermediate tables in shared storage, where they survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory without creating it."""
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    table: DataFrame,
    prefix: str,
    partition_by: str | None = None,
    **parquet_options: str,
) -> DataFrame:
    """Compute a DataFrame once, write it to the shared scratch directory and read it back.

    This truncates the lineage like `checkpoint()`. Using Parquet also enables column pruning
    downstream and gives the planner the table's actual size rather than an estimate.
    """
    spark = table.sparkSession
    path = scratch_path(spark, prefix)
    table.write.options(**parquet_options).parquet(path, "errorifexists", partition_by)
    scope_paths = _scoped_paths.get()
    if scope_paths is not None:
        scope_paths.append(path)
    materialized = spark.read.schema(table.schema).parquet(path)
    if partition_by:
        materialized = materialized.select(*table.columns)
    _materialized_paths[materialized] = path
    return materialized


def drop_materialized(df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by `materialize`. It must not be read afterwards."""
    _delete(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the tables that were materialized within this scope.

    Use this around work that writes its output to storage. A DataFrame built in the scope must not
    be used afterwards, unless it came from `materialize` and was passed to the yielded function.
    """
    parent_paths = _scoped_paths.get()
    scope_paths = []

    def retain(df: DataFrame) -> DataFrame:
        scope_paths.remove(_materialized_paths[df])
        if parent_paths is not None:
            parent_paths.append(_materialized_paths[df])
        return df

    token = _scoped_paths.set(scope_paths)
    try:
        yield retain
    finally:
        _scoped_paths.reset(token)
        for path in scope_paths:
            _delete(spark, path)


def estimated_bytes(table: DataFrame) -> int:
    """Return the planner's size estimate, based on source file sizes, without running a job."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _delete(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/ledger-audit-{sc.applicationId}"
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_mode_folder()


@functools.cache
def _get_local_mode_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="ledger-audit-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
