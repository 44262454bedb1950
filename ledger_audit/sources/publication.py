"""Publish related datasets, such as a report, to one directory with a manifest."""

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledger_audit.sources import files
from ledger_audit.sources.csv import DIALECT

MANIFEST_FILE = "_manifest.json"

_log = logging.getLogger(__name__)


def publish(
    datasets: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> None:
    """Write each dataset to `<folder>/<name>`, overwriting any previous output.

    The manifest is cleared first and written last, so `read_published` never returns a mix of old
    and new datasets left by an interrupted run.
    """
    spark = next(iter(datasets.values())).sparkSession
    files.write_marker(spark, f"{folder}/{MANIFEST_FILE}")
    options = _format_options(file_format)
    run_concurrently(
        spark,
        [
            partial(
                dataset.write.save,
                f"{folder}/{name}",
                file_format,
                "overwrite",
                **options,
            )
            for name, dataset in datasets.items()
        ],
    )
    schemas = {name: dataset.schema.jsonValue() for name, dataset in datasets.items()}
    manifest = {"format": file_format, "datasets": schemas}
    files.write_marker(spark, f"{folder}/{MANIFEST_FILE}", json.dumps(manifest))
    _log.info("Published %s in %s", ", ".join(datasets), folder)


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether the latest publish to `folder` completed."""
    return bool(files.read_marker(spark, f"{folder}/{MANIFEST_FILE}"))


def read_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the datasets by name. Raises `FileNotFoundError` unless the last publish completed."""
    manifest_json = files.read_marker(spark, f"{folder}/{MANIFEST_FILE}")
    if not manifest_json:
        raise FileNotFoundError(f"No finished run has been published in {folder}")
    manifest = json.loads(manifest_json)
    options = _format_options(manifest["format"])
    return {
        name: spark.read.load(
            f"{folder}/{name}",
            manifest["format"],
            StructType.fromJson(schema),
            **options,
        )
        for name, schema in manifest["datasets"].items()
    }


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], object]],
    max_workers: int | None = None,
) -> None:
    """Run independent Spark actions concurrently, so small jobs can use idle executor capacity.

    The first failure in submission order is raised once running actions finish. Pending actions
    are cancelled.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            for future in futures:
                future.result()
        finally:
            pool.shutdown(cancel_futures=True)


def _format_options(file_format: str) -> dict:
    return DIALECT if file_format == "csv" else {}
