"""Read input tables from a directory of `<name>.parquet` files or datasets."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledger_audit import schema

TABLE_SCHEMAS = {
    "ledger": schema.LEDGER_SCHEMA,
    "ledger_raw": schema.EXPORT_SCHEMA,
    "ledger_lines": schema.LINES_SCHEMA,
    "ledger_feed": schema.FEED_SCHEMA,
    "ledger_changes": schema.CHANGES_SCHEMA,
    "ledger_labels": schema.LABELS_SCHEMA,
    "bookings": schema.BOOKINGS_SCHEMA,
    "audit_policies": schema.POLICIES_SCHEMA,
    "sales_journal": schema.JOURNAL_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed ledger table."""
    return read_table(spark, data_dir, "ledger")


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame (e.g. fitted weights) via Arrow, so reads need no Python worker."""
    struct_type = StructType.fromDDL(ddl)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
