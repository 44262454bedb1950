"""Expose the ledger as a Spark catalog table for SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.schema import LEDGER_TYPES
from ledger_audit.sources import files


def create_ledger_table(
    ledger: DataFrame, database: str, table: str, location: str | None = None
) -> None:
    """Create the database if needed, then drop and reload the table using the ledger schema.

    With `location`, the table's files go to `<location>/<table>` instead of the warehouse. Use it
    if the catalog does not persist across sessions, as Spark refuses to create a managed table over
    files orphaned by a previous one.
    """
    spark = ledger.sparkSession
    full_name = _qualified_name(database, table)
    typed_df = ledger.selectExpr(
        *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in LEDGER_TYPES.items())
    )
    writer = typed_df.write.format("parquet").mode("overwrite")

    create_database_sql = f"CREATE DATABASE IF NOT EXISTS {_qualified_name(database)}"
    if location is None:
        spark.sql(create_database_sql)
    else:
        location = files.qualify_path(spark, location)
        spark.sql(
            f"{create_database_sql} LOCATION :location", args={"location": location}
        )
        writer = writer.option("path", f"{location}/{table}")
    spark.sql(f"DROP TABLE IF EXISTS {full_name}")
    writer.saveAsTable(full_name)


def read_ledger_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table."""
    return spark.table(_qualified_name(database, table))


def _qualified_name(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
