"""A Parquet table partitioned by month, as `period=<month>`.

Null, empty and malformed months are unsafe as directory names and have unbounded cardinality, so
they are hashed into a fixed set of `other-N` partitions. The `month` column keeps the raw value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.functions.months import is_valid_month
from ledger_audit.sources import files
from ledger_audit.sources.tables import create_literal_table

_PARTITION_COLUMN = "period"
_FALLBACK_PREFIX = "other-"
_FALLBACK_PARTITION_COUNT = 256


def collect_partitions(df: DataFrame) -> list[str]:
    """Collect the sorted, distinct partition values. The calendar bounds the result size."""
    return sorted(
        period for (period,) in df.select(_partition_value()).distinct().collect()
    )


def in_partitions(periods: Sequence[str]) -> Column:
    """Build a predicate for rows in `periods`. It can be pushed down if all are valid months."""
    if any(period.startswith(_FALLBACK_PREFIX) for period in periods):
        return _partition_value().isin(list(periods))
    return F.col("month").isin(list(periods))


def write_months(df: DataFrame, path: str, keep_others: bool = False) -> None:
    """Overwrite the table, or only the partitions present in `df` if `keep_others` is set."""
    # Rebalance to avoid small files while still splitting skewed months.
    rebalanced = df.withColumn(_PARTITION_COLUMN, _partition_value()).hint(
        "rebalance", _PARTITION_COLUMN
    )
    writer = rebalanced.write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=_PARTITION_COLUMN)


def write_period(df: DataFrame, path: str, period: str) -> None:
    """Overwrite one partition without a shuffle. All rows must belong to that partition."""
    df.write.parquet(f"{path}/{_PARTITION_COLUMN}={period}", mode="overwrite")


def truncate_partition(
    spark: SparkSession, path: str, schema: str, period: str
) -> None:
    """Empty one partition, which the dynamic overwrite in `write_months` cannot do."""
    write_period(create_literal_table(spark, [], schema), path, period)


def list_partitions(spark: SparkSession, path: str) -> list[str]:
    """List the table's partition values in sorted order."""
    name_parts = (name.partition("=") for name in files.list_names(spark, path))
    return [period for column, _, period in name_parts if column == _PARTITION_COLUMN]


def read_months(
    spark: SparkSession, path: str, schema: str, periods: Sequence[str] | None = None
) -> DataFrame:
    """Read the table, listing and scanning only `periods` if given. A missing table is empty."""
    selected = [
        p for p in list_partitions(spark, path) if periods is None or p in periods
    ]
    if not selected:
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(
        *(f"{path}/{_PARTITION_COLUMN}={period}" for period in selected)
    )


def _partition_value() -> Column:
    fallback = F.expr(
        f"'{_FALLBACK_PREFIX}' || pmod(xxhash64(month), {_FALLBACK_PARTITION_COUNT})"
    )
    return F.when(is_valid_month(), F.col("month")).otherwise(fallback)
