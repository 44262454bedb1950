"""Replay a stored table as a stream to backfill a streaming job's output from an archive."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.sources import files
from ledger_audit.sources.scratch import estimated_bytes, scratch_path
from ledger_audit.streaming.runtime import read_parquet_stream

MIN_DELIVERIES = 2
DELIVERY_BYTES = 32 * 2**30


def compute_batch_count(*tables: DataFrame) -> int:
    """Return the number of replay batches needed to keep the batch size bounded."""
    return max(MIN_DELIVERIES, sum(map(estimated_bytes, tables)) // DELIVERY_BYTES + 1)


def replay(
    table: DataFrame, order: str, num_batches: int | None = None
) -> Iterator[DataFrame]:
    """Feed a table to a file source in roughly equal batches, yielding the stream after each one.

    Batches are range-partitioned by the `order` column. Run the job to completion on each yielded
    stream; it resumes from its checkpoint and processes only the new batch.
    """
    spark = table.sparkSession
    num_batches = num_batches or compute_batch_count(table)
    folder = scratch_path(spark, "replay")
    batched = table.withColumn("delivery", _batch_index(table, order, num_batches))
    batched.hint("rebalance", "delivery").write.parquet(
        f"{folder}/waiting", partitionBy="delivery"
    )

    files.write_marker(spark, f"{folder}/inbox/_open")
    for batch_index in range(num_batches):
        staged_path = f"{folder}/waiting/delivery={batch_index}"
        if files.exists(spark, staged_path):
            files.move(spark, staged_path, f"{folder}/inbox/{batch_index}")
        yield read_parquet_stream(spark, f"{folder}/inbox", table.schema)


def _batch_index(table: DataFrame, order: str, num_batches: int) -> Column:
    """Compute each row's batch index (the count of boundaries below it) by binary search."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = F.percentile_approx(order, quantiles, 10 * num_batches)
    # Collect the boundaries as strings to avoid time zone conversion on the driver.
    boundary_strings = table.select(boundaries.cast("array<string>")).first()[0] or []
    split_points = F.lit(boundary_strings[:-1]).cast(
        f"array<{dict(table.dtypes)[order]}>"
    )

    def search_step(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(split_points, acc + step - 1) < F.col(order), acc + step
        ).otherwise(acc)

    steps = [1 << power for power in reversed(range(num_batches.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), search_step)
