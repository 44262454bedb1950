"""Shared streaming utilities: the file source, deduplication and idempotent sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledger_audit.sources import files
from ledger_audit.sources.scratch import scratch_scope
from ledger_audit.sources.tables import create_literal_table

IS_LATE = "coalesce(received_at > posted_at + INTERVAL 48 HOURS, false)"

# Posting IDs never expire from state, so use RocksDB rather than the heap, with changelog
# checkpointing. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `folder`, optionally limited to about `batch_bytes` per trigger."""
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **rate_limit
    )
    return reader.parquet(folder)


def deduplicate_postings(feed: DataFrame) -> DataFrame:
    """Deduplicate by `posting_id` with no watermark. Filter beforehand to limit state size."""
    return feed.dropDuplicates(["posting_id"])


def start_append_stream(
    df: DataFrame, folder: str, name: str, every: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet dataset `<folder>/<name>` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", f"{folder}/{name}")
    return _start_query(df.sparkSession, writer, f"{folder}/checkpoints/{name}", every)


def start_foreach_batch(
    df: DataFrame,
    folder: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` on each batch's new or updated rows. It must be safe to retry."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
    return _start_query(df.sparkSession, writer, f"{folder}/checkpoints/{name}", every)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def write_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: str | None = None
) -> DataFrame:
    """Write a batch to its own partition and read it back. A retry overwrites that partition."""
    batch_path = f"{path}/batch={batch_id}"
    df.write.parquet(batch_path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(batch_path)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `start_append_stream` or `write_batch`; empty before the first batch."""
    if not files.exists(spark, path):
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    settings = dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition gets a state store, and the default 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    # A query copies the session config at startup, so these settings can be unset afterwards.
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
