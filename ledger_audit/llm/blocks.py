"""Compute corpus-wide counts for the keys in each block of documents.

Counting n-grams with one row per occurrence, and joining the counts back, shuffles many times the
size of the text. Instead, documents are packed into blocks of a few megabytes. Each block
pre-aggregates its keys and sends one sorted request packet to each hash range. The task for a range
sums its requests and responds to each with totals in the same order, so no keys are shuffled back.

Each block emits a key only once, and the number of ranges scales with the corpus, so hot keys and
clusters of duplicates do not cause task skew.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.llm.arrays import binary_column, flatten_binary
from ledger_audit.llm.tasks import prepare_session, iter_slices
from ledger_audit.sources.scratch import materialize

BLOCK_BYTES = 4 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows are megabytes each, and by default Parquet only checks its buffer size every 100 rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class DistinctKeys:
    """The distinct values among a block's hashes, in order.

    A hash is one 64-bit integer or a row of several. `distinct[index]` gives the hashes back,
    `example` is a place where each distinct one occurs, and `counts` adds up their `weights`.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray | None = None):
        hashes = hashes[:, None] if hashes.ndim == 1 else hashes
        order = np.argsort(hashes[:, 0])
        sorted_hashes = hashes.take(order, axis=0)
        differs = sorted_hashes[1:] != sorted_hashes[:-1]
        if (differs[:, 1:] & ~differs[:, :1]).any():
            order = np.lexsort(hashes.T[::-1])
            sorted_hashes = hashes[order]
            differs = (sorted_hashes[1:] != sorted_hashes[:-1]).any(
                axis=1, keepdims=True
            )
        is_first = np.ones(len(order), bool)
        is_first[1:] = differs[:, 0]
        self.distinct = sorted_hashes.compress(is_first, axis=0)
        self.example = order[is_first]
        self.index = np.empty(len(order), np.int64)
        self.index[order] = np.cumsum(is_first) - 1
        self.counts = np.bincount(self.index, weights).astype(np.int64)


@dataclass(frozen=True)
class Blocks:
    """A table stored as compressed blocks of whole rows."""

    table: DataFrame
    ranges: int

    @classmethod
    def pack(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Materialize `df` in blocks holding about `block_bytes` of its binary `text` column."""
        spark = df.sparkSession
        prepare_session(spark)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_slices(batch["text"], block_bytes):
                    block = batch[row_slice]
                    yield pa.record_batch(
                        {"size": [block.nbytes], "rows": [_serialize_block(block)]}
                    )

        packed = df.mapInArrow(pack_batches, "size long, rows binary")
        with_ids = packed.withColumn("block", F.monotonically_increasing_id())
        table = materialize(
            with_ids, "blocks", compression="none", **_LARGE_ROW_WRITE_OPTIONS
        )
        total_bytes = table.agg(F.sum("size")).first()[0] or 0
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            table.drop("size"), max(4 * shuffle_partitions, total_bytes // BLOCK_BYTES)
        )

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        totals: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Call `func` with each block's rows and its counts from each `count` result."""
        return self._map_numbered(lambda _, *inputs: func(*inputs), schema, totals)

    def count(
        self,
        extract_keys: Callable[..., DistinctKeys],
        totals: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Sum the `DistinctKeys` counts over all blocks, calling `extract_keys` as `map` would.

        In a later `map`, each block receives an array with the total for each of its distinct keys.
        Summed over the returned table, `seen` is the number of keys with a positive total, and
        `weight` is the sum of all totals.
        """
        num_ranges = self.ranges
        packets = self._map_numbered(
            lambda block_id, *inputs: _build_count_requests(
                block_id, extract_keys(*inputs), num_ranges
            ),
            "block long, hash_range long, keys binary, counts binary",
            totals,
        )
        responses = packets.groupBy("hash_range").applyInArrow(
            _build_count_responses,
            "block long, hash_range long, totals binary, seen long, weight long",
        )
        # Request shuffle files are by far the largest, and unneeded once responses are materialized.
        conf = self.table.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP, None)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return materialize(
                responses, "totals", compression="zstd", **_LARGE_ROW_WRITE_OPTIONS
            )
        finally:
            conf.unset(_SHUFFLE_CLEANUP)
            if previous_value is not None:
                conf.set(_SHUFFLE_CLEANUP, previous_value)

    def _map_numbered(
        self, func: Callable[..., pa.Table], schema: str, totals: Sequence[DataFrame]
    ) -> DataFrame:
        passes = range(len(totals))

        def apply_without_totals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                    yield from func(block_id, _deserialize_block(rows)).to_batches()

        def apply_with_totals(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("hash_range")
            totals_by_pass = (
                responses["totals"].filter(pc.equal(responses["pass"], n))
                for n in passes
            )
            counts = [
                flatten_binary(pass_totals)[0].view(np.int64)
                for pass_totals in totals_by_pass
            ]
            return func(
                block["block"][0].as_py(), _deserialize_block(block["rows"][0]), *counts
            )

        if not totals:
            return self.table.mapInArrow(apply_without_totals, schema)
        tagged_totals = (
            totals[n].select("block", "hash_range", "totals", F.lit(n).alias("pass"))
            for n in passes
        )
        responses = reduce(DataFrame.union, tagged_totals).groupBy("block")
        return (
            self.table.groupBy("block")
            .cogroup(responses)
            .applyInArrow(apply_with_totals, schema)
        )


def _serialize_block(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(block.as_buffer(), options=options).read_next_batch()


def _build_count_requests(
    block_id: int, keys: DistinctKeys, num_ranges: int
) -> pa.Table:
    range_ids = ((keys.distinct[:, 0] >> 32) * np.uint64(num_ranges) >> 32).view(
        np.int64
    )
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    offsets = np.append(starts, len(range_ids))
    return pa.table(
        {
            "block": np.full(len(starts), block_id),
            "hash_range": range_ids[starts],
            "keys": binary_column(keys.distinct, offsets),
            "counts": binary_column(keys.counts.astype(np.uint32), offsets),
        }
    )


def _build_count_responses(packets: pa.Table) -> pa.Table:
    counts, offsets = flatten_binary(packets["counts"])
    counts = counts.view(np.uint32)
    keys = DistinctKeys(
        flatten_binary(packets["keys"])[0].view(np.uint64).reshape(len(counts), -1),
        counts,
    )
    is_first_row = np.arange(len(packets)) == 0
    return pa.table(
        {
            "block": packets["block"],
            "hash_range": packets["hash_range"],
            "totals": binary_column(
                keys.counts[keys.index], offsets // counts.itemsize
            ),
            "seen": is_first_row * np.count_nonzero(keys.counts),
            "weight": is_first_row * keys.counts.sum(),
        }
    )
