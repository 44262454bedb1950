"""Detect revenue spikes against a running baseline of each product's earlier postings.

Keyed streaming state would route all of a product's postings through one task. Baselines are stored
in a table instead, and each batch extends them with a running sum that splits hot keys over tasks.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_audit.operators.baselines import (
    MOMENTS,
    MOMENTS_SCHEMA,
    SPIKE_K,
    merge_moments,
    record_moments,
)
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.operators.spikes import IS_BASELINE_ELIGIBLE, filter_spikes
from ledger_audit.schema import MONEY_TYPE
from ledger_audit.sources.keyed_table import KeyedTable
from ledger_audit.sources.publication import run_concurrently
from ledger_audit.sources.scratch import materialize
from ledger_audit.streaming.runtime import (
    deduplicate_postings,
    read_output,
    start_foreach_batch,
    write_batch,
)

_TIMELINE_KEYS = ("product", "received_at")
_SPIKES_SCHEMA = (
    f"posting_id bigint, product string, revenue {MONEY_TYPE}, "
    "baseline_count bigint, rev_mean double, rev_std double"
)
# Store the latest timestamp's moments separately, as the next batch may contain the same timestamp.
_BASELINES_SCHEMA = (
    "product string, latest_at timestamp_ntz, "
    f"latest struct<{MOMENTS_SCHEMA}>, overall struct<{MOMENTS_SCHEMA}>"
)


def start_running_spikes(
    feed: DataFrame, folder: str, k: Decimal | float = SPIKE_K, every: str | None = None
) -> StreamingQuery:
    """Detect and write spikes. Batches should be ordered by `received_at`; ties may span batches.

    A posting older than its product's latest posting from a previous batch is out of order. It is
    quarantined (see `read_out_of_order`) and excluded from all baselines.
    """
    spark = feed.sparkSession
    baselines = KeyedTable(spark, f"{folder}/baselines", _BASELINES_SCHEMA, ["product"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch_df, "batch")
        products = incoming.select("product").distinct()
        state = baselines.read(
            batch_id, lambda df: df.join(products, "product", "left_semi")
        )
        state = materialize(state, "known")
        postings = incoming
        if _may_have_out_of_order(state, incoming):
            joined = join_lookup(
                incoming, state.select("product", "latest_at"), ["product"]
            )
            out_of_order = F.expr("(received_at < latest_at) IS TRUE")
            write_batch(
                joined.filter(out_of_order).drop("latest_at"),
                f"{folder}/out_of_order",
                batch_id,
            )
            postings = materialize(
                joined.filter(~out_of_order).drop("latest_at"), "batch"
            )
        timeline = materialize(_build_timeline(postings, state), "timeline")
        spikes = _detect_spikes(postings, timeline, k)
        run_concurrently(
            spark,
            [
                lambda: write_batch(spikes, f"{folder}/spikes", batch_id),
                lambda: baselines.merge(
                    _compute_updated_baselines(timeline), version=batch_id + 1
                ),
            ],
        )

    postings = feed.filter(IS_BASELINE_ELIGIBLE).select(
        "posting_id", *_TIMELINE_KEYS, "revenue"
    )
    return start_foreach_batch(
        deduplicate_postings(postings), folder, "spikes", process_batch, every
    )


def read_running_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the spikes detected so far, each with the baseline it exceeded."""
    return read_output(spark, f"{folder}/spikes", _SPIKES_SCHEMA)


def read_out_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Read the postings quarantined for arriving after a newer posting of the same product."""
    schema = f"posting_id bigint, product string, received_at timestamp_ntz, revenue {MONEY_TYPE}"
    return read_output(spark, f"{folder}/out_of_order", schema)


def _may_have_out_of_order(state: DataFrame, incoming: DataFrame) -> bool:
    """Return whether any incoming posting predates the latest timestamp across the baselines."""
    timestamps = state.select("latest_at").unionByName(
        incoming, allowMissingColumns=True
    )
    return bool(timestamps.selectExpr("min(received_at) < max(latest_at)").first()[0])


def _build_timeline(postings: DataFrame, state: DataFrame) -> DataFrame:
    """Aggregate moments by product and timestamp. History gets a null timestamp to sort first."""
    history = state.selectExpr(
        "product", *(f"overall.{name} - latest.{name} AS {name}" for name in MOMENTS)
    )
    latest = state.selectExpr("product", "latest_at AS received_at", "latest.*")
    return (
        postings.select(*_TIMELINE_KEYS, *record_moments(), "revenue")
        .unionByName(latest, allowMissingColumns=True)
        .unionByName(history, allowMissingColumns=True)
        .groupBy(*_TIMELINE_KEYS)
        .agg(*merge_moments(), F.expr("max(revenue) AS top_revenue"))
    )


def _detect_spikes(
    postings: DataFrame, timeline: DataFrame, k: Decimal | float
) -> DataFrame:
    sums = {f"earlier_{name}": name for name in MOMENTS}
    baselines = scan_in_order(
        timeline, "product", ["received_at"], sums_before=sums
    ).selectExpr(
        *_TIMELINE_KEYS,
        "top_revenue",
        *(f"earlier_{name} AS {name}" for name in MOMENTS),
    )
    return filter_spikes(postings, baselines, _TIMELINE_KEYS, k).select(
        "posting_id", "product", "revenue", "baseline_count", "rev_mean", "rev_std"
    )


def _compute_updated_baselines(timeline: DataFrame) -> DataFrame:
    return timeline.groupBy("product").agg(
        F.max("received_at").alias("latest_at"),
        F.struct(
            *(F.max_by(name, "received_at").alias(name) for name in MOMENTS)
        ).alias("latest"),
        F.struct(*merge_moments()).alias("overall"),
    )
