"""Ingest the posting feed and raise anomaly alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_audit.operators.audit import audit
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.schema import FEED_SCHEMA, KEY, MONEY_TYPE
from ledger_audit.streaming.runtime import (
    IS_LATE,
    deduplicate_postings,
    read_output,
    start_append_stream,
)


def start_ingest(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Write each posting exactly once. `is_late` marks arrivals over 48 hours after `posted_at`."""
    postings = deduplicate_postings(feed).withColumn("is_late", F.expr(IS_LATE))
    return start_append_stream(postings, folder, "postings", every)


def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the postings ingested so far."""
    return read_output(spark, f"{folder}/postings", f"{FEED_SCHEMA}, is_late boolean")


def start_alerts(
    feed: DataFrame,
    product_moments: DataFrame,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Write one alert per anomalous posting, using the closed ledger's moments to detect spikes.

    Every batch reads `product_moments`, so pass a materialized table. Building it with
    `compute_moments_with_counts` avoids shuffling postings for the ledger's hot products in the
    join. Duplicates score the same as the original, so deduplication runs after scoring and keeps
    only the IDs of alerted postings in state.
    """
    anomalies = audit(feed, policy, product_moments).filter("is_anomaly")
    alerts = anomalies.select(
        "posting_id",
        KEY,
        "product",
        "revenue",
        "anomaly_score",
        "severity",
        *policy.rule_names,
    )
    return start_append_stream(deduplicate_postings(alerts), folder, "alerts", every)


def read_alerts(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Read the alerts raised so far."""
    schema = (
        f"posting_id bigint, record_id string, product string, revenue {MONEY_TYPE}, "
        "anomaly_score int, severity string, "
    )
    flag_fields = ", ".join(f"{name} boolean" for name in policy.rule_names)
    return read_output(spark, f"{folder}/alerts", schema + flag_fields)
