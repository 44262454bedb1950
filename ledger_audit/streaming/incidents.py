"""Sessionize faulty postings into incidents, so that each burst raises a single alert.

Spark's session windows require a watermark to emit results, and then drop late rows. Here a late
posting can still extend a stored incident or merge two incidents.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.rules import FAULTY
from ledger_audit.sources.keyed_table import KeyedTable
from ledger_audit.sources.scratch import materialize
from ledger_audit.streaming.runtime import deduplicate_postings, start_foreach_batch

_INCIDENT_KEYS = ("region", "product")


def start_incidents(
    feed: DataFrame, folder: str, gap_minutes: int = 30, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per incident by region and product, splitting on gaps over `gap_minutes`."""
    incidents = _incidents_table(feed.sparkSession, folder)
    gap = f"INTERVAL {gap_minutes} MINUTES"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans = materialize(_aggregate_spans(batch_df, gap_minutes), "batch")
        # Incidents store `last_day` so the scan can skip those that ended too early to merge.
        cutoff_date = spans.selectExpr(f"date(min(first_posted_at) - {gap})").first()[0]
        recent = incidents.read(
            batch_id, lambda df: df.filter(F.col("last_day") >= cutoff_date)
        )
        updates = _merge_incidents(
            spans, _filter_merge_candidates(recent.drop("last_day"), spans, gap), gap
        )
        updates = updates.withColumn("last_day", F.to_date("last_posted_at"))
        incidents.merge(updates, delete_if="postings IS NULL", version=batch_id + 1)

    faulty = feed.filter(f"{FAULTY} AND posted_at IS NOT NULL")
    postings = deduplicate_postings(
        faulty.select("posting_id", *_INCIDENT_KEYS, "posted_at")
    )
    return start_foreach_batch(postings, folder, "incidents", process_batch, every)


def read_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current incidents with their first and last timestamps and posting counts."""
    return _incidents_table(spark, folder).read().drop("last_day")


def _incidents_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = (
        "region string, product string, first_posted_at timestamp_ntz, "
        "last_posted_at timestamp_ntz, postings bigint, last_day date"
    )
    return KeyedTable(
        spark, f"{folder}/incidents", schema, [*_INCIDENT_KEYS, "first_posted_at"]
    )


def _aggregate_spans(postings: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate postings by region and product into tumbling windows of `gap_minutes`.

    Postings in the same window always belong to the same incident. Aggregating them bounds the
    rows per key by the time range covered, regardless of posting volume.
    """
    windowed = postings.groupBy(
        *_INCIDENT_KEYS, F.window("posted_at", f"{gap_minutes} minutes")
    )
    return windowed.agg(
        F.expr("min(posted_at) AS first_posted_at"),
        F.expr("max(posted_at) AS last_posted_at"),
        F.expr("count(*) AS postings"),
    ).drop("window")


def _filter_merge_candidates(
    stored: DataFrame, spans: DataFrame, gap: str
) -> DataFrame:
    """Return the stored incidents within `gap` of the new spans' time range for the same key."""
    time_bounds = spans.groupBy(*_INCIDENT_KEYS).agg(
        F.expr(f"min(first_posted_at) - {gap} AS earliest"),
        F.expr(f"max(last_posted_at) + {gap} AS latest"),
    )
    return (
        join_lookup(stored, time_bounds, _INCIDENT_KEYS, "inner")
        .filter("last_posted_at >= earliest AND first_posted_at <= latest")
        .drop("earliest", "latest")
    )


def _merge_incidents(spans: DataFrame, stored: DataFrame, gap: str) -> DataFrame:
    """Merge spans into stored incidents, with a tombstone (null `postings`) per superseded key."""
    intervals = spans.withColumn("stored", F.lit(False)).union(
        stored.withColumn("stored", F.lit(True))
    )
    # An interval starts a new incident unless an earlier one overlaps it or ends within the gap.
    window = Window.partitionBy(*_INCIDENT_KEYS).orderBy("first_posted_at", "stored")
    previous_end = F.max("last_posted_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = F.expr(f"if(first_posted_at <= reached + {gap}, NULL, first_posted_at)")
    intervals = intervals.withColumn("reached", previous_end).withColumn(
        "start", F.max(new_start).over(window)
    )

    merged = intervals.groupBy(*_INCIDENT_KEYS, F.expr("start AS first_posted_at")).agg(
        F.expr("max(last_posted_at) AS last_posted_at"),
        F.expr("sum(postings) AS postings"),
    )
    tombstones = intervals.filter("stored AND first_posted_at > start").select(
        *_INCIDENT_KEYS, "first_posted_at", "last_posted_at"
    )
    return merged.unionByName(tombstones, allowMissingColumns=True)
