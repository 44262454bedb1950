"""Apply streaming corrections to the ledger and match them to faulty postings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_audit.operators.corrections import match_earliest_corrections
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.rules import FAULTY
from ledger_audit.plans.stored_ledger import StoredLedger
from ledger_audit.schema import KEY
from ledger_audit.sources import files
from ledger_audit.sources.keyed_table import KeyedTable
from ledger_audit.sources.scratch import materialize
from ledger_audit.sources.tables import create_literal_table
from ledger_audit.streaming.runtime import start_foreach_batch

_POSTING_COLUMNS = ("posting_id", KEY, "posted_at")
_CHANGE_COLUMNS = (KEY, "change_id", "changed_at", "change_type")
_CHANGE_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, change_type string, day date"
)


def start_applying_changes(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Merge each batch of changes into the `StoredLedger` in `folder`."""
    ledger = StoredLedger(changes.sparkSession, folder)
    return start_foreach_batch(
        changes, folder, "changes", lambda df, _: ledger.apply(df), every
    )


def start_matching(
    feed: DataFrame,
    changes: DataFrame,
    folder: str,
    within_hours: int = 168,
    every: str | None = None,
) -> StreamingQuery:
    """Match each faulty posting to its record's earliest correction, regardless of arrival order.

    A stream-stream join cannot retract a match when an earlier change arrives late, and would pair
    every posting of a hot key with each of its changes. Instead, the streams are unioned, and each
    batch computes matches for its new postings and for stored postings whose record it changes.
    This is idempotent, so duplicate deliveries and batch retries are safe.
    """
    spark = feed.sparkSession
    matches = _matches_table(spark, folder)
    history_path = f"{folder}/changes_seen"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df.distinct(), "batch")
        new_changes = events.filter("change_id IS NOT NULL").select(
            *_CHANGE_COLUMNS, "day"
        )
        # A retried batch appends duplicate changes, which do not affect matching.
        new_changes.hint("rebalance", "day").write.parquet(
            history_path, "append", partitionBy="day"
        )

        # Look back from changes for postings to rematch, and forward from postings for changes.
        day_offsets = range(-(-within_hours // 24) + 1)
        lookback_days = _collect_offset_days(
            new_changes, [-offset for offset in day_offsets]
        )
        candidates = matches.read(
            only=lambda df: df.filter(F.col("day").isin(lookback_days))
        )
        affected = _semi_join_on_record_id(candidates, new_changes).select(
            *_POSTING_COLUMNS, "day"
        )
        new_postings = events.filter("posting_id IS NOT NULL").select(
            *_POSTING_COLUMNS, "day"
        )
        postings = materialize(new_postings.union(affected).distinct(), "postings")
        history = _read_changes_for_days(
            spark, history_path, _collect_offset_days(postings, day_offsets)
        )
        matched = match_earliest_corrections(
            postings, _semi_join_on_record_id(history, postings), within_hours
        )
        matches.merge(matched.withColumn("day", F.to_date("posted_at")))

    faulty_postings = feed.filter(FAULTY).selectExpr(
        *_POSTING_COLUMNS, "date(posted_at) AS day"
    )
    change_events = changes.selectExpr(*_CHANGE_COLUMNS, "date(changed_at) AS day")
    combined_stream = faulty_postings.unionByName(
        change_events, allowMissingColumns=True
    )
    return start_foreach_batch(combined_stream, folder, "matches", process_batch, every)


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all faulty postings with their earliest correction, or nulls if unmatched."""
    return _matches_table(spark, folder).read().drop("day")


def _matches_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = f"posting_id bigint, record_id string, posted_at timestamp_ntz, {_CHANGE_SCHEMA}"
    return KeyedTable(spark, f"{folder}/matches", schema, ["posting_id"])


def _collect_offset_days(df: DataFrame, offsets: Sequence[int]) -> list[date]:
    """Collect the distinct dates of `day` plus each offset. The calendar bounds the result size."""
    ordinals = [
        day.toordinal() for (day,) in df.select("day").dropna().distinct().collect()
    ]
    shifted = sorted({day + offset for day in ordinals for offset in offsets})
    return [
        date.fromordinal(day) for day in shifted if 1 <= day <= date.max.toordinal()
    ]


def _read_changes_for_days(
    spark: SparkSession, path: str, days: Sequence[date]
) -> DataFrame:
    """Read the stored changes for `days` without listing other partitions."""
    schema = f"record_id string, {_CHANGE_SCHEMA}"
    partitions = [
        f"{path}/day={day}" for day in days if files.exists(spark, f"{path}/day={day}")
    ]
    if not partitions:
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*partitions)


def _semi_join_on_record_id(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of `left` whose record ID appears in `right`."""
    return join_lookup(left, right.select(KEY).distinct(), [KEY], "inner")
