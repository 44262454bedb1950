"""Running totals of the feed. Sums are held in the state store; each batch upserts changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledger_audit.operators.reconciliation import fault_counts, month_totals
from ledger_audit.schema import FEED_SCHEMA, TOTAL_TYPE
from ledger_audit.sources.keyed_table import KeyedTable
from ledger_audit.streaming.runtime import (
    IS_LATE,
    deduplicate_postings,
    read_output,
    start_append_stream,
    start_foreach_batch,
)

_IS_EXCLUDED = f"(posted_at IS NULL OR {IS_LATE})"


def start_monthly_totals(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the monthly reconciliation totals, updating earlier months for late postings."""
    table = _monthly_totals_table(feed.sparkSession, folder)
    totals = month_totals(
        deduplicate_postings(feed.select("posting_id", "month", "revenue", "profit"))
    )
    return start_foreach_batch(
        totals, folder, "monthly_totals", lambda df, _: table.merge(df), every
    )


def read_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current signed totals, transaction count and margin for each month."""
    return _monthly_totals_table(spark, folder).read()


def start_daily_issues(
    feed: DataFrame, folder: str, every: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Count faults by region and posting date, and quarantine late or undated postings.

    A posting is quarantined if `posted_at` is null or over 48 hours before `received_at`. Both come
    from the row, so the result is independent of processing time. Returns one query per output.
    """
    table = _daily_issues_table(feed.sparkSession, folder)
    on_time_postings = feed.filter(f"NOT {_IS_EXCLUDED}").select(
        "posting_id", "posted_at", "region", "units_sold", "revenue", "cost"
    )
    counts = (
        deduplicate_postings(on_time_postings)
        .groupBy(F.expr("date(posted_at) AS posted_date"), "region")
        .agg(*fault_counts())
    )
    return (
        start_foreach_batch(
            counts, folder, "daily_issues", lambda df, _: table.merge(df), every
        ),
        start_append_stream(
            deduplicate_postings(feed.filter(_IS_EXCLUDED)), folder, "set_aside", every
        ),
    )


def read_daily_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current posting and fault counts by date and region."""
    return _daily_issues_table(spark, folder).read()


def read_excluded_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined postings excluded from the daily counts."""
    return read_output(spark, f"{folder}/set_aside", FEED_SCHEMA)


def _monthly_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = (
        f"month string, total_revenue {TOTAL_TYPE}, total_profit {TOTAL_TYPE}, "
        "transactions bigint, margin_pct double"
    )
    return KeyedTable(spark, f"{folder}/monthly_totals", schema, ["month"])


def _daily_issues_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = (
        "posted_date date, region string, "
        "total_records bigint, neg_revenue bigint, cost_exceeds bigint, units_zero bigint"
    )
    return KeyedTable(
        spark, f"{folder}/daily_issues", schema, ["posted_date", "region"]
    )
