"""Process ledger corrections, which may arrive late, out of order or duplicated.

A record's changes are applied in order of `changed_at`, then `change_id`. A `delete` removes the
record; any other change type is an upsert containing the full new record.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.functions.money import total
from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.schema import KEY, VALUE_COLUMNS

IS_DELETE = "change_type = 'delete'"
CHANGE_ORDER = ("changed_at", "change_id")

# Columns that track a stored record's last applied change, and a predicate for newer changes.
LAST_CHANGE_SCHEMA = "last_change_id bigint, last_changed_at timestamp_ntz"
NEVER_CHANGED = (
    "CAST(NULL AS bigint) AS last_change_id",
    "CAST(NULL AS timestamp_ntz) AS last_changed_at",
)
AS_LAST_CHANGE = ("change_id AS last_change_id", "changed_at AS last_changed_at")
IS_NEWER = "last_change_id IS NULL OR (changed_at, change_id) > (last_changed_at, last_change_id)"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each record.

    Spark also applies the rank limit before the shuffle, so a frequently changed record shuffles
    only one row per input partition.
    """
    newest_first = Window.partitionBy(KEY).orderBy(*map(F.desc, CHANGE_ORDER))
    ranked = changes.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.filter("_rank = 1").drop("_rank")


def record_history(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every record version and its validity interval.

    The ledger record is version 0 and its changes are numbered from 1. Open interval bounds are
    null, as are the value columns of a deleted version.
    """
    first_changes = changes.groupBy(KEY).agg(F.expr("min(changed_at) AS valid_to"))
    originals = ledger.join(first_changes, KEY, "left").selectExpr(
        KEY,
        "0 AS version",
        "CAST(NULL AS bigint) AS change_id",
        "CAST(NULL AS timestamp_ntz) AS valid_from",
        "valid_to",
        "false AS is_deleted",
        *VALUE_COLUMNS,
    )
    ordered_changes = scan_in_order(
        changes.dropDuplicates([KEY, *CHANGE_ORDER]),
        KEY,
        CHANGE_ORDER,
        sums_before={"earlier_changes": "1"},
        following={"valid_to": "changed_at"},
    )
    revisions = ordered_changes.selectExpr(
        KEY,
        "int(earlier_changes + 1) AS version",
        "change_id",
        "changed_at AS valid_from",
        "valid_to",
        f"{IS_DELETE} AS is_deleted",
        *(f"if({IS_DELETE}, NULL, {name}) AS {name}" for name in VALUE_COLUMNS),
    )
    return originals.unionByName(revisions)


def restatement_by_month(history: DataFrame) -> DataFrame:
    """Compute the effect of each day's corrections on each accounting month's totals.

    `history` is the output of `record_history`. Each version is added to its month on its
    `valid_from` date and subtracted on its `valid_to` date.
    """
    bounds = (
        "array(struct(valid_from AS at, 1 AS sign), struct(valid_to AS at, -1 AS sign))"
    )
    return (
        history.filter(
            "NOT is_deleted AND (valid_from IS NOT NULL OR valid_to IS NOT NULL)"
        )
        .selectExpr("month", "revenue", "profit", f"inline({bounds})")
        .filter("at IS NOT NULL")
        .groupBy(F.expr("date(at) AS change_date"), "month")
        .agg(
            F.expr("count_if(sign > 0) AS added"),
            F.expr("count_if(sign < 0) AS withdrawn"),
            total("sign * revenue").alias("revenue_delta"),
            total("sign * profit").alias("profit_delta"),
        )
    )


def match_earliest_corrections(
    postings: DataFrame, changes: DataFrame, within_hours: int
) -> DataFrame:
    """Match each posting to its record's first change from `posted_at` to `within_hours` later.

    The change columns are null if there is no match. This forward as-of join unions postings and
    changes into one timeline per record and takes the next change, avoiding a many-to-many join.
    """
    posting_cols = ("posting_id", KEY, "posted_at")
    is_matchable = f"({KEY} IS NOT NULL AND posted_at IS NOT NULL)"
    posting_events = postings.filter(is_matchable).selectExpr(
        *posting_cols, "posted_at AS at"
    )
    change_events = changes.selectExpr(
        KEY, "change_id", "change_type", "changed_at AS at"
    ).distinct()
    # Postings have a null change_id, so they sort before changes with the same timestamp.
    events = posting_events.unionByName(change_events, allowMissingColumns=True)
    change_struct = (
        "if(change_id IS NULL, NULL, struct(change_id, at AS changed_at, change_type))"
    )
    timeline = scan_in_order(
        events, KEY, ["at", "change_id"], following={"next": change_struct}
    )
    next_in_window = (
        f"if(next.changed_at <= posted_at + INTERVAL {within_hours} HOURS, next, NULL)"
    )
    matched = timeline.filter("change_id IS NULL").withColumn(
        "next", F.expr(next_in_window)
    )
    unmatchable = postings.filter(f"NOT {is_matchable}").select(*posting_cols)
    return matched.select(*posting_cols, "next.*").unionByName(
        unmatchable, allowMissingColumns=True
    )
