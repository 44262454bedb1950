"""Many-to-one lookup joins that handle skewed join keys."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.sources.scratch import estimated_bytes, materialize

BUSY_KEYS = 10_000
STREAM_SALTS = 16

_log = logging.getLogger(__name__)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    frequency: str | None = None,
) -> DataFrame:
    """Join `facts` to `lookup` on `keys`, adding the lookup's non-key columns.

    `lookup` must have at most one row per key. The join is null-safe. `how` is `left` or `inner`.

    Lookups such as product baselines grow with the data, so their size is checked against
    `spark.sql.autoBroadcastJoinThreshold`: first using the planner's estimate and, if that is too
    large, by materializing them. A lookup that fits is broadcast, and `facts` is not shuffled.
    Otherwise, only the rows for the `BUSY_KEYS` most frequent keys are broadcast. The remaining
    facts are shuffled, and none of their keys accounts for more than 1 / `BUSY_KEYS` of the table.

    Finding the hot keys requires a scan of `facts`, unless `frequency` names a `lookup` column with
    the fact count per key. In that case, every hot key must have a row in `lookup`. The `frequency`
    column is excluded from the result.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    lookup, can_broadcast = _prepare_lookup(lookup)
    counts = (
        lookup.select(*keys, F.col(frequency).alias("_rows")) if frequency else None
    )
    lookup = lookup.drop(frequency) if frequency else lookup
    if can_broadcast:
        return join_null_safe(facts, lookup, keys, how)
    if facts.isStreaming and not frequency:
        return _salted_join(facts, lookup, keys, how)
    return _skew_split_join(facts, lookup, keys, how, counts)


def join_lookups(
    facts: DataFrame, lookups: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Left join each (lookup, keys) pair in turn, as in `join_lookup`. Prune `facts` first.

    Joining a large lookup scans the facts more than once, so they are materialized between two
    such joins.
    """
    used_skew_join = False
    for lookup, keys in lookups:
        lookup, can_broadcast = _prepare_lookup(lookup)
        if can_broadcast:
            facts = join_null_safe(facts, lookup, keys, "left")
            continue
        if used_skew_join:
            facts = materialize(facts, "facts")
        facts = _skew_split_join(facts, lookup, keys, "left")
        used_skew_join = True
    return facts


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in renamed.items()
    )
    joined = left.join(right.withColumnsRenamed(renamed), F.expr(condition), how)
    return joined.drop(*renamed.values())


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    limit = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= limit


def _prepare_lookup(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lookup, materialized if needed to measure it, and whether it can be broadcast.

    Adaptive query execution would also determine the size, but only after shuffling the facts.
    """
    if fits_broadcast(lookup):
        return lookup, True
    materialized = materialize(lookup, "lookup")
    _log.info(
        "Lookup of %s has %d bytes", lookup.columns, estimated_bytes(materialized)
    )
    return materialized, fits_broadcast(materialized)


def _skew_split_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    count_all_keys = counts is None
    if count_all_keys:
        counts = facts.groupBy(*keys).agg(F.count("*").alias("_rows"))
    top_keys = counts.orderBy(F.desc("_rows"), *keys).limit(BUSY_KEYS).select(*keys)
    # Both broadcasts have at most `BUSY_KEYS` rows.
    hot_keys = materialize(top_keys, "busy-keys")
    hot_lookup = F.broadcast(
        join_null_safe(lookup, F.broadcast(hot_keys), keys, "left_semi")
    )
    if count_all_keys and hot_keys.count() < BUSY_KEYS:
        return join_null_safe(facts, hot_lookup, keys, how)

    hot_facts = join_null_safe(facts, F.broadcast(hot_keys), keys, "left_semi")
    remaining_facts = join_null_safe(facts, F.broadcast(hot_keys), keys, "left_anti")
    join_remaining = _salted_join if facts.isStreaming else join_null_safe
    return join_null_safe(hot_facts, hot_lookup, keys, how).unionByName(
        join_remaining(remaining_facts, lookup, keys, how)
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with every key salted across tasks, since any key in a stream may become skewed."""
    salted = facts.withColumn("_salt", F.pmod(F.hash(*facts.columns), STREAM_SALTS))
    replicated = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {STREAM_SALTS - 1}))")
    )
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")
