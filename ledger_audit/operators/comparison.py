"""Reconcile records loaded from an export with the stored ledger.

An export covers only some months, so a stored record counts as missing only if its month is in the
export. `exported` must have one row per id. It is read several times, so materialize it first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.cells import nullify_missing
from ledger_audit.functions.money import total
from ledger_audit.operators.lookup import fits_broadcast, join_lookup
from ledger_audit.schema import DIMENSIONS, KEY, VALUE_COLUMNS
from ledger_audit.sources.monthly_table import in_partitions, collect_partitions
from ledger_audit.sources.scratch import materialize

_GROUP_KEYS = ("month", "region", "product")
_CAUSES = ("extra", "lost", "moved", "changed")


def diff_records(ledger: DataFrame, exported: DataFrame) -> DataFrame:
    """Return mismatched records (`only_export`, `only_table` or `differs`) and what changed."""
    changed_cols = ", ".join(
        f"if(stored.{c} <=> exported.{c}, NULL, '{c}')" for c in VALUE_COLUMNS
    )
    status = """CASE WHEN stored IS NULL THEN 'only_export'
                     WHEN exported IS NULL THEN 'only_table'
                     ELSE 'differs' END"""
    revenue_diff = "coalesce(exported.revenue, 0) - coalesce(stored.revenue, 0)"
    mismatches = (
        _join_ledger_and_export(ledger, exported)
        .filter("NOT stored <=> exported")
        .withColumn("status", F.expr(status))
        .selectExpr(
            KEY,
            "status",
            f"if(status = 'differs', concat_ws(',', {changed_cols}), NULL) AS changed_columns",
            f"CAST({revenue_diff} AS decimal(15,2)) AS revenue_diff",
            "stored.month",
        )
    )
    flagged = _with_month_exported(mismatches, exported)
    return flagged.filter("month_exported OR status != 'only_table'").drop(
        "month", "month_exported"
    )


def revenue_gap_causes(ledger: DataFrame, exported: DataFrame) -> DataFrame:
    """Break down the revenue gap per month, region and product into four additive causes.

    `extra` covers records only in the export, `lost` those only in the ledger, `moved` those that
    changed group, and `changed` those in the same group. Groups where all four are 0 are omitted.
    """
    same_group = " AND ".join(
        f"stored.{name} <=> exported.{name}" for name in _GROUP_KEYS
    )
    cause = f"""CASE WHEN stored IS NULL THEN 'extra'
                     WHEN exported IS NULL THEN 'lost'
                     WHEN {same_group} THEN 'changed'
                     ELSE 'moved' END"""
    sides = "array(struct(stored AS record, -1 AS sign), struct(exported AS record, 1 AS sign))"
    gaps = (
        _join_ledger_and_export(ledger, exported, (*_GROUP_KEYS, "revenue"))
        .selectExpr(f"{cause} AS cause", f"inline({sides})")
        .filter("record IS NOT NULL")
        .selectExpr("cause", "sign", "record.*")
        .groupBy(*_GROUP_KEYS)
        .agg(
            total("revenue", "sign < 0").alias("table_revenue"),
            total("revenue", "sign > 0").alias("export_revenue"),
            *(
                total("sign * revenue", f"cause = '{name}'").alias(name)
                for name in _CAUSES
            ),
        )
        .filter(" OR ".join(f"{name} != 0" for name in _CAUSES))
    )
    return (
        _with_month_exported(gaps, exported)
        .filter("month_exported")
        .drop("month_exported")
    )


def _join_ledger_and_export(
    ledger: DataFrame, exported: DataFrame, columns: tuple[str, ...] = VALUE_COLUMNS
) -> DataFrame:
    """Full outer join on id into `stored` and `exported` structs, null on the unmatched side.

    The ledger is pruned to the exported months; other partitions are only searched for unmatched
    export ids. Malformed months are selected by hash, so a few extra months may be included.
    """
    pruned = ledger.filter(in_partitions(collect_partitions(exported)))
    unmatched_ids = exported.select(KEY).join(pruned.select(KEY), KEY, "left_anti")
    moved_records = ledger.join(materialize(unmatched_ids, "strays"), KEY, "left_semi")

    # Exports cannot distinguish strings such as `NA` from null, so normalize the ledger to match.
    normalized = pruned.unionByName(moved_records).withColumns(
        {c: nullify_missing(c) for c in DIMENSIONS}
    )
    value_struct = f"struct({', '.join(columns)})"
    stored = normalized.selectExpr(KEY, f"{value_struct} AS stored")
    return stored.join(
        exported.selectExpr(KEY, f"{value_struct} AS exported"), KEY, "full"
    )


def _with_month_exported(df: DataFrame, exported: DataFrame) -> DataFrame:
    """Add `month_exported`: true if the row's month is in the export, otherwise null."""
    months = materialize(
        exported.filter("month IS NOT NULL").select("month").distinct(), "months"
    )
    months = months.withColumn("month_exported", F.lit(True))
    if not fits_broadcast(months):
        df = materialize(df, "findings")
    return join_lookup(df, months, ["month"])
