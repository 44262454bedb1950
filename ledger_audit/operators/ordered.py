"""Compute running totals and lag/lead values within ordered groups of any size.

A window sends each group to one task, which fails when the data is skewed towards one record, file
or product. Here, groups larger than an average partition are range-partitioned into slices. The
window runs within each slice, and a small table carries totals and lag/lead values between slices.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.sources.scratch import estimated_bytes, materialize

# Groups and tables below these sizes are not worth slicing.
MIN_SLICED_ROWS = 5_000
MIN_SLICED_BYTES = 100_000

_log = logging.getLogger(__name__)


def scan_in_order(
    rows: DataFrame,
    group_col: str | None,
    order: Sequence[str],
    *,
    sums_before: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lag/lead columns within each ordered group.

    `group_col` names a non-null column, or is None to order the whole table. `order` must be
    unique within a group. The keyword arguments map output column names to SQL expressions:

    - `sums_before`: the sum over all preceding rows, or 0 if none. `"1"` numbers rows from 0.
    - `previous`, `following`: the nearest non-null value in the preceding or following rows.

    `rows` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    scan = _Scan(sums_before or {}, previous or {}, following or {})
    if group_col is None:
        single_group = rows.withColumn("_group", F.lit(0))
        return _scan_slices(single_group, "_group", order, scan).drop("_group")

    skewed_keys = _find_skewed_groups(rows, group_col)
    if not skewed_keys:
        return rows.withColumns(scan.over([group_col], order))
    _log.info("Slicing %d large groups of %s", len(skewed_keys), group_col)
    is_skewed = F.col(group_col).isin(skewed_keys)
    non_skewed = rows.filter(~is_skewed).withColumns(scan.over([group_col], order))
    return non_skewed.unionByName(
        _scan_slices(rows.filter(is_skewed), group_col, order, scan)
    )


@dataclass(frozen=True)
class _Scan:
    sums_before: Mapping[str, str]
    previous: Mapping[str, str]
    following: Mapping[str, str]

    def over(
        self, partition_cols: Sequence[str], order: Sequence[str]
    ) -> dict[str, Column]:
        """Return the output columns as window expressions that share a single sort."""
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        columns = {
            name: F.coalesce(F.expr(f"sum({expr})").over(preceding_window), F.lit(0))
            for name, expr in self.sums_before.items()
        }
        for exprs, window_func in ((self.previous, "lag"), (self.following, "lead")):
            for name, expr in exprs.items():
                columns[name] = F.expr(f"{window_func}({expr}) IGNORE NULLS").over(
                    window
                )
        return columns

    def slice_summary(self, order: Sequence[str]) -> list[Column]:
        """Return aggregates for a slice's sums and its last and first non-null values."""
        sort_key = f"struct({', '.join(order)})"
        aggregates = [
            f"sum({expr}) AS {name}" for name, expr in self.sums_before.items()
        ]
        for exprs, agg_func in ((self.previous, "max_by"), (self.following, "min_by")):
            aggregates += [
                f"{agg_func}({expr}, {sort_key}) FILTER (WHERE ({expr}) IS NOT NULL) AS {name}"
                for name, expr in exprs.items()
            ]
        return [F.expr(aggregate) for aggregate in aggregates]

    def across_slices(self) -> "_Scan":
        """Return the equivalent scan over slice summaries, giving each slice's carried values."""
        mappings = (self.sums_before, self.previous, self.following)
        return _Scan(
            *({f"_carried_{name}": name for name in mapping} for mapping in mappings)
        )


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_skewed_groups(rows: DataFrame, group_col: str) -> list:
    """Return the keys of groups larger than an average shuffle partition.

    There are always fewer such groups than shuffle partitions.
    """
    if estimated_bytes(rows) < MIN_SLICED_BYTES:
        return []
    num_partitions = _num_shuffle_partitions(rows)
    group_sizes = (
        rows.rollup(group_col).count().filter(F.col("count") > MIN_SLICED_ROWS)
    )
    largest_groups = dict(
        group_sizes.orderBy(F.desc("count")).limit(num_partitions + 1).collect()
    )
    total_rows = largest_groups.pop(None, 0)
    return [
        key
        for key, size in largest_groups.items()
        if size * num_partitions > total_rows
    ]


def _scan_slices(
    rows: DataFrame, group_col: str, order: Sequence[str], scan: _Scan
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them consistent across
    # both reads below and any task retries.
    ranged = rows.repartitionByRange(group_col, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    sliced = materialize(ranged, "slices")
    keys = [group_col, "_slice"]

    carry_cols = scan.across_slices().over([group_col], ["_slice"])
    summaries = sliced.groupBy(*keys).agg(*scan.slice_summary(order))
    carry_lookup = summaries.withColumns(carry_cols).select(*keys, *carry_cols)

    output_cols = {
        name: F.expr(f"{name} + _carried_{name}") for name in scan.sums_before
    }
    for name in (*scan.previous, *scan.following):
        output_cols[name] = F.coalesce(name, f"_carried_{name}")
    # Hash partitioning would assign several slices to some partitions and leave others empty.
    scanned = sliced.repartitionById(
        _num_shuffle_partitions(rows), "_slice"
    ).withColumns(scan.over(keys, order))
    # Safe to broadcast: at most one row per shuffle partition, plus one per skewed group.
    joined = scanned.join(F.broadcast(carry_lookup), keys)
    return joined.withColumns(output_cols).select(*rows.columns, *output_cols)
