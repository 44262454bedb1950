"""Build the dense reporting grid: the Cartesian product of months and ledger dimension values.

The grid is far larger than its inputs, so it is never shuffled. The highest-cardinality axis is
distributed across tasks. The other axes are indexed so that each combination is encoded as a
mixed-radix number with one digit per axis, and each task enumerates blocks of those numbers.
"""

from collections.abc import Sequence
from itertools import accumulate
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.months import month_between, month_series
from ledger_audit.operators.lookup import join_lookups
from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.sources.scratch import materialize

CELLS_PER_BLOCK = 128
CELLS_PER_TASK = 5_000_000


def dimension_grid(
    ledger: DataFrame,
    first_month: str,
    last_month: str,
    dimensions: Sequence[str] = ("region", "product", "channel"),
) -> DataFrame:
    """Build the grid for a range of months, with the number of `records` in each cell.

    Each dimension includes all its non-null, non-empty values, even those outside the month range.
    """
    axes = ["month", *dimensions]
    in_range = F.when(month_between(first_month, last_month), F.col("month"))
    counts = ledger.groupBy(in_range.alias("month"), *dimensions).agg(
        F.expr("count(*) AS records")
    )
    counts = materialize(counts, "cells")

    months = ledger.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit("month"), F.explode(month_series(first_month, last_month))
    )
    dimension_values = counts.unpivot([], list(dimensions), "axis", "value").filter(
        "value != ''"
    )
    axis_values = materialize(dimension_values.union(months).distinct(), "axes")
    sizes = dict.fromkeys(axes, 0) | dict(axis_values.groupBy("axis").count().collect())
    if not all(sizes.values()):
        return counts.limit(0)

    largest_axis, *other_axes = sorted(axes, key=sizes.get, reverse=True)
    *strides, num_combinations = accumulate(
        (sizes[axis] for axis in other_axes), mul, initial=1
    )
    indexes = _index_axis_values(axis_values, other_axes)

    sparse_grid = counts.filter(" AND ".join(f"{axis} != ''" for axis in axes))
    sparse_grid = join_lookups(
        sparse_grid, [(indexes[axis], [axis]) for axis in other_axes]
    )
    index_sql = " + ".join(
        f"{axis}_digit * {stride}L" for axis, stride in zip(other_axes, strides)
    )
    dense_grid = _densify_grid(
        axis_values.filter(F.col("axis") == largest_axis).select("value"),
        sparse_grid.selectExpr(
            f"{largest_axis} AS value", f"{index_sql} AS number", "records"
        ),
        num_combinations,
        sizes[largest_axis] * num_combinations // CELLS_PER_TASK,
    )
    decoded = dense_grid.selectExpr(
        f"value AS {largest_axis}",
        "records",
        *(
            f"(number div {stride}L) % {sizes[axis]}L AS {axis}_digit"
            for axis, stride in zip(other_axes, strides)
        ),
    )
    grid = join_lookups(
        decoded, [(indexes[axis], [f"{axis}_digit"]) for axis in other_axes]
    )
    return grid.select(*axes, "records")


def _index_axis_values(
    axis_values: DataFrame, axes: Sequence[str]
) -> dict[str, DataFrame]:
    """Return a lookup table per axis that maps each value to a zero-based `<axis>_digit` index."""
    selected = axis_values.filter(F.col("axis").isin(list(axes)))
    indexed = scan_in_order(selected, "axis", ["value"], sums_before={"digit": "1"})
    indexed = materialize(indexed, "digits")
    return {
        axis: indexed.filter(F.col("axis") == axis).selectExpr(
            f"value AS {axis}", f"digit AS {axis}_digit"
        )
        for axis in axes
    }


def _densify_grid(
    values: DataFrame,
    sparse_grid: DataFrame,
    num_combinations: int,
    num_partitions: int,
) -> DataFrame:
    """Expand to every `value` and `number` below `num_combinations`, zero-filling `records`."""
    max_index = num_combinations - 1
    blocks = values.withColumn(
        "block", F.expr(f"explode(sequence(0, {max_index // CELLS_PER_BLOCK}L))")
    )
    entries = sparse_grid.selectExpr(
        "value",
        f"number div {CELLS_PER_BLOCK} AS block",
        "struct(number, records) AS entry",
    )
    start = f"block * {CELLS_PER_BLOCK}"
    block_indexes = (
        f"sequence({start}, least({start} + {CELLS_PER_BLOCK - 1}, {max_index}L))"
    )
    num_partitions = max(
        num_partitions, values.sparkSession.sparkContext.defaultParallelism
    )
    return (
        blocks.unionByName(entries, allowMissingColumns=True)
        .repartition(num_partitions, "value", "block")
        .groupBy("value", "block")
        .agg(F.expr("map_from_entries(collect_list(entry)) AS filled"))
        .selectExpr("value", "filled", f"explode({block_indexes}) AS number")
        .selectExpr("value", "number", "coalesce(filled[number], 0) AS records")
    )
