"""Compute exact medians for groups of any size.

Spark's built-in `median` collects all of a group's values in one task. This module uses a coarse
histogram to find the buckets containing each group's middle values, and sorts only those buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.sources.scratch import materialize

# True for the one or two rows whose rank range [before, before + copies) includes a median rank.
_COVERS_MIDDLE = "before <= size div 2 AND before + copies > (size - 1) div 2"


def log_bucket(value_col: str) -> Column:
    """Return a non-decreasing log bucket index. Under 2,000 buckets, 3% wide, cover all amounts."""
    return F.expr(
        f"int(sign({value_col}) * ceil(32 * log1p(abs({value_col})))) AS band"
    )


def group_medians(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median of `value_col` as `output_col`, along with the group's `size`.

    The `copies` column gives the frequency of each row's value. Columns must not contain nulls,
    and `df` is scanned more than once.
    """
    bucketed = df.select(group_col, value_col, "copies", log_bucket(value_col))
    group_window = Window.partitionBy(group_col)
    median_buckets = (
        bucketed.groupBy(group_col, "band")
        .agg(F.expr("sum(copies) AS copies"))
        .withColumn(
            "before",
            F.sum("copies").over(group_window.orderBy("band")) - F.col("copies"),
        )
        .withColumn("size", F.sum("copies").over(group_window))
        .filter(_COVERS_MIDDLE)
        .select(
            group_col, "band", "size", F.min("before").over(group_window).alias("below")
        )
    )
    matched = join_lookup(bucketed, median_buckets, [group_col, "band"], "inner")
    candidates = matched.groupBy(group_col, value_col, "size", "below").agg(
        F.expr("sum(copies) AS copies")
    )
    ordered = scan_in_order(
        materialize(candidates, "middle"),
        group_col,
        [value_col],
        sums_before={"before": "copies"},
    )
    return (
        ordered.withColumn("before", F.expr("below + before"))
        .filter(_COVERS_MIDDLE)
        .groupBy(group_col, "size")
        .agg(F.expr(f"(min({value_col}) + max({value_col})) * 0.5 AS {output_col}"))
    )
