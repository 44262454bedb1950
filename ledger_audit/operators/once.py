"""Helpers that prevent Spark from recomputing expensive expressions and scans."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but evaluate each expression once per row and place the columns last.

    Predicate pushdown inlines a column's expression into every filter that references it. Spark
    cannot do this through a generator, so the columns are produced by a single-row generator.
    """
    computed = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(computed)))


def repartition_and_sort(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Repartition and sort a small result filtered from a large table.

    A global sort scans its input twice, first to sample the partition boundaries. Shuffling before
    the sort lets the second scan read only the filtered rows instead of the whole table.
    """
    return df.hint("rebalance").orderBy(*sort_cols)
