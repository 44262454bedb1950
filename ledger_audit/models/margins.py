"""Model a sale's expected margin and cost from its month, region, product and channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.months import is_valid_month
from ledger_audit.models.additive import fit_additive
from ledger_audit.operators.rules import HAS_REVENUE
from ledger_audit.schema import DIMENSIONS, KEY
from ledger_audit.sources.scratch import materialize

# Cost ratios more than this many IQRs outside the quartiles are excluded from training.
OUTLIER_FENCE_FACTOR = 3


def margin_effects(ledger: DataFrame) -> DataFrame:
    """Return the actual and expected mean margin per month, region, product and channel.

    Uses a least-squares fit over records with positive revenue and a margin from -100% to 100%.
    """
    cells = (
        ledger.filter(f"{HAS_REVENUE} AND abs(profit) <= revenue")
        .groupBy(*DIMENSIONS)
        .agg(
            F.expr("count(*) AS records"),
            F.expr("avg(profit / double(revenue)) AS actual_margin"),
        )
    )
    cells = materialize(cells, "cells")
    model = fit_additive(
        cells, "actual_margin", "product", ["month", "region", "channel"]
    )
    return model.predict(cells, "expected_margin")


def predict_costs(ledger: DataFrame, held_out: Column) -> DataFrame:
    """Predict each sale's cost from its revenue, product, region, channel and season.

    The model fits the cost-to-revenue ratio on sales that have a cost and are not `held_out`.
    `data_split` marks each sale as `train`, `test` or `unknown` (null cost).
    """
    split = (
        F.when(F.isnull("cost"), "unknown").when(held_out, "test").otherwise("train")
    )
    season = F.when(is_valid_month(), F.expr("right(month, 2)"))
    low_cardinality_cols = ["season", "region", "channel"]
    sales = ledger.filter(HAS_REVENUE).withColumns(
        {"data_split": split, "season": season}
    )
    sales = sales.select(
        KEY, "data_split", "product", *low_cardinality_cols, "revenue", "cost"
    )

    train = sales.filter("data_split = 'train'").selectExpr(
        "*", "cost / double(revenue) AS ratio"
    )
    cells = (
        _drop_outliers(train)
        .groupBy("product", *low_cardinality_cols)
        .agg(F.expr("count(*) AS records"), F.expr("avg(ratio) AS ratio"))
    )
    model = fit_additive(
        materialize(cells, "cells"), "ratio", "product", low_cardinality_cols
    )
    return model.predict(sales, "ratio").selectExpr(
        KEY, "data_split", "cost", "revenue * ratio AS expected_cost"
    )


def _drop_outliers(train: DataFrame) -> DataFrame:
    """Drop outlier cost ratios so that faulty records do not bias the least-squares fit."""
    # Clamp and round to whole percents to keep the exact percentile's histogram small.
    binned_ratio = "rint(100 * greatest(-10, least(ratio, 10))) / 100"
    quartiles = train.selectExpr(
        f"percentile({binned_ratio}, array(0.25, 0.75))"
    ).first()[0]
    if not quartiles:
        return train
    q1, q3 = quartiles
    fence_offset = OUTLIER_FENCE_FACTOR * (q3 - q1 + 0.01)
    return train.filter(F.col("ratio").between(q1 - fence_offset, q3 + fence_offset))
