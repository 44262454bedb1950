"""Discrete features that describe how consistent a record's values are.

The rules cannot distinguish a return from a flipped sign, or a clearance sale from an inflated
cost. These features can. They have fewer than 20,000 combinations, so a model trains on one
weighted row per combination regardless of ledger size. Features are never null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.integrity import PROFIT_GAP, REVENUE_GAP, matches_price_sql

FEATURES = {
    "revenue_sign": "coalesce(int(sign(revenue)), 2)",
    "units_sign": "coalesce(int(sign(units_sold)), 2)",
    "price_fit": f"""CASE WHEN {matches_price_sql()} THEN 0
                          WHEN {REVENUE_GAP} IS NULL THEN -1
                          WHEN sign(revenue) * sign(units_sold * unit_price) < 0 THEN 3
                          WHEN abs(revenue) < abs(units_sold * unit_price) THEN 2
                          ELSE 1 END""",
    "profit_fit": f"coalesce(int({PROFIT_GAP} != 0), -1)",
    "cost_tenths": """CASE WHEN revenue != 0 AND cost IS NOT NULL
                           THEN int(least(abs(cost / double(revenue)) * 10, 20)) ELSE -1 END""",
    "no_region": "coalesce(int(region = ''), 2)",
}

# Labels for the `price_fit` values other than -1 (unknown) and 0 (consistent).
PRICE_FIT_LABELS = {
    1: "revenue above units x price",
    2: "revenue below units x price",
    3: "revenue and units of opposite sign",
}


def with_features(df: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in FEATURES.items()})
