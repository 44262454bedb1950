"""Suggest corrections for corrupt values that can be derived from a record's other fields.

Revenue, units and price determine each other, so one corrupt value can often be derived from the
other two. A repair is suggested only if it makes an inconsistent record consistent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.integrity import matches_price_sql
from ledger_audit.operators.once import with_columns_evaluated_once
from ledger_audit.schema import LEDGER_COLUMNS, MONEY_TYPE

# Each entry is (fault, precondition, corrected revenue, corrected units).
# The first repair that makes the record consistent is used.
REPAIRS = (
    ("sign_flip", "revenue != 0", "-revenue", "units_sold"),
    ("extra_digit", "revenue % 0.1 = 0", "revenue * 0.1", "units_sold"),
    ("extra_digit", "revenue % 1 = 0", "revenue * 0.01", "units_sold"),
    ("amount_lost", "revenue = 0", "cost + profit", "units_sold"),
    ("amount_lost", "revenue = 0", "units_sold * unit_price", "units_sold"),
    (
        "units_lost",
        "units_sold = 0",
        "revenue",
        "round(try_divide(revenue, unit_price))",
    ),
)


def suggest_corrections(ledger: DataFrame) -> DataFrame:
    """Return repairable records with corrected values, plus `fault` and `revenue_change`.

    Profit is recomputed from the corrected revenue when cost is not null.
    """
    candidates = []
    for fault, precondition, revenue, units in REPAIRS:
        revenue = f"try_cast({revenue} AS {MONEY_TYPE})"
        units = f"try_cast({units} AS int)"
        repair = (
            f"struct('{fault}' AS fault, {revenue} AS revenue, {units} AS units_sold)"
        )
        candidates.append(
            F.expr(
                f"if({precondition} AND {matches_price_sql(revenue, units)}, {repair}, NULL)"
            )
        )

    inconsistent_records = ledger.filter(f"NOT {matches_price_sql()}")
    profit = (
        f"if(cost IS NULL, profit, try_cast(repair.revenue - cost AS {MONEY_TYPE}))"
    )
    return (
        with_columns_evaluated_once(
            inconsistent_records, {"repair": F.coalesce(*candidates)}
        )
        .filter("repair IS NOT NULL")
        .withColumns(
            {
                "units_sold": F.col("repair.units_sold"),
                "revenue": F.col("repair.revenue"),
                "profit": F.expr(profit),
                "revenue_change": F.expr("repair.revenue - revenue"),
            }
        )
        .select(*LEDGER_COLUMNS, "repair.fault", "revenue_change")
    )
