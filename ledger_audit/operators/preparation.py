"""Convert bookings to ledger records and inject labelled faults for testing the rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.keys import key_hash_bucket, record_key
from ledger_audit.functions.months import month_key
from ledger_audit.schema import (
    KEY,
    LABEL,
    LEDGER_COLUMNS,
    LEDGER_TYPES,
    MONEY_TYPE,
    PRICE_TYPE,
)

DEFAULT_SEED = 99


@dataclass(frozen=True)
class Fault:
    """A fault to inject: its label, percentage of records, and SQL for each column it changes."""

    label: str
    percent: int
    changes: Mapping[str, str]


_INFLATED_COST = f"try_cast(revenue * 1.5 AS {MONEY_TYPE})"

# Faults injected by default. Only the cost fault updates profit; the others leave it stale.
DEFAULT_FAULTS = (
    Fault("Negative Revenue", 2, {"revenue": "-abs(revenue)"}),
    Fault("Revenue Spike", 2, {"revenue": "revenue * 10"}),
    Fault("Zero Revenue", 1, {"revenue": "0"}),
    Fault(
        "Cost Exceeds Revenue",
        1,
        {"cost": _INFLATED_COST, "profit": f"revenue - {_INFLATED_COST}"},
    ),
    Fault("Units Zero but Revenue Non-Zero", 1, {"units_sold": "0"}),
    Fault("Missing Region", 1, {"region": "NULL"}),
)


def derive_measures(bookings: DataFrame) -> DataFrame:
    """Convert each booking to a ledger record with revenue, cost and profit.

    Revenue uses the unrounded price and cost uses the rounded revenue. Both are rounded half to
    even to cents. An amount that overflows its column becomes null, as do values derived from it.
    """
    return (
        bookings.withColumns(
            {
                KEY: record_key("booking_id"),
                "month": month_key("sold_at"),
                "revenue": F.expr(
                    f"try_cast(bround(units_sold * unit_price, 2) AS {MONEY_TYPE})"
                ),
                "unit_price": F.expr(
                    f"try_cast(bround(unit_price, 2) AS {PRICE_TYPE})"
                ),
            }
        )
        .withColumn(
            "cost", F.expr(f"try_cast(bround(revenue * cost_ratio, 2) AS {MONEY_TYPE})")
        )
        .withColumn("profit", F.expr(f"try_cast(revenue - cost AS {MONEY_TYPE})"))
        .selectExpr(*LEDGER_COLUMNS)
    )


def inject_faults(
    ledger: DataFrame,
    faults: Sequence[Fault] = DEFAULT_FAULTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject faults into a sample of records, labelling them in `anomaly_type` (null otherwise).

    Each record gets at most one fault, chosen by hashing the seed and its id, so the result is
    independent of other rows, partitioning and task retries.
    """
    if (
        any(fault.percent < 0 for fault in faults)
        or sum(fault.percent for fault in faults) > 100
    ):
        raise ValueError(
            "Fault rates must not be negative or add up to more than 100 percent"
        )

    label = F.lit(None).cast("string")
    upper_bounds = accumulate(fault.percent for fault in faults)
    for fault, upper_bound in reversed(list(zip(faults, upper_bounds))):
        label = F.when(F.expr(f"_draw < {upper_bound}"), fault.label).otherwise(label)

    updates = {}
    for fault in faults:
        has_fault = F.col(LABEL) == fault.label
        for name, expr in fault.changes.items():
            new_value = F.expr(f"try_cast({expr} AS {LEDGER_TYPES[name]})")
            updates[name] = F.when(has_fault, new_value).otherwise(
                updates.get(name, F.col(name))
            )

    labelled = ledger.withColumn("_draw", key_hash_bucket(seed, 100)).withColumn(
        LABEL, label
    )
    return labelled.drop("_draw").withColumns(updates)
