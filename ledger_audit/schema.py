"""Schemas for the sales ledger and its source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "record_id"
LABEL = "anomaly_type"
DIMENSIONS = ("month", "region", "product", "channel")
MEASURES = ("units_sold", "unit_price", "revenue", "cost", "profit")
VALUE_COLUMNS = (*DIMENSIONS, *MEASURES)
LEDGER_COLUMNS = (KEY, *VALUE_COLUMNS)
LABELLED_COLUMNS = (*LEDGER_COLUMNS, LABEL)

PRICE_TYPE = "decimal(10,2)"
MONEY_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"

LEDGER_TYPES = {
    "record_id": "string",
    "month": "string",
    "region": "string",
    "product": "string",
    "channel": "string",
    "units_sold": "int",
    "unit_price": PRICE_TYPE,
    "revenue": MONEY_TYPE,
    "cost": MONEY_TYPE,
    "profit": MONEY_TYPE,
}

# Maximum length, in code points, of each string column in a stored ledger.
MAX_TEXT_LENGTHS = {
    "record_id": 10,
    "month": 7,
    "region": 20,
    "product": 20,
    "channel": 20,
}

# Maps each column name to its header name in a ledger CSV.
CSV_HEADER = {
    "record_id": "Record_ID",
    "month": "Month",
    "region": "Region",
    "product": "Product",
    "channel": "Channel",
    "units_sold": "Units_Sold",
    "unit_price": "Unit_Price",
    "revenue": "Revenue",
    "cost": "Cost",
    "profit": "Profit",
    "anomaly_type": "Anomaly_Type",
}

LEDGER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LEDGER_TYPES.items())
EXPORT_SCHEMA = ", ".join(f"{name} string" for name in LABELLED_COLUMNS)
LINES_SCHEMA = "line_id bigint, file_name string, line string"
LABELS_SCHEMA = "record_id string, anomaly_type string"
FEED_SCHEMA = f"posting_id bigint, posted_at timestamp_ntz, received_at timestamp_ntz, {LEDGER_SCHEMA}"
CHANGES_SCHEMA = (
    f"change_id bigint, changed_at timestamp_ntz, change_type string, {LEDGER_SCHEMA}"
)
JOURNAL_SCHEMA = f"entry_id bigint, posted_at timestamp_ntz, {LEDGER_SCHEMA}"
BOOKINGS_SCHEMA = (
    "booking_id bigint, sold_at timestamp_ntz, region string, product string, channel string, "
    "units_sold int, unit_price decimal(12,4), cost_ratio decimal(5,4)"
)
POLICIES_SCHEMA = (
    "policy_id bigint, policy_name string, spike_k decimal(4,2), loss_margin decimal(4,2), "
    "w_negative_revenue int, w_revenue_spike int, w_cost_exceeds_revenue int, w_severe_loss int, "
    "w_units_zero_revenue_exists int, w_zero_revenue int, w_missing_region int, "
    "critical_from int, high_from int"
)


def cast_to_ledger_types(df: DataFrame) -> DataFrame:
    """Cast measure columns from other numeric types to their ledger types.

    NaN becomes null, since Spark would otherwise treat it as greater than every number. Other
    columns pass through, and a DataFrame whose types already match is returned unchanged.
    """
    casts = {
        name: F.col(name).cast(LEDGER_TYPES[name])
        for name, dtype in df.dtypes
        if name in MEASURES and dtype != LEDGER_TYPES[name]
    }
    if not casts:
        return df
    return df.replace(float("nan"), None, list(casts)).withColumns(casts)
