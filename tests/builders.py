"""Builders for small synthetic test rows and tables."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledger_audit.sources.tables import TABLE_SCHEMAS

# DST starts on this date in the test session's time zone: clocks jump from 02:00 to 03:00.
BASE_TIME = datetime(2025, 3, 9)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(**offset: float) -> datetime:
    return BASE_TIME + timedelta(**offset)


def make_record(record_id: str | None, **overrides) -> dict:
    """Build a ledger record from valid defaults and the given overrides."""
    defaults = {
        "month": "2023-01",
        "region": "North",
        "product": "A",
        "channel": "Online",
        "units_sold": 10,
        "unit_price": 10,
        "revenue": 100,
        "cost": 60,
        "profit": 40,
    }
    return {"record_id": record_id, **defaults, **overrides}


def make_sales(product: str, revenues: list, **overrides) -> list[dict]:
    """Build one record per revenue value for the given product."""
    return [
        make_record(f"{product}{i:03}", product=product, revenue=revenue, **overrides)
        for i, revenue in enumerate(revenues)
    ]


def make_posting(
    posting_id: int, posted_at: datetime | None = BASE_TIME, **overrides
) -> dict:
    timestamps = {"posted_at": posted_at, "received_at": posted_at or BASE_TIME}
    return {
        "posting_id": posting_id,
        **timestamps,
        **make_record(f"P{posting_id}"),
        **overrides,
    }


def make_change(
    change_id: int, changed_at: datetime, record_id: str, kind="upsert", **overrides
) -> dict:
    metadata = {"change_id": change_id, "changed_at": changed_at, "change_type": kind}
    return {**metadata, **make_record(record_id, **overrides)}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = {}
    for field in TABLE_SCHEMAS[table_name].split(", "):
        column, dtype = field.split()
        values = [row.get(column) for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            arrow_type = pa.decimal128(*map(int, dtype[8:-1].split(",")))
        else:
            arrow_type = _ARROW_TYPES[dtype]
        if dtype == "string":
            values = [None if value is None else str(value) for value in values]
        columns[column] = pa.array(values, arrow_type)
    return pa.table(columns)


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the input table `table_name`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet, leaving unspecified tables empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
