"""Column expressions for accounting months, which the ledger stores as `YYYY-MM` strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def month_key(moment: Column | str) -> Column:
    """Format a timestamp or date as `YYYY-MM`."""
    return F.date_format(F.to_date(moment), "yyyy-MM")


def is_valid_month(month_col: str = "month") -> Column:
    """Return whether the value is a valid `YYYY-MM` month; null for null input."""
    return F.col(month_col).rlike(MONTH_PATTERN)


def month_to_index(month_col: str = "month") -> Column:
    """Return months since January of year 0, so consecutive months differ by 1; null if invalid."""
    index = F.expr(f"int(left({month_col}, 4)) * 12 + int(right({month_col}, 2)) - 1")
    return F.when(is_valid_month(month_col), index)


def index_to_month(index: Column) -> Column:
    """Convert a month index to `YYYY-MM`; the inverse of `month_to_index`."""
    month = F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)
    return F.when(index.isNotNull(), month)


def month_series(start: str, end: str) -> Column:
    """Return an array of the months from `start` to `end`, inclusive."""
    month_starts = F.sequence(
        F.to_date(F.lit(f"{start}-01")),
        F.to_date(F.lit(f"{end}-01")),
        F.expr("INTERVAL 1 MONTH"),
    )
    return F.transform(month_starts, month_key)


def month_between(start: str, end: str) -> Column:
    """Return whether `month` is a valid month from `start` to `end`, inclusive; never null."""
    return F.coalesce(
        F.col("month").between(start, end) & is_valid_month(), F.lit(False)
    )
