"""Format values for display in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report's currency symbol, placeholder for undefined values, and rule fail/pass markers.
CURRENCY = "₹"
UNDEFINED = "N/A"
FAIL_MARKER = "⚠ FLAG"
PASS_MARKER = "✓"


def label(name: Column | str) -> Column:
    """Convert a snake_case name to title case: `severe_loss` becomes `Severe Loss`."""
    return F.initcap(F.translate(name, "_", " "))


def format_count(count: Column | str) -> Column:
    """Format an integer with thousands separators."""
    return F.format_number(count, 0)


def format_money(amount: Column, symbol: str = CURRENCY) -> Column:
    """Format an amount in whole currency units, rounded half to even, like `₹-1,234`.

    Negative amounts keep their sign even when they round to 0.
    """
    return F.concat(
        F.lit(symbol), _sign(amount < 0), format_count(F.abs(F.bround(amount)))
    )


def format_percent(percent: Column, is_negative: Column | None = None) -> Column:
    """Format a percentage to one decimal, rounded half to even, like `28.9%`; `N/A` for null.

    Pass `is_negative` when `percent` is already rounded and may have lost its sign.
    """
    sign = _sign(percent < 0 if is_negative is None else is_negative)
    digits = F.abs(F.bround(percent, 1)).cast("decimal(38,1)").cast("string")
    return F.coalesce(F.concat(sign, digits, F.lit("%")), F.lit(UNDEFINED))


def flag_marker(flag: Column) -> Column:
    """Return the fail marker for a rule violation, otherwise the pass marker."""
    return F.when(flag, FAIL_MARKER).otherwise(PASS_MARKER)


def _sign(is_negative: Column) -> Column:
    return F.when(is_negative, "-").otherwise("")
