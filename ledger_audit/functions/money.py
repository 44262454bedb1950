"""Exact sums and percentages of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_audit.schema import TOTAL_TYPE


def total(amount: str, where: str | None = None) -> Column:
    """Sum a SQL expression over the rows matching `where`, returning 0 if there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(f"CAST(coalesce(sum({amount}){filter_clause}, 0) AS {TOTAL_TYPE})")


def rounded_percent(
    numerator: str, denominator: str, scale: int, *, half_even: bool
) -> Column:
    """Return 100 * `numerator` / `denominator` to `scale` decimals; null if `denominator` is 0.

    Rounds half to even with `half_even`, otherwise half away from zero. Decimal division rounds
    its own result, which can turn a near tie into a tie. To avoid this double rounding, the last
    digit is determined from the remainder of an integer division.
    """
    dividend = f"CAST(abs({numerator}) * {10 ** (scale + 4)} AS decimal(32,0))"
    divisor = f"CAST(abs({denominator}) * 100 AS decimal(32,0))"
    remainder = f"({dividend} % {divisor})"
    quotient = f"CAST(({dividend} - {remainder}) / {divisor} AS decimal(32,0))"
    tie_breaker = f"{quotient} % 2" if half_even else "1"
    unscaled = f"({quotient} + int(2 * {remainder} + {tie_breaker} > {divisor}))"
    sign = f"if(({numerator} < 0) = ({denominator} < 0), 1, -1)"
    return F.expr(
        f"CASE WHEN {denominator} != 0 THEN {sign} * {unscaled} * 1E-{scale}BD END"
    )


def scale_amount_sql(amount: str, numerator: str, denominator: str) -> str:
    """Build SQL for `amount` * `numerator` / `denominator`, rounded half to even to cents.

    The amount must be positive, and the numerator and denominator must be integers.
    """
    dividend = f"(CAST({amount} * 100 AS decimal(24,0)) * {numerator})"
    remainder = f"({dividend} % {denominator})"
    quotient = f"CAST(({dividend} - {remainder}) / {denominator} AS decimal(32,0))"
    return f"CAST(({quotient} + int(2 * {remainder} + {quotient} % 2 > {denominator})) * 0.01 AS {TOTAL_TYPE})"


def margin() -> Column:
    """Return stored profit divided by signed revenue; 0 if revenue is 0 or either is null."""
    return F.expr("coalesce(try_divide(double(profit), double(revenue)), 0) + 0")
