"""Parse an export's string cells and detect missing, unparseable or overlong values.

Functions that take a ledger column name read the raw string column of that name.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_audit.schema import LEDGER_TYPES, MEASURES, MAX_TEXT_LENGTHS

# Values treated as null: the empty string and pandas' documented NA markers.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MANTISSA_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_ZERO_PATTERN = r"\A *+[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)? *+\z"
# Exponents of more than six digits would stall the cast, so they are never cast. A positive one
# overflows every column type, and a negative one underflows to less than half a cent.
_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,6}})? *+\z"
_UNDERFLOW_PATTERN = rf"{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{7,}}+ *+\z"
# Matches more significant digits than a 32-bit integer can hold.
_EXCESS_PRECISION_PATTERN = r"[1-9][0-9.]{10,}[1-9]"


def nullify_missing(col_name: str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return the raw cell value, or null if it is missing."""
    return F.expr(
        f"CASE WHEN {_is_present_sql(col_name, null_tokens)} THEN `{col_name}` END"
    )


def cast_cell(col_name: str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Cast a cell to its ledger column type, returning null if it is missing or unparseable.

    Text is unchanged. Money rounds half away from zero to cents, and units must be integers.
    """
    if col_name not in MEASURES:
        return nullify_missing(col_name, null_tokens)
    return F.expr(
        f"CASE WHEN {_is_present_sql(col_name, null_tokens)} THEN {_parse_number_sql(col_name)} END"
    )


def is_unparseable(col_name: str, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return whether a measure is present but cannot be parsed as its column type."""
    return F.expr(
        f"if({_is_present_sql(col_name, null_tokens)}, {_parse_number_sql(col_name)} IS NULL, false)"
    )


def exceeds_max_length(
    col_name: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """Return whether a text cell is present and exceeds its column's maximum length."""
    too_long = f"length({col_name}) > {MAX_TEXT_LENGTHS[col_name]}"
    return F.expr(f"if({too_long}, {_is_present_sql(col_name, null_tokens)}, false)")


def needs_validation() -> Column:
    """Return false for clearly valid rows, the common case. Cheaper than casting each cell."""
    units_pattern = "-?[0-9]{1,9}+"
    price_pattern = r"-?[0-9]{1,7}+\.[0-9]*+"
    money_pattern = r"-?[0-9]{1,11}+\.[0-9]*+"
    measures_sql = " || ';' || ".join(MEASURES)
    checks = [
        rf"({measures_sql}) RLIKE r'\A{units_pattern};{price_pattern};{money_pattern};{money_pattern};{money_pattern}\z'"
    ]
    checks += [
        f"octet_length({col_name}) <= {limit}"
        for col_name, limit in MAX_TEXT_LENGTHS.items()
    ]
    return F.expr(f"({' AND '.join(checks)}) IS NOT TRUE")


def _is_present_sql(col_name: str, null_tokens: Sequence[str]) -> str:
    if not null_tokens:
        return f"`{col_name}` IS NOT NULL"
    escaped = (token.replace("\\", "\\\\").replace("'", "\\'") for token in null_tokens)
    return f"`{col_name}` NOT IN (" + ", ".join(f"'{token}'" for token in escaped) + ")"


def _parse_number_sql(col_name: str) -> str:
    """Build SQL to parse a measure, rejecting invalid values a plain cast would accept or round."""
    data_type = LEDGER_TYPES[col_name]
    if data_type != "int":
        return f"""coalesce(
            if({col_name} RLIKE r'{_NUMBER_PATTERN}', try_cast({col_name} AS {data_type}), NULL),
            if({col_name} RLIKE r'{_ZERO_PATTERN}|{_UNDERFLOW_PATTERN}', CAST(0 AS {data_type}), NULL))"""
    decimal_sql = f"try_cast({col_name} AS decimal(30,20))"
    return f"""CASE
        WHEN {col_name} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({col_name} AS int)
        WHEN {col_name} RLIKE r'{_ZERO_PATTERN}' THEN 0
        WHEN {col_name} RLIKE r'{_NUMBER_PATTERN}' AND {col_name} NOT RLIKE r'{_EXCESS_PRECISION_PATTERN}'
            THEN if(nullif({decimal_sql}, 0) % 1 = 0, try_cast({decimal_sql} AS int), NULL)
    END"""
