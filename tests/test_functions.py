"""Tests for column expressions, using Python's exact arithmetic as the reference."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledger_audit.functions import cells, display, keys, money, months
from ledger_audit.sources.tables import create_literal_table
from tests.compare import rows

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
CELLS = st.text("0159.+-eE x", max_size=5) | st.from_regex(
    r" ?[+-]?[0159]{0,13}(\.[0459]{0,5})?([eE][+-]?1?[0-9])? ?", fullmatch=True
)


def evaluate(spark, values, column_ddl, expression):
    input_df = create_literal_table(spark, [(value,) for value in values], column_ddl)
    return [value for (value,) in rows(input_df.select(expression))]


def as_money(cell):
    if not NUMBER_PATTERN.fullmatch(cell) or abs(Decimal(cell)) >= Decimal(
        "999999999999.995"
    ):
        return None
    return Decimal(cell).quantize(Decimal("0.01"), ROUND_HALF_UP)


def as_units(cell):
    if not NUMBER_PATTERN.fullmatch(cell):
        return None
    number = Fraction(Decimal(cell))
    return (
        int(number) if number.denominator == 1 and -(2**31) <= number < 2**31 else None
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(CELLS, min_size=60, max_size=60))
def test_numeric_casts_match_python_decimal(spark, texts):
    for name, parse in (("revenue", as_money), ("units_sold", as_units)):
        assert evaluate(spark, texts, f"{name} string", cells.cast_cell(name)) == list(
            map(parse, texts)
        )


def test_numeric_cast_edge_cases(spark):
    cent = Decimal("0.01")
    expected_by_input = {
        "0e99999999999999999999": (0, 0),
        "1e-999999999": (0, None),
        "1e999999999": (None, None),
        "1." + "0" * 60 + "1": (1, None),
        "1" + "0" * 60 + "e-60": (1, 1),
        "0." + "0" * 60 + "12e62": (12, 12),
        "0" * 60 + "7": (7, 7),
        "0.004" + "9" * 60: (0, None),
        "5e-3": (cent, None),
        "-2147483648.0": (-2147483648, -2147483648),
        "999999999999.995": (None, None),
        "１２": (None, None),
        "1d": (None, None),
    }
    for index, name in enumerate(("revenue", "units_sold")):
        actual = evaluate(
            spark, expected_by_input, f"{name} string", cells.cast_cell(name)
        )
        assert actual == [expected[index] for expected in expected_by_input.values()]


def test_null_tokens_are_configurable(spark):
    texts = ["NA", "it's \\ gone", ""]
    assert evaluate(spark, texts, "region string", cells.cast_cell("region")) == [
        None,
        texts[1],
        None,
    ]
    custom_cast = cells.cast_cell("region", texts[1:])
    assert evaluate(spark, texts, "region string", custom_cast) == ["NA", None, None]


def test_percent_rounding_distinguishes_ties_from_near_ties(spark):
    pairs = [(1, 800), (3, 800), (1, -800), (10**15, "799999999999999999.99"), (1, 0)]
    amounts = create_literal_table(
        spark,
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(24,2), b decimal(24,2)",
    )
    percent_cols = [
        money.rounded_percent("a", "b", 2, half_even=half_even)
        for half_even in (True, False)
    ]
    assert rows(
        amounts.select(*(percent.cast("double") for percent in percent_cols))
    ) == [
        (0.12, 0.13),
        (0.38, 0.38),
        (-0.12, -0.13),
        (0.13, 0.13),
        (None, None),
    ]


def test_formatting_rounds_half_to_even_and_preserves_sign(spark):
    amounts = [*map(Decimal, ("1234566.50", "-1233.50", "-0.04", "1000.25")), None]
    formatted = evaluate(
        spark, amounts, "x decimal(24,2)", display.format_money(F.col("x"))
    )
    assert formatted == ["₹1,234,566", "₹-1,234", "₹-0", "₹1,000", None]
    formatted = evaluate(
        spark, amounts, "x decimal(24,2)", display.format_percent(F.col("x"))
    )
    assert formatted == ["1234566.5%", "-1233.5%", "-0.0%", "1000.2%", "N/A"]


def test_record_keys_are_padded_but_never_truncated(spark):
    record_keys = evaluate(
        spark, [7, 123456, -7, None], "n bigint", keys.record_key("n")
    )
    assert record_keys == ["TXN00007", "TXN123456", "TXN-0007", None]


def test_month_functions(spark):
    texts = ["2023-12", "0000-01", "2023-13", "2024-9", "2023-01\n", None]
    round_trip = months.index_to_month(months.month_to_index())
    assert evaluate(spark, texts, "month string", round_trip) == texts[:2] + [None] * 4
    assert evaluate(
        spark, [date(2024, 2, 29)], "day date", months.month_key("day")
    ) == ["2024-02"]
    series = evaluate(spark, [0], "n int", months.month_series("2023-11", "2024-01"))
    assert series == [["2023-11", "2023-12", "2024-01"]]
