"""DuckDB SQL fragments shared by the `*_SQL` statements.

Rules and constants are deliberately duplicated rather than imported, so that a bug in the library
does not propagate to the reference SQL.
"""

DIMENSIONS = "month, region, product, channel"
VALUE_COLUMNS = f"{DIMENSIONS}, units_sold, unit_price, revenue, cost, profit"
LEDGER_COLUMNS = f"record_id, {VALUE_COLUMNS}"
FLAG_COLUMNS = (
    "negative_revenue, revenue_spike, cost_exceeds_revenue, severe_loss, "
    "units_zero_revenue_exists, zero_revenue, missing_region"
)
LOG_COLUMNS = (
    "record_id, month, region, product, channel, units_sold, revenue, cost, profit, "
    "anomaly_score, severity"
)
IS_FAULTY = "(revenue < 0 OR cost > revenue OR (units_sold = 0 AND revenue > 0))"
VALID_MONTH = "regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')"
MONTH_START = "try_cast(month || '-01' AS DATE)"
NULL_TOKENS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""
HEADER = (
    "'Record_ID,Month,Region,Product,Channel,"
    "Units_Sold,Unit_Price,Revenue,Cost,Profit,Anomaly_Type'"
)
IS_HEADER = f"line IN ({HEADER}, chr(65279) || {HEADER})"

CENTS = "(revenue * 100)::HUGEINT"
# Count (n), sum (s) and sum of squares (q) of revenue in cents, and the derived statistics.
MOMENTS = f"count(revenue) AS n, sum({CENTS}) AS s, sum({CENTS} * {CENTS}) AS q"
MEAN = "(s / n / 100)"
SAMPLE_STD = "(sqrt((n * q - s * s) / n / nullif(n - 1, 0)) / 100)"
POPULATION_STD = "(sqrt(n * q - s * s) / n / 100)"

POSTINGS = "(SELECT DISTINCT * FROM ledger_feed)"
CHANGES = "(SELECT DISTINCT * FROM ledger_changes)"
CORRECTED_LEDGER = f"""(
    SELECT {LEDGER_COLUMNS}, NULL::BIGINT AS last_change_id FROM ledger
    WHERE record_id NOT IN (SELECT record_id FROM ledger_changes)
    UNION ALL
    SELECT {LEDGER_COLUMNS}, change_id FROM ledger_changes
    QUALIFY change_type <> 'delete'
        AND row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""


def format_columns(template: str, columns: str) -> str:
    """Apply a format template to each column name in a comma-separated list."""
    return ", ".join(template.format(name) for name in columns.split(", "))


def missing_as_null(columns: str) -> str:
    """Build SQL that replaces an export's null tokens with null in the given string columns."""
    return format_columns(f"if({{0}} IN {NULL_TOKENS}, NULL, {{0}}) AS {{0}}", columns)


def total(amount: str, condition: str = "true") -> str:
    """Build SQL for a filtered monetary sum that defaults to 0 when there are no values."""
    return f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)::DECIMAL(24,2)"


def moments_over(window: str) -> str:
    """Build SQL that computes the `MOMENTS` aggregates over a window."""
    return f"""count(revenue) OVER {window} AS n, sum({CENTS}) OVER {window} AS s,
        sum({CENTS} * {CENTS}) OVER {window} AS q"""


def is_spike(k: str = "3", k_divisor: int = 1, freedom: str = "(n - 1)") -> str:
    """Build a predicate for a `revenue` z-score above `k` / `k_divisor`, in integer arithmetic."""
    deviation = f"(n * {CENTS} - s)"
    return f"""coalesce({deviation} * abs({deviation}) * {freedom} * {k_divisor**2}
        > {k} * abs({k}) * n * (n * q - s * s), false)"""


def round_quotient(dividend: str, divisor: str, half_even: bool) -> str:
    """Build SQL that divides two non-negative integers and rounds to the nearest integer."""
    quotient = f"(({dividend}) // ({divisor}))"
    twice_remainder = f"2 * (({dividend}) % ({divisor}))"
    tie_increment = f"{quotient} % 2" if half_even else "1"
    return f"""({quotient} + CASE WHEN {twice_remainder} > {divisor} THEN 1
        WHEN {twice_remainder} = {divisor} THEN {tie_increment} ELSE 0 END)"""


def percent_digits(
    numerator: str, denominator: str, scale: int, half_even: bool
) -> str:
    """Build SQL for an absolute percentage multiplied by 10**`scale` and rounded to an integer."""
    dividend = f"(abs({numerator}) * 100)::HUGEINT * {10 ** (scale + 2)}"
    return round_quotient(
        dividend, f"nullif((abs({denominator}) * 100)::HUGEINT, 0)", half_even
    )


def percent(numerator: str, denominator: str, scale: int, half_even: bool) -> str:
    """Build SQL for a percentage rounded to `scale` decimal places; null for a zero denominator."""
    digits = percent_digits(numerator, denominator, scale, half_even)
    return f"sign({numerator}) * sign({denominator}) * {digits} / {10**scale}"


def audit_sql(table: str = "ledger", baseline_table: str | None = None) -> str:
    """Build SQL that flags and scores `table` against `baseline_table` (itself by default)."""
    return f"""(
    SELECT *,
        anomaly_score > 0 AS is_anomaly,
        CASE WHEN anomaly_score >= 5 THEN 'CRITICAL' WHEN anomaly_score >= 3 THEN 'HIGH'
             WHEN anomaly_score >= 1 THEN 'MEDIUM' ELSE 'CLEAN' END AS severity,
        list_sum([{format_columns("{}::INT", FLAG_COLUMNS)}])::INT AS flag_count
    FROM (
        SELECT r.*,
            coalesce(revenue < 0, false) AS negative_revenue,
            {is_spike()} AS revenue_spike,
            coalesce(cost > revenue, false) AS cost_exceeds_revenue,
            coalesce(sign(revenue) * (5 * profit + revenue) < 0, false) AS severe_loss,
            coalesce(units_sold = 0 AND revenue > 0, false) AS units_zero_revenue_exists,
            coalesce(revenue = 0 AND units_sold > 0, false) AS zero_revenue,
            coalesce(region, '') = '' AS missing_region,
            5 * negative_revenue::INT + 4 * revenue_spike::INT + 3 * cost_exceeds_revenue::INT
                + 3 * severe_loss::INT + 2 * units_zero_revenue_exists::INT
                + 2 * zero_revenue::INT + missing_region::INT AS anomaly_score
        FROM {table} r
        LEFT JOIN (SELECT product, {MOMENTS} FROM {baseline_table or table} GROUP BY product) b
            ON r.product = b.product
    ))"""


def cast_export(export_table: str) -> str:
    """Build SQL that casts an export's columns and adds `bad_<measure>` and `unreadable` flags."""
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    units = "try_cast(trim(units_sold) AS DECIMAL(38,20))"
    casts = {
        "units_sold": f"if({units} = floor({units}), try_cast({units} AS INT), NULL)",
        "unit_price": "try_cast(trim(unit_price) AS DECIMAL(10,2))",
        **{
            c: f"try_cast(trim({c}) AS DECIMAL(14,2))"
            for c in ("revenue", "cost", "profit")
        },
    }
    exprs = {
        c: f"if(regexp_full_match({c}, {pattern}), {cast}, NULL)"
        for c, cast in casts.items()
    }
    invalid_flags = (
        f"coalesce({name} NOT IN {NULL_TOKENS} AND {expr} IS NULL, false) AS bad_{name}"
        for name, expr in exprs.items()
    )
    return f"""(
    SELECT * REPLACE (
            {missing_as_null("record_id, month, region, product, channel, anomaly_type")},
            {", ".join(f"{expr} AS {name}" for name, expr in exprs.items())}),
        struct_pack({LEDGER_COLUMNS}) AS written,
        {", ".join(invalid_flags)},
        {" OR ".join(f"bad_{name}" for name in exprs)} AS unreadable
    FROM {export_table})"""


AUDITED = audit_sql()

LOADED = f"""(
    SELECT * FROM (
        SELECT DISTINCT {LEDGER_COLUMNS} FROM {cast_export("ledger_raw")}
        WHERE length(record_id) <= 10 AND NOT unreadable AND coalesce(length(month), 0) <= 7
            AND greatest(length(region), length(product), length(channel), 0) <= 20
    ) QUALIFY count(*) OVER (PARTITION BY record_id) = 1
)"""

_CELL = '("(?:[^"]|"")*"|[^",]*)'
_NAMED_CELLS = ", ".join(
    f"cells[{index}] AS {name}"
    for index, name in enumerate(f"{LEDGER_COLUMNS}, anomaly_type".split(", "), start=1)
)
_LINE_CELLS = f"""(
    SELECT line_id, file_name, line, {_NAMED_CELLS}
    FROM (
        SELECT *, [
            if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ',', '{_CELL},', 1)
        ] AS cells FROM ledger_lines
    )
)"""
PARSED_LINES = f"""(
    SELECT line_id, file_name, status,
        {format_columns("if(status = 'ok', {0}, NULL) AS {0}", f"{LEDGER_COLUMNS}, anomaly_type")}
    FROM (
        SELECT *, CASE WHEN coalesce(line, '') = '' THEN 'blank'
            WHEN {IS_HEADER} THEN 'header'
            WHEN NOT regexp_full_match(line || ',', '({_CELL},){{11}}') THEN 'malformed'
            WHEN unreadable THEN 'unreadable' ELSE 'ok' END AS status
        FROM {cast_export(_LINE_CELLS)}
    )
)"""
