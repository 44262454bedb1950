"""Revenue baselines and spike detection limits.

A baseline is stored as exact *moments*: the count, sum and sum of squares of revenue in cents.
Moments can be added and subtracted, so rolling, cumulative and incrementally refreshed baselines
are plain sums. Integer arithmetic makes results independent of partitioning, and rounding never
causes a revenue exactly at its threshold to be flagged as a spike.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.lookup import join_lookup

SPIKE_K = Decimal(3)
MOMENTS = ("revenue_count", "cents_sum", "cents_squares")
MOMENTS_SCHEMA = (
    "revenue_count bigint, cents_sum decimal(38,0), cents_squares decimal(38,0)"
)

# count^2 x population variance. The squares are first centred on the integer part of the mean,
# which keeps them small and avoids catastrophic cancellation in floating point.
_REMAINDER = "(cents_sum % revenue_count)"
_CENTRED_SQUARES = (
    f"(cents_squares - (cents_sum div revenue_count) * (cents_sum + {_REMAINDER}))"
)
_EXACT_VARIANCE_NUMERATOR = (
    f"(try_multiply({_CENTRED_SQUARES}, revenue_count) - {_REMAINDER} * {_REMAINDER})"
)
_VARIANCE_NUMERATOR = (
    f"(double({_CENTRED_SQUARES}) * revenue_count - pow({_REMAINDER}, 2))"
)
_MEAN = "(double(cents_sum) / revenue_count)"


def moment_aggregates(value_expr: str = "revenue") -> list[Column]:
    """Return aggregates that compute the `MOMENTS` of a monetary column, ignoring nulls."""
    cents = f"bigint({value_expr} * 100)"
    # The square can overflow a long, so expand it from cents = high x 2^24 + low.
    high = f"({cents} >> 24)"
    low = f"({cents} & {2**24 - 1})"
    sum_of_squares = (
        f"{_exact_sum_sql(f'{high} * {high}')} * {2**48}BD"
        f" + {_exact_sum_sql(f'{high} * {low}')} * {2 * 2**24}BD"
        f" + {_exact_sum_sql(f'{low} * {low}')}"
    )
    return [
        F.expr(f"count({value_expr}) AS revenue_count"),
        F.expr(
            f"CAST(coalesce({_exact_sum_sql(cents)}, 0) AS decimal(38,0)) AS cents_sum"
        ),
        F.expr(f"coalesce({sum_of_squares}, 0) AS cents_squares"),
    ]


def record_moments() -> list[Column]:
    """Return the `MOMENTS` columns for a single record with non-null revenue."""
    cents = "CAST(revenue * 100 AS decimal(14,0))"
    moment_exprs = ("1L", cents, f"{cents} * {cents}")
    return [F.expr(f"{expr} AS {name}") for name, expr in zip(MOMENTS, moment_exprs)]


def merge_moments() -> list[Column]:
    """Return aggregates that combine the `MOMENTS` of several groups."""
    return [F.expr(f"sum({name}) AS {name}") for name in MOMENTS]


def mean() -> Column:
    """Compute the mean from a row's moments; null if the count is zero."""
    return F.expr(f"CASE WHEN revenue_count > 0 THEN {_MEAN} / 100 END")


def stddev_from_moments(population: bool = False) -> Column:
    """Compute the sample or population standard deviation from moments; null if undefined."""
    dof = _degrees_of_freedom_sql(population)
    return F.expr(f"CASE WHEN {dof} > 0 THEN {_stddev_sql(population)} / 100 END")


def spike_limit(k: Decimal | float = SPIKE_K, population: bool = False) -> Column:
    """Return mean + `k` * stddev, rounded down to a cent; null if the stddev is undefined.

    This reduces the spike rule to one exact comparison per record. If the threshold is within
    floating-point error of a whole cent, integer arithmetic determines which side of it that cent
    is on, provided the intermediate values fit in 38 digits.
    """
    numerator, denominator = Decimal(str(k)).as_integer_ratio()
    return F.expr(_spike_limit_sql(f"{numerator}BD", denominator, population))


def spike_limits(k_hundredths: str) -> Column:
    """Return the `spike_limit` for each k in a SQL array, with k given in integer hundredths."""
    return F.expr(
        f"transform({k_hundredths}, k -> {_spike_limit_sql('CAST(k AS decimal(9,0))', 100, False)})"
    )


def compute_moments(
    ledger: DataFrame,
    group_cols: Sequence[str] = ("product",),
    value_expr: str = "revenue",
) -> DataFrame:
    """Compute each group's moments over all its records, including faulty ones.

    Records with a null in any of `group_cols` are excluded.
    """
    filtered = ledger.filter(" AND ".join(f"{key} IS NOT NULL" for key in group_cols))
    return filtered.groupBy(*group_cols).agg(*moment_aggregates(value_expr))


def compute_moments_with_counts(ledger: DataFrame) -> DataFrame:
    """Compute each product's moments, plus a `records` count used to identify hot keys.

    Records with a null product are also counted, in a row with empty moments.
    """
    aggregates = moment_aggregates("if(product IS NULL, NULL, revenue)")
    return ledger.groupBy("product").agg(*aggregates, F.expr("count(*) AS records"))


def compute_baseline(
    ledger: DataFrame,
    group_cols: Sequence[str] = ("product",),
    value_expr: str = "revenue",
) -> DataFrame:
    """Compute each group's mean, sample stddev (audit) and population stddev (reconciliation)."""
    return compute_moments(ledger, group_cols, value_expr).select(
        *group_cols,
        "revenue_count",
        mean().alias("rev_mean"),
        stddev_from_moments().alias("rev_std"),
        stddev_from_moments(population=True).alias("rev_std_pop"),
    )


def attach_baseline(
    ledger: DataFrame, baselines: DataFrame, join_keys: Sequence[str] = ("product",)
) -> DataFrame:
    """Add the group's `rev_mean` and `rev_std` to each record; null if no group matches."""
    return join_lookup(
        ledger, baselines.select(*join_keys, "rev_mean", "rev_std"), join_keys
    )


def with_spike_limit(
    df: DataFrame, product_moments: DataFrame, k: Decimal | float = SPIKE_K
) -> DataFrame:
    """Add the product's `spike_limit` to each record; null if the product has none."""
    return join_by_product(df, product_moments, spike_limit(k).alias("spike_limit"))


def join_by_product(
    df: DataFrame, product_moments: DataFrame, column: Column
) -> DataFrame:
    """Add a column derived from each product's moments, which may include a `records` count."""
    if "records" not in product_moments.columns:
        return join_lookup(df, product_moments.select("product", column), ["product"])
    lookup = product_moments.select("product", column, "records")
    return join_lookup(df, lookup, ["product"], frequency="records")


def _spike_limit_sql(numerator: str, denominator: int, population: bool) -> str:
    """Build the spike limit SQL for k = `numerator` (a SQL decimal) / `denominator`."""
    dof = _degrees_of_freedom_sql(population)
    # `t` is the threshold in cents. The nearest cent is above it if its distance from the mean
    # exceeds k standard deviations, compared with both sides squared and denominators cleared.
    scaled_diff = "(CAST(rint(t) AS decimal(18,0)) * revenue_count - cents_sum)"
    distance_sq = f"try_multiply(try_multiply({scaled_diff}, abs({scaled_diff})), {dof} * {denominator**2}BD)"
    bound_sq = f"try_multiply({_EXACT_VARIANCE_NUMERATOR}, revenue_count * ({numerator} * abs({numerator})))"
    floor_to_cent = f"""t -> CASE
        WHEN abs(t - rint(t)) > 1e-13 * (abs(t) + abs({_MEAN})) THEN floor(t)
        ELSE bigint(rint(t)) - int(coalesce({distance_sq} > {bound_sq}, rint(t) > t)) END"""
    threshold = (
        f"{_MEAN} + double({numerator}) / {denominator}D * {_stddev_sql(population)}"
    )
    limit = f"transform(array({threshold}), {floor_to_cent})[0] * 0.01"
    return f"CASE WHEN {dof} > 0 THEN CAST({limit} AS decimal(18,2)) END"


def _exact_sum_sql(expr: str) -> str:
    """Build SQL for the exact decimal sum of 48-bit integers.

    Adding wide decimals row by row would double the scan time. Values are summed in three 16-bit
    parts instead, which cannot overflow a long below 10^14 rows.
    """
    parts = (f"({expr}) & 65535", f"({expr} >> 16) & 65535", f"({expr}) >> 32")
    return (
        "("
        + " + ".join(f"sum({part}) * {65536**n}BD" for n, part in enumerate(parts))
        + ")"
    )


def _degrees_of_freedom_sql(population: bool) -> str:
    return "revenue_count" if population else "(revenue_count - 1)"


def _stddev_sql(population: bool) -> str:
    return f"sqrt({_VARIANCE_NUMERATOR} / revenue_count / {_degrees_of_freedom_sql(population)})"
