"""Cross-column and cross-record integrity checks for faults that the seven rules cannot detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.functions.months import month_to_index, index_to_month
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.schema import KEY, VALUE_COLUMNS
from ledger_audit.sources.scratch import materialize

REVENUE_GAP = "(revenue - units_sold * unit_price)"
PROFIT_GAP = "(profit - (revenue - cost))"


def matches_price_sql(revenue: str = "revenue", units: str = "units_sold") -> str:
    """Return a SQL check that revenue is units x price, allowing for rounding both to cents."""
    return (
        f"(abs({revenue} - {units} * unit_price) <= 0.005 * (abs(bigint({units})) + 1))"
    )


def find_inconsistent_measures(ledger: DataFrame) -> DataFrame:
    """Return records whose revenue is not units x price, or whose profit is not revenue - cost."""
    diffs = ledger.selectExpr(
        KEY,
        f"{REVENUE_GAP} AS revenue_gap",
        f"{PROFIT_GAP} AS profit_gap",
        f"coalesce(NOT {matches_price_sql()}, false) AS revenue_mismatch",
        f"coalesce({PROFIT_GAP} != 0, false) AS profit_mismatch",
    )
    return diffs.filter("revenue_mismatch OR profit_mismatch")


def double_postings(ledger: DataFrame) -> DataFrame:
    """Return records that duplicate a lower-id record in all nine values, with the original's id.

    Candidates are found by counting row hashes, then compared on all values. Other records are
    shuffled only if there are too many duplicate hashes to broadcast. Duplicate groups are
    aggregated and joined back, so no group has to fit in a single task.
    """
    hashed = ledger.select(
        KEY, *VALUE_COLUMNS, F.xxhash64(*VALUE_COLUMNS).alias("hash")
    )
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1")
    candidates = join_lookup(
        hashed, duplicate_hashes, ["hash"], "inner", frequency="count"
    )
    candidates = materialize(candidates, "suspects")
    duplicate_groups = candidates.groupBy(*VALUE_COLUMNS).agg(
        F.expr(f"min({KEY}) AS original_id"), F.expr("count(*) AS copies")
    )
    duplicate_groups = duplicate_groups.withColumn("count", F.col("copies"))
    return (
        join_lookup(
            candidates, duplicate_groups, VALUE_COLUMNS, "inner", frequency="count"
        )
        .filter(f"{KEY} != original_id")
        .select(KEY, "original_id", "copies", "revenue")
    )


def find_coverage_gaps(ledger: DataFrame) -> DataFrame:
    """Return ranges of missing months between records of each (region, product, channel) series."""
    series_keys = ("region", "product", "channel")
    reported_months = (
        ledger.filter(" AND ".join(f"{name} != ''" for name in series_keys))
        .select(*series_keys, "month")
        .distinct()
        .select(*series_keys, month_to_index().alias("number"))
        .filter("number IS NOT NULL")
    )
    # Each series now has one row per calendar month, which bounds the window partition size.
    previous_month = F.lag("number").over(
        Window.partitionBy(*series_keys).orderBy("number")
    )
    return (
        reported_months.withColumn("earlier", previous_month)
        .filter("number - earlier > 1")
        .select(
            *series_keys,
            index_to_month(F.expr("earlier + 1")).alias("gap_start"),
            index_to_month(F.expr("number - 1")).alias("gap_end"),
            F.expr("number - earlier - 1 AS gap_months"),
        )
    )


def missing_region_runs(ledger: DataFrame) -> DataFrame:
    """Return runs of consecutive records (by id) without a region, with the adjacent regions.

    Each run is identified by the running count of preceding records that have a region.
    """
    ordered = scan_in_order(
        ledger.selectExpr(KEY, "nullif(region, '') AS region"),
        None,
        [KEY],
        sums_before={"run": "int(region IS NOT NULL)"},
        previous={"region_before": "region"},
        following={"region_after": "region"},
    )
    return (
        ordered.filter("region IS NULL")
        .groupBy("run", "region_before", "region_after")
        .agg(
            F.expr(f"min({KEY}) AS first_record_id"),
            F.expr(f"max({KEY}) AS last_record_id"),
            F.expr("count(*) AS records"),
        )
        .select(
            "first_record_id",
            "last_record_id",
            "records",
            "region_before",
            "region_after",
        )
    )


def record_id_gaps(ledger: DataFrame) -> DataFrame:
    """Return gaps in each id sequence, which may indicate lost records.

    Ids are parsed as a prefix and a numeric suffix of up to 18 digits. Other ids are ignored.
    """
    id_pattern = r"(?s)\A(.*?)(?<![0-9])([0-9]{1,18})\z"
    parsed_ids = ledger.select(
        F.regexp_extract(KEY, id_pattern, 1).alias("prefix"),
        F.regexp_extract(KEY, id_pattern, 2).try_cast("bigint").alias("number"),
    )
    parsed_ids = materialize(parsed_ids.distinct(), "numbers").filter(
        "number IS NOT NULL"
    )
    return (
        scan_in_order(parsed_ids, "prefix", ["number"], previous={"earlier": "number"})
        .filter("number - earlier > 1")
        .selectExpr(
            "prefix",
            "earlier + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - earlier - 1 AS missing_ids",
        )
    )


def first_digit_test(ledger: DataFrame, group_col: str = "region") -> DataFrame:
    """Compare the first-digit distribution of non-zero revenues with Benford's law.

    Fabricated or capped amounts appear as digits with a large `z_score`. The law holds for amounts
    that span several orders of magnitude, so choose groups that mix many products.
    """
    first_digit = "int(left(string(bigint(abs(revenue) * 100)), 1))"
    digit_counts = ", ".join(
        f"struct({n} AS digit, count_if(digit = {n}) AS records)" for n in range(1, 10)
    )
    prob = "log10(1 + 1 / digit)"
    return (
        ledger.filter("revenue != 0")
        .selectExpr(group_col, f"{first_digit} AS digit")
        .groupBy(group_col)
        .agg(F.expr("count(*) AS amounts"), F.expr(f"array({digit_counts}) AS counts"))
        .selectExpr(group_col, "amounts", "inline(counts)")
        .selectExpr(
            group_col,
            "digit",
            "records",
            f"amounts * {prob} AS expected_records",
            f"(records - amounts * {prob}) / sqrt(amounts * {prob} * (1 - {prob})) AS z_score",
        )
    )
