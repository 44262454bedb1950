"""Review queues and audit samples of ledger records for manual review.

Spark also applies rank limits before the shuffle, so a large month or region shuffles only its
top N rows from each input partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.functions.keys import key_digest, key_hash_bucket
from ledger_audit.functions.money import total
from ledger_audit.operators.lookup import join_lookup
from ledger_audit.operators.ordered import scan_in_order
from ledger_audit.operators.preparation import DEFAULT_SEED
from ledger_audit.operators.rules import HAS_REVENUE
from ledger_audit.schema import KEY


def review_queue(audited: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N anomalies per month and region, ranked by score, then absolute revenue."""
    rank_window = Window.partitionBy("month", "region").orderBy(
        F.desc("anomaly_score"), F.abs("revenue").desc_nulls_last(), KEY
    )
    return (
        audited.filter("is_anomaly")
        .withColumn("queue_position", F.row_number().over(rank_window))
        .filter(f"queue_position <= {top_n}")
        .select(
            "month",
            "region",
            "queue_position",
            KEY,
            "product",
            "revenue",
            "anomaly_score",
        )
    )


def review_sample(
    audited: DataFrame, size: int = 25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a sample stratified by month and severity, reproducible from the record ids.

    Selects the records with the lowest MD5 of `<seed>:review:<record_id>` in each stratum. `weight`
    is the number of ledger records that a sampled record represents.
    """
    stratum_columns = ("month", "severity")
    salt = f"{seed}:review"
    records = audited.select(
        KEY, *stratum_columns, key_hash_bucket(salt, 2**32).alias("draw")
    )
    # Split each stratum into `size` hash buckets. If none is empty, at least `size` records hash at
    # or below the largest bucket minimum. The aggregation that counts the stratum also computes
    # this upper bound, so only records within it need to be sorted.
    stratum_stats = (
        records.groupBy(*stratum_columns, F.expr(f"draw % {size}"))
        .agg(F.expr("count(*) AS records"), F.expr("min(draw) AS lowest"))
        .groupBy(*stratum_columns)
        .agg(
            F.expr("sum(records) AS stratum_records"),
            F.expr(f"if(count(*) = {size}, max(lowest), {2**32}) AS bound"),
        )
    )
    digest_window = Window.partitionBy(*stratum_columns).orderBy(key_digest(salt), KEY)
    weight_expr = f"stratum_records / least(stratum_records, {size}) AS weight"
    return (
        join_lookup(records, stratum_stats, stratum_columns)
        .filter("draw <= bound")
        .withColumn("place", F.row_number().over(digest_window))
        .filter(f"place <= {size}")
        .selectExpr(KEY, *stratum_columns, "stratum_records", weight_expr)
    )


def monetary_unit_sample(
    ledger: DataFrame, size: int = 200, start_percent: int = 50
) -> DataFrame:
    """Return a systematic sample with selection probability proportional to positive revenue.

    Cumulative revenue, ordered by id, is split into `size` equal intervals. The record at
    `start_percent` of each interval is selected, so any record larger than an interval is always
    included. `hits` counts a record's selections, and `stands_for` is the revenue they represent.
    """
    if not 0 < start_percent <= 100:
        raise ValueError("start_percent must be from 1 to 100")
    sales = ledger.filter(HAS_REVENUE).select(KEY, "month", "product", "revenue")
    total_revenue = sales.select(total("revenue")).first()[0] or 1

    def cumulative_hits_expr(amount: str) -> str:
        scaled = (
            f"({amount}) * {100 * size} + {total_revenue * (100 - start_percent)}BD"
        )
        return f"({scaled}) div {total_revenue * 100}BD"

    hits_expr = f"int({cumulative_hits_expr('before + revenue')} - {cumulative_hits_expr('before')})"
    return (
        scan_in_order(sales, None, [KEY], sums_before={"before": "revenue"})
        .withColumn("hits", F.expr(hits_expr))
        .filter("hits > 0")
        .selectExpr(
            *sales.columns,
            "hits",
            f"hits * {float(total_revenue) / size}D AS stands_for",
        )
    )
