"""Forecast revenue per region as a baseline for auditing reported revenue.

A single region's monthly revenue is noisy, so growth and seasonality are pooled across regions:
prior-year total revenue is scaled by the median year-over-year growth and allocated by each
region's share of the last twelve months. The region's own prior-year revenue is blended in to
capture regional seasonality.
"""

from collections.abc import Mapping
from statistics import fmean, median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.money import total
from ledger_audit.functions.months import month_to_index, index_to_month
from ledger_audit.operators.rules import HAS_REGION, HAS_REVENUE
from ledger_audit.sources.scratch import materialize

OWN_SEASON_WEIGHT = 0.25


def forecast_region_revenue(
    ledger: DataFrame, first_month: str, num_months: int = 3
) -> DataFrame:
    """Return actual and forecast positive revenue per region for `num_months` from `first_month`.

    Only earlier months are used for training, and only regions with revenue in them are forecast.
    """
    if not 1 <= num_months <= 12:
        raise ValueError("A forecast covers 1 to 12 months")
    year, month = map(int, first_month.split("-"))
    start_index = year * 12 + month - 1

    monthly = (
        ledger.filter(f"{HAS_REVENUE} AND {HAS_REGION}")
        .groupBy("region", "month")
        .agg(total("revenue").alias("revenue"))
        .withColumn("number", month_to_index())
    )
    monthly = materialize(
        monthly.filter(f"number < {start_index + num_months}"), "region-months"
    )
    # Safe to collect: the ledger-wide history has one row per calendar month.
    history = monthly.filter(f"number < {start_index}").groupBy("number")
    totals = dict(history.agg(F.expr("double(sum(revenue))")).collect())

    forecasts = [
        F.struct(
            index_to_month(F.lit(month_index)).alias("month"),
            total("revenue", f"number = {month_index}").alias("actual_revenue"),
            F.expr(_forecast_sql(totals, month_index)).alias("forecast_revenue"),
        )
        for month_index in range(start_index, start_index + num_months)
    ]
    return (
        monthly.groupBy("region")
        .agg(F.min("number").alias("first"), F.array(*forecasts).alias("forecasts"))
        .filter(f"first < {start_index}")
        .select("region", F.inline("forecasts"))
    )


def _forecast_sql(totals: Mapping[int, float], month_index: int) -> str:
    """Build a SQL aggregate over one region's months that forecasts revenue for `month_index`."""
    if not totals:
        return "0D"

    def sum_revenue_sql(first: int, last: int) -> str:
        return f"double(sum(if(number BETWEEN {first} AND {last}, revenue, 0)))"

    recent = sorted(totals)[-12:]
    share = (
        f"{sum_revenue_sql(recent[0], recent[-1])} / {sum(totals[n] for n in recent)}D"
    )
    if month_index - 12 not in totals:
        return f"{share} * {fmean(totals[n] for n in recent)}D"

    growth = median(
        [totals[n] / totals[n - 12] for n in recent if n - 12 in totals] or [1.0]
    )
    pooled = f"{share} * {totals[month_index - 12]}D"
    regional = sum_revenue_sql(month_index - 12, month_index - 12)
    return f"{growth}D * ({1 - OWN_SEASON_WEIGHT}D * {pooled} + {OWN_SEASON_WEIGHT}D * {regional})"
