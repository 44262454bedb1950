"""Period-over-period revenue analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_audit.functions.money import scale_amount_sql, total
from ledger_audit.functions.months import month_to_index, index_to_month
from ledger_audit.operators.rules import HAS_REVENUE
from ledger_audit.schema import TOTAL_TYPE


def product_month_changes(ledger: DataFrame) -> DataFrame:
    """Compare each product's monthly positive revenue with one month and one year earlier."""
    monthly_revenue = (
        ledger.filter(f"{HAS_REVENUE} AND product IS NOT NULL")
        .groupBy("product", "month")
        .agg(total("revenue").alias("revenue"))
        .withColumn("number", month_to_index())
        .filter("number IS NOT NULL")
    )
    # Aggregation leaves one row per product and calendar month, which bounds the window sizes.
    product_window = Window.partitionBy("product").orderBy("number")
    ytd_window = Window.partitionBy("product", F.expr("number div 12")).orderBy(
        "number"
    )

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(product_window.rangeBetween(-months, -months))

    change_pct = "100 * double(revenue - previous_month_revenue) / double(previous_month_revenue)"
    return (
        monthly_revenue.withColumn("previous_month_revenue", lag_revenue(1))
        .withColumn("previous_year_revenue", lag_revenue(12))
        .withColumn("change_pct", F.expr(change_pct))
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE))
        .drop("number")
    )


def price_volume_mix(records: DataFrame) -> DataFrame:
    """Decompose each region's monthly year-over-year revenue change into five additive components.

    `gained` and `lost` cover products sold in only one of the two months. For the other products,
    `volume_effect` is the change due to total units at prior-year prices and mix, `mix_effect` is
    the additional change due to product mix, and `price_effect` is the remainder.
    """
    monthly_sales = (
        records.filter(f"{HAS_REVENUE} AND units_sold > 0 AND product IS NOT NULL")
        .groupBy("region", month_to_index().alias("number"), "product")
        .agg(total("revenue").alias("amount"), F.expr("sum(units_sold) AS sold"))
        .filter("number IS NOT NULL")
    )
    # Emit each month twice: as the current period, and as the prior period for 12 months later.
    product_yoy = (
        monthly_sales.withColumn("prior", F.expr("explode(array(false, true))"))
        .groupBy("region", F.expr("number + if(prior, 12, 0) AS number"), "product")
        .agg(
            F.expr("max(amount) FILTER (WHERE NOT prior) AS now"),
            F.expr("max(amount) FILTER (WHERE prior) AS before"),
            F.expr("max(sold) FILTER (WHERE NOT prior) AS units"),
            F.expr("max(sold) FILTER (WHERE prior) AS prior_units"),
        )
    )
    in_both_periods = "now IS NOT NULL AND before IS NOT NULL"
    region_yoy = product_yoy.groupBy(
        "region", index_to_month(F.col("number")).alias("month")
    ).agg(
        total("now").alias("revenue"),
        total("before").alias("prior_revenue"),
        total("now", "before IS NULL").alias("gained"),
        total("-before", "now IS NULL").alias("lost"),
        total(scale_amount_sql("before", "units", "prior_units")).alias(
            "at_old_prices"
        ),
        *(
            F.expr(f"sum({c}) FILTER (WHERE {in_both_periods}) AS {c}")
            for c in ("units", "prior_units")
        ),
    )
    revenue_at_prior_mix = f"coalesce({scale_amount_sql('(prior_revenue + lost)', 'units', 'prior_units')}, 0)"
    effects = {
        "volume_effect": f"{revenue_at_prior_mix} - (prior_revenue + lost)",
        "mix_effect": f"at_old_prices - {revenue_at_prior_mix}",
        "price_effect": "revenue - gained - at_old_prices",
    }
    return (
        region_yoy.filter("revenue > 0 AND prior_revenue > 0")
        .withColumns(
            {name: F.expr(effect).cast(TOTAL_TYPE) for name, effect in effects.items()}
        )
        .drop("at_old_prices", "units", "prior_units")
    )
