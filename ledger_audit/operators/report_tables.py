"""Format audit results as display text for dashboards and the anomaly log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.functions.display import (
    flag_marker,
    format_count,
    format_money,
    format_percent,
)
from ledger_audit.operators.audit import anomaly_log
from ledger_audit.operators.rules import DEFAULT_POLICY, Policy
from ledger_audit.operators.summaries import kpi_summary, monthly_totals, region_totals

# Dashboard cards from left to right, as (label, metric column, formatter).
KPI_CARDS = (
    ("Total Records", "total_records", format_count),
    ("✅ Clean Records", "clean_records", format_count),
    ("🚨 Anomalies", "anomalies_detected", format_count),
    ("🔴 Critical", "critical", format_count),
    ("💰 Clean Revenue", "clean_revenue", format_money),
)


def kpi_cards(audited: DataFrame) -> DataFrame:
    """Return one row per dashboard card, with its `position`, `label` and `value`."""
    cards = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
            formatter(F.col(metric)).alias("value"),
        )
        for position, (label, metric, formatter) in enumerate(KPI_CARDS, start=1)
    ]
    return kpi_summary(audited).select(F.inline(F.array(*cards)))


def region_report(audited: DataFrame) -> DataFrame:
    """Return the region summary with amounts and margin formatted as strings."""
    is_negative = F.expr("sign(total_profit) * sign(signed_revenue) < 0")
    return region_totals(audited).select(
        "region",
        "total_records",
        format_money(F.col("total_revenue")).alias("total_revenue"),
        format_money(F.col("total_profit")).alias("total_profit"),
        "anomalies",
        format_percent(F.col("avg_margin"), is_negative).alias("avg_margin"),
    )


def monthly_report(audited: DataFrame) -> DataFrame:
    """Return the monthly trend with amounts and margin formatted as strings."""
    return monthly_totals(audited).select(
        "month",
        format_money(F.col("revenue")).alias("revenue"),
        format_money(F.col("profit")).alias("profit"),
        "anomalies",
        format_percent(F.col("margin_pct"), F.expr("profit < 0")).alias("margin_pct"),
    )


def anomaly_log_report(
    audited: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the anomaly log with each flag replaced by a display marker."""
    markers = {name: flag_marker(F.col(name)) for name in policy.rule_names}
    return anomaly_log(audited, policy).withColumns(markers)
