"""Find the segments where anomalies are concentrated.

A segment is defined by non-null, non-empty values for one or two of the four dimensions. Its
remaining dimensions are null.
"""

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.operators.summaries import aggregate_finest_grain
from ledger_audit.schema import DIMENSIONS
from ledger_audit.sources.scratch import materialize
from ledger_audit.sources.tables import create_literal_table

_DRILLDOWN_SCHEMA = (
    "round_no int, month string, region string, product string, channel string, "
    "records bigint, anomalies bigint, excess double"
)


def find_anomaly_hotspots(
    audited: DataFrame, min_records: int = 30, min_z: float = 3
) -> DataFrame:
    """Return segments whose anomaly rate is well above the overall rate, by binomial z-score."""
    cells, record_count, anomaly_count = _materialize_cell_counts(audited)
    scaled_stddev = (
        f"sqrt(records * {float(anomaly_count * (record_count - anomaly_count))}D)"
    )
    z_score = f"try_divide(double({_scaled_excess_sql(record_count, anomaly_count)}), {scaled_stddev})"
    return (
        _aggregate_segments(cells)
        .withColumn("z_score", F.expr(z_score))
        .filter(f"records >= {min_records} AND z_score > {min_z}")
    )


def find_root_cause_segments(audited: DataFrame, max_segments: int = 5) -> DataFrame:
    """Greedily select the segments that explain the most excess anomalies.

    A selected segment's records are excluded from later iterations to avoid double counting. Each
    iteration scans the materialized cell counts once and collects a single row.
    """
    cells, record_count, anomaly_count = _materialize_cell_counts(audited)
    results = []
    while len(results) < max_segments:
        top_row = (
            _aggregate_segments(cells)
            .withColumn(
                "scaled_excess", F.expr(_scaled_excess_sql(record_count, anomaly_count))
            )
            .filter("scaled_excess > 0")
            .orderBy(F.desc("scaled_excess"), *DIMENSIONS)
            .first()
        )
        if top_row is None:
            break
        segment = {name: top_row[name] for name in DIMENSIONS}
        excess = int(top_row.scaled_excess) / record_count
        results.append(
            (
                len(results) + 1,
                *segment.values(),
                top_row.records,
                top_row.anomalies,
                excess,
            )
        )

        segment_filters = [
            F.col(name).eqNullSafe(value) for name, value in segment.items() if value
        ]
        cells = cells.filter(~reduce(and_, segment_filters))
        record_count = record_count - top_row.records
        anomaly_count = anomaly_count - top_row.anomalies
    return create_literal_table(audited.sparkSession, results, _DRILLDOWN_SCHEMA)


def _materialize_cell_counts(audited: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the finest-grain counts and return them with the record and anomaly totals."""
    cells = materialize(
        aggregate_finest_grain(audited).drop("revenue", "profit"), "cells"
    )
    record_count, anomaly_count = cells.selectExpr(
        "sum(records)", "sum(anomalies)"
    ).first()
    return cells, record_count or 0, anomaly_count or 0


def _aggregate_segments(cells: DataFrame) -> DataFrame:
    grouping_sets = [*combinations(DIMENSIONS, 1), *combinations(DIMENSIONS, 2)]
    has_nonempty_keys = " AND ".join(
        f"(grouping({name}) = 1 OR {name} != '')" for name in DIMENSIONS
    )
    return (
        cells.groupingSets(grouping_sets, *DIMENSIONS)
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("sum(anomalies) AS anomalies"),
            F.expr(f"{has_nonempty_keys} AS named"),
        )
        .filter("named")
        .drop("named")
    )


def _scaled_excess_sql(total_records: int, total_anomalies: int) -> str:
    """Build SQL for a segment's excess anomalies multiplied by `total_records`.

    Scaling keeps the value an integer, so ties compare exactly.
    """
    return f"anomalies * {total_records}BD - records * {total_anomalies}BD"
