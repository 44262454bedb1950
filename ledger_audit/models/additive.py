"""Least-squares regression with one additive effect per categorical factor.

The input has one row per *cell* (a combination of factor levels), with its `records` count and
their mean value. Nulls and empty strings are treated as ordinary levels.

One high-cardinality factor, such as the product, may have millions of levels. It is eliminated from
the normal equations (the Frisch-Waugh-Lovell theorem), which leaves a small system for the other
factors. If those also have many levels, the full system is solved with distributed conjugate
gradients instead.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit.models.progress import ConvergenceMonitor
from ledger_audit.operators.lookup import join_lookup, join_lookups, join_null_safe
from ledger_audit.sources.scratch import drop_materialized, materialize, scratch_scope
from ledger_audit.sources.tables import create_literal_table

MAX_DIRECT_LEVELS = 1_000


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept (the overall mean) and a DataFrame of `level` and `effect` for each factor."""

    intercept: float
    effects: Mapping[str, DataFrame]

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the fitted value as column `name`. Unseen levels have an effect of zero."""
        lookups = [
            (
                effects.selectExpr(f"level AS {factor}", f"effect AS _{factor}_effect"),
                [factor],
            )
            for factor, effects in self.effects.items()
        ]
        terms = [
            f"{self.intercept}D",
            *(f"coalesce(_{f}_effect, 0)" for f in self.effects),
        ]
        joined_df = join_lookups(rows, lookups)
        return joined_df.select(*rows.columns, F.expr(" + ".join(terms)).alias(name))


def fit_additive(
    cells: DataFrame, value_col: str, large_factor: str, small_factors: Sequence[str]
) -> AdditiveModel:
    """Regress `value_col` on the given string factor columns. `cells` should be materialized."""
    levels = (
        _level_sums(cells, small_factors, value_col)
        .limit(MAX_DIRECT_LEVELS + 1)
        .collect()
    )
    if not levels:
        return AdditiveModel(0.0, {})
    if len(levels) > MAX_DIRECT_LEVELS:
        return _fit_iteratively(cells, value_col, [large_factor, *small_factors])

    levels.sort(key=lambda row: (row.factor, row.level is not None, row.level))
    factors = np.array([row.factor for row in levels])
    weights = np.array([row.weight for row in levels], dtype=float)
    intercept = sum(row.total for row in levels) / weights.sum()
    solution = _solve(
        _build_reduced_system(cells, value_col, large_factor, small_factors, levels),
        weights,
    )

    effects = {}
    for factor in small_factors:
        indices = np.flatnonzero(factors == factor)
        centred = solution[indices] - np.average(
            solution[indices], weights=weights[indices]
        )
        rows = [
            (levels[index].level, float(effect))
            for index, effect in zip(indices, centred)
        ]
        effects[factor] = create_literal_table(
            cells.sparkSession, rows, "level string, effect double"
        )

    partial_fit_df = AdditiveModel(float(intercept), effects).predict(cells, "_fitted")
    large_factor_effects = partial_fit_df.groupBy(
        F.col(large_factor).alias("level")
    ).agg(F.expr(f"sum(records * ({value_col} - _fitted)) / sum(records) AS effect"))
    return AdditiveModel(
        float(intercept),
        {**effects, large_factor: materialize(large_factor_effects, "effects")},
    )


def _level_sums(cells: DataFrame, factors: Sequence[str], value_col: str) -> DataFrame:
    """Aggregate the record count (`weight`) and value sum (`total`) by `factor` and `level`."""
    return (
        cells.unpivot(["records", value_col], list(factors), "factor", "level")
        .groupBy("factor", "level")
        .agg(
            F.expr("sum(records) AS weight"),
            F.expr(f"sum(records * {value_col}) AS total"),
        )
    )


def _build_reduced_system(
    cells: DataFrame,
    value_col: str,
    large_factor: str,
    small_factors: Sequence[str],
    levels: Sequence,
) -> np.ndarray:
    """Build the normal equations for `small_factors`, with `large_factor` eliminated.

    For a group, let v be its record count per small-factor level followed by its total value, and
    n its total record count. The system is the sum of v v' / n when grouping by `small_factors`,
    minus the same sum when grouping by `large_factor`. Each row is one weighted vector sum, and the
    last column is the right-hand side.
    """
    positions = create_literal_table(
        cells.sparkSession,
        [(row.factor, row.level, position) for position, row in enumerate(levels)],
        "factor string, level string, position int",
    )
    groupings = f"""array(
        struct(1 AS sign, array({", ".join(small_factors)}) AS key),
        struct(-1 AS sign, array({large_factor}) AS key))"""
    entries = (
        cells.selectExpr("*", f"inline({groupings})")
        .unpivot(
            ["sign", "key", "records", value_col],
            list(small_factors),
            "factor",
            "level",
        )
        .transform(join_lookup, positions, ["factor", "level"])
        .groupBy("sign", "key", "position")
        .agg(
            F.expr("double(sum(records)) AS records"),
            F.expr(f"sum(records * {value_col}) AS total"),
        )
    )
    # The unpivot repeats every record once per small factor, so divide by the number of factors.
    groups = entries.groupBy("sign", "key").agg(
        F.expr("map_from_entries(collect_list(struct(position, records))) AS counts"),
        F.expr(f"sum(records) / {len(small_factors)} AS records"),
        F.expr(f"sum(total) / {len(small_factors)} AS total"),
    )
    dense_counts = (
        f"transform(sequence(0, {len(levels) - 1}), i -> coalesce(counts[i], 0))"
    )
    rows = (
        groups.withColumn(
            "v", array_to_vector(F.expr(f"array_append({dense_counts}, total)"))
        )
        .selectExpr("sign", "v", "records", "explode(counts) AS (position, count)")
        .groupBy("sign", "position")
        .agg(Summarizer.sum(F.col("v"), F.expr("count / records")))
    )
    system = np.zeros((len(levels), len(levels) + 1))
    for sign, position, row in rows.collect():
        system[position] += sign * row.toArray()
    return system


def _solve(system: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return one solution of the rank-deficient system.

    The solution is not unique, because a constant can be shifted between factors. Scaling by the
    level weights lets a single eigenvalue threshold distinguish the null space from rare levels.
    """
    scale = weights**-0.5
    eigenvalues, basis = np.linalg.eigh(system[:, :-1] * np.outer(scale, scale))
    is_nonzero = eigenvalues > 1e-11
    basis = basis[:, is_nonzero]
    eigenvalues = eigenvalues[is_nonzero]
    return scale * (basis @ (basis.T @ (scale * system[:, -1]) / eigenvalues))


def _fit_iteratively(
    cells: DataFrame, value_col: str, factors: Sequence[str]
) -> AdditiveModel:
    """Fit by conjugate gradients, preconditioned by level weight. Vectors are DataFrame columns."""
    intercept = cells.selectExpr(f"sum(records * {value_col}) / sum(records)").first()[
        0
    ]
    centred_df = cells.withColumn("_centred", F.col(value_col) - intercept)
    state = _level_sums(centred_df, factors, "_centred").selectExpr(
        "factor",
        "level",
        "weight",
        "0D AS effect",
        "total AS residual",
        "total / weight direction",
    )
    state = checkpoint = materialize(state, "effects")

    def build_model(model_intercept: float, effect_col: str) -> AdditiveModel:
        df = state.selectExpr("factor", "level", f"{effect_col} AS effect")
        return AdditiveModel(
            model_intercept, {f: df.filter(F.col("factor") == f) for f in factors}
        )

    def compute_sum(df: DataFrame, expr: str) -> float:
        return df.selectExpr(f"sum({expr})").first()[0]

    error = compute_sum(state, "residual * residual / weight")
    tolerance = max(1e-14, 1e-22 * error)
    monitor = ConvergenceMonitor("Conjugate gradients")
    while error > tolerance:
        monitor.report(error)
        with scratch_scope(cells.sparkSession) as keep:
            matvec_df = _level_sums(
                build_model(0.0, "direction").predict(cells, "_moved"),
                factors,
                "_moved",
            )
            state = join_null_safe(
                state, matvec_df.drop("weight"), ["factor", "level"], "inner"
            )
            state = keep(materialize(state, "effects"))
        drop_materialized(checkpoint)
        checkpoint = state
        step_size = error / compute_sum(state, "direction * total")
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("total"),
            }
        ).drop("total")
        prev_error = error
        error = compute_sum(state, "residual * residual / weight")
        next_direction = F.expr("residual / weight") + error / prev_error * F.col(
            "direction"
        )
        state = state.withColumn("direction", next_direction)
    return build_model(intercept, "effect")
