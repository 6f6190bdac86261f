"""Distributed least squares for models with too many one-hot features for a single machine.

The highest-cardinality categorical column is *absorbed* as a fixed effect: demeaning everything else within its groups
leaves the other weights unchanged. Those are solved by preconditioned conjugate gradients on the normal equations, with
the weights in a DataFrame and a few joins and aggregations per iteration. In exact arithmetic this takes at most one
iteration per remaining weight, and usually far fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tidytally.operators.skew.joins import (
    broadcast_entry_bytes,
    broadcast_or_salted_join,
)
from tidytally.sources.scratch import stage, stage_with_count, stage_with_metric

WEIGHTS_SCHEMA = "factor int, value string, weight double"

# The target has unit variance, so fitted values are accurate to about eleven digits.
_SQUARED_TOLERANCE = 1e-24


def solve_sparse(
    rows: DataFrame, n_factors: int, n_numeric: int
) -> tuple[list[float], DataFrame]:
    """Return the numeric feature weights as a list and the one-hot feature weights as a DataFrame.

    ``rows`` has two arrays: ``values`` (``n_factors`` strings) and ``scores`` (numeric features, then the target).
    """
    matrix = _DesignMatrix(rows, n_factors, n_numeric)
    rhs_df = matrix.transposed(
        matrix.centred(matrix.rows.withColumn("u", matrix.target))
    )
    state_df, numeric_state, error = matrix.saved(
        rhs_df.withColumns({"weight": lit(0.0), "residual": col("product")})
    )

    previous_error = float("inf")
    while error > _SQUARED_TOLERANCE * matrix.n_rows:
        beta = error / previous_error
        state_df = state_df.withColumn(
            "direction", col("residual") / col("norm") + beta * col("direction")
        )
        directions = [
            row.residual / row.norm + beta * row.direction for row in numeric_state
        ]
        product_df = matrix.transposed(
            matrix.centred(matrix.applied(state_df, "direction", directions))
        ).drop("norm")
        joined_df, curvature = stage_with_metric(
            state_df.join(product_df, ["factor", "value"]),
            F.sum(col("direction") * col("product")),
        )
        # At near-zero curvature, the remaining error is rounding noise in directions that do not affect fitted values.
        if curvature <= 1e-13 * error:
            break
        step_size = error / curvature
        previous_error = error
        updates = {
            "weight": col("weight") + step_size * col("direction"),
            "residual": col("residual") - step_size * col("product"),
        }
        state_df, numeric_state, error = matrix.saved(joined_df.withColumns(updates))

    numeric_weights = [row.weight for row in numeric_state]
    residuals_df = matrix.applied(state_df, "weight", numeric_weights).withColumn(
        "u", matrix.target - col("u")
    )
    fixed_effects_df = matrix.means(residuals_df).select(
        lit(matrix.absorbed), "value", "mean"
    )
    return numeric_weights, stage(
        state_df.filter(col("factor") < n_factors)
        .select("factor", "value", "weight")
        .union(fixed_effects_df)
    )


class _DesignMatrix:
    """A design matrix backed by a DataFrame. Numeric features are extra factors with the single level ``""``."""

    def __init__(self, rows: DataFrame, n_factors: int, n_numeric: int) -> None:
        self.rows, self.n_rows = stage_with_count(rows)
        self.target = col("scores")[n_numeric]
        self._n_factors = n_factors
        self._n_inputs = n_numeric
        levels_df = self.rows.select(
            posexplode("values").alias("factor", "value")
        ).distinct()
        agg_exprs = count("*").alias("n"), F.sum(broadcast_entry_bytes("value")).alias(
            "size"
        )
        factor_stats = levels_df.groupBy("factor").agg(*agg_exprs).collect()
        self.absorbed = max(factor_stats, key=lambda row: (row.n, row.factor)).factor
        self._bytes = {row.factor: row.size * n_factors for row in factor_stats}
        self._others = [
            factor for factor in range(n_factors) if factor != self.absorbed
        ]

    def applied(
        self, state_df: DataFrame, vector_col: str, numeric_coefs: list[float]
    ) -> DataFrame:
        """Add ``u``: the design matrix times ``state_df[vector_col]``, whose numeric entries are ``numeric_coefs``."""
        numeric_product = sum(
            (col("scores")[i] * coef for i, coef in enumerate(numeric_coefs)), lit(0.0)
        )
        rows = self.rows.withColumn("u", numeric_product)
        for factor in self._others:
            effects_df = state_df.filter(col("factor") == factor).select(
                "value", col(vector_col).alias("effect")
            )
            rows = (
                self._joined(rows, effects_df, factor)
                .withColumn("u", col("u") + col("effect"))
                .drop("effect")
            )
        return rows

    def means(self, rows: DataFrame) -> DataFrame:
        """Compute the ``mean`` of ``u`` for each level of the absorbed factor."""
        return rows.groupBy(col("values")[self.absorbed].alias("value")).agg(
            avg("u").alias("mean")
        )

    def centred(self, rows: DataFrame) -> DataFrame:
        return self._joined(rows, self.means(rows), self.absorbed).withColumn(
            "u", col("u") - col("mean")
        )

    def transposed(self, rows: DataFrame) -> DataFrame:
        """Compute each design matrix column's dot ``product`` with ``u`` and its squared ``norm``."""

        def make_entry(factor: int, value: Column, x: Column) -> Column:
            return struct(
                lit(factor).alias("factor"), value.alias("value"), x.alias("x")
            )

        entries = [
            make_entry(factor, col("values")[factor], lit(1.0))
            for factor in self._others
        ]
        entries += [
            make_entry(self._n_factors + i, lit(""), col("scores")[i])
            for i in range(self._n_inputs)
        ]
        entries_array = array(*entries).cast(
            "array<struct<factor: int, value: string, x: double>>"
        )
        agg_exprs = F.sum(col("x") * col("u")).alias("product"), F.sum(
            col("x") * col("x")
        ).alias("norm")
        return (
            rows.select("u", inline(entries_array))
            .groupBy("factor", "value")
            .agg(*agg_exprs)
        )

    def saved(self, state_df: DataFrame) -> tuple[DataFrame, list, float]:
        """Stage the solver state and return it with its numeric feature rows and preconditioned squared residual norm."""
        direction = (
            "direction"
            if "direction" in state_df.columns
            else lit(0.0).alias("direction")
        )
        state_df = stage(
            state_df.select("factor", "value", "weight", "residual", "norm", direction)
        )
        numeric_state_expr = sort_array(
            collect_list(when(col("factor") >= self._n_factors, struct("*")))
        )
        numeric_state, error = state_df.agg(
            numeric_state_expr, F.sum(col("residual") ** 2 / col("norm"))
        ).first()
        return state_df, numeric_state, error or 0.0

    def _joined(self, rows: DataFrame, lookup_df: DataFrame, factor: int) -> DataFrame:
        keyed_df, proxy_df = (
            df.withColumn("value", col("values")[factor]) for df in (rows, self.rows)
        )
        return broadcast_or_salted_join(
            keyed_df,
            lookup_df,
            ["value"],
            self._bytes[factor],
            like=proxy_df,
            rows=self.n_rows,
        ).drop("value")
