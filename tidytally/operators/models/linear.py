"""Ordinary least squares on numeric columns and one-hot encoded categorical columns of any cardinality.

A column's indicators sum to the intercept term, so the normal equations are always singular, and MLlib would
fall back on an approximate solver. With few combinations of categorical values, Spark sums the numeric cross
products per combination and the small system is solved by pseudo-inverse. With more, the effects stay in a
DataFrame throughout; see ``sparse_solver``. The fitted values are the same either way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit

from tidytally.functions.columns import column, string_array_literal, working_name
from tidytally.operators.cleaning.roles import CATEGORICAL, ROW_ORDER, columns_with_role
from tidytally.operators.cleaning.scaling import compute_column_stats
from tidytally.operators.models.sparse_solver import WEIGHTS_SCHEMA, solve_sparse
from tidytally.operators.skew.joins import (
    broadcast_entry_bytes,
    broadcast_or_salted_join,
)
from tidytally.session import task_rows
from tidytally.sources.tables import create_local_table

# Up to this many combinations, the normal equations fit in a few megabytes and solve in milliseconds.
_MAX_DENSE_COMBINATIONS = 500
_EFFECTS_SCHEMA = "column_name string, value string, coefficient double"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept, a slope per numeric column and an effect per categorical value.

    Attributes:
        effects: a DataFrame of ``column_name, value, coefficient``.
        effect_bytes: the estimated broadcast size of each categorical column's effects.
    """

    intercept: float
    slopes: dict[str, float]
    effects: DataFrame
    effect_bytes: dict[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, order_cols: Sequence[str] = ROW_ORDER
    ) -> LinearModel:
        """Regress ``target`` on all other numeric and categorical columns, which must have no missing values."""
        spark = df.sparkSession
        column_stats = compute_column_stats(df, order_cols)
        if infinite_cols := [
            name for name, stats in column_stats.items() if not stats.is_finite
        ]:
            raise ValueError(
                f"least squares is undefined for the infinite values in {infinite_cols}"
            )
        if not column_stats[target].deviation:
            return cls(
                column_stats[target].mean or 0.0,
                {},
                create_local_table(spark, [], _EFFECTS_SCHEMA),
                {},
            )
        numeric_cols = [
            name
            for name, stats in column_stats.items()
            if name != target and stats.deviation
        ]
        categorical_cols = columns_with_role(df, CATEGORICAL, order_cols)

        # Standardizing keeps the sums well conditioned regardless of units and removes the need for an intercept.
        training_df = df.select(
            array(*map(column, categorical_cols)).cast("array<string>").alias("values"),
            array(
                *[
                    column_stats[name].standard_score(column(name))
                    for name in (*numeric_cols, target)
                ]
            ).alias("scores"),
        )
        weights, indicator_weights = _solve(
            training_df, len(categorical_cols), len(numeric_cols)
        )

        target_std = column_stats[target].deviation
        slopes = {
            name: weight * (target_std / column_stats[name].deviation)
            for name, weight in zip(numeric_cols, weights, strict=True)
        }
        intercept = column_stats[target].mean - sum(
            slope * column_stats[name].mean for name, slope in slopes.items()
        )
        column_name = get(string_array_literal(categorical_cols), "factor").alias(
            "column_name"
        )
        effects = indicator_weights.select(
            column_name, "value", (col("weight") * target_std).alias("coefficient")
        )
        broadcast_sizes = (
            effects.groupBy("column_name")
            .agg(F.sum(broadcast_entry_bytes("value")))
            .collect()
        )
        return cls(intercept, slopes, effects, dict(sorted(broadcast_sizes)))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's prediction as ``output_col``; it is null for categorical values not seen in training."""
        value_col, effect_col, total_col = map(
            working_name, ("value", "effect", "total")
        )
        df = df.withColumn(
            total_col,
            sum(
                (column(name) * slope for name, slope in self.slopes.items()),
                lit(self.intercept),
            ),
        )
        for factor in self.effect_bytes:
            factor_effects = (
                self.effects.filter(col("column_name") == factor)
                .select("value", "coefficient")
                .toDF(value_col, effect_col)
            )
            df = broadcast_or_salted_join(
                df.withColumn(value_col, column(factor)),
                factor_effects,
                [value_col],
                sum(self.effect_bytes.values()),
            )
            df = df.withColumn(total_col, col(total_col) + col(effect_col)).drop(
                value_col, effect_col
            )
        return df.withColumnRenamed(total_col, output_col)

    def coefficients(self) -> DataFrame:
        """Return one row per coefficient. Slopes have a null ``value``; the intercept also has a null ``column_name``."""
        rows = [
            (None, None, self.intercept),
            *[(name, None, slope) for name, slope in self.slopes.items()],
        ]
        return (
            create_local_table(self.effects.sparkSession, rows, _EFFECTS_SCHEMA)
            .unionByName(self.effects)
            .hint("rebalance")
        )


def _solve(
    training_df: DataFrame, n_factors: int, n_numeric: int
) -> tuple[list[float], DataFrame]:
    """Return the numeric feature weights and a DataFrame of one-hot indicator weights."""
    terms = [lit(1.0), *[col("scores")[index] for index in range(n_numeric + 1)]]
    cross_products = array(
        *[
            F.sum(left * right)
            for left, right in combinations_with_replacement(terms, 2)
        ]
    )
    max_combinations = max(
        1,
        min(
            _MAX_DENSE_COMBINATIONS // max(n_factors - 1, 1),
            task_rows(training_df.sparkSession),
        ),
    )
    combinations = (
        training_df.groupBy("values").agg(cross_products).take(max_combinations + 1)
    )
    if len(combinations) > max_combinations:
        return solve_sparse(training_df, n_factors, n_numeric)
    return _solve_dense(training_df.sparkSession, combinations, n_numeric)


def _solve_dense(
    spark: SparkSession, combinations: Sequence[Row], n_numeric: int
) -> tuple[list[float], DataFrame]:
    indicators = sorted(
        {indicator for values, _ in combinations for indicator in enumerate(values)}
    )
    indicator_indices = {
        indicator: index for index, indicator in enumerate(indicators, n_numeric)
    }
    gram = np.zeros((n_numeric + len(indicators) + 1,) * 2)
    for values, sums in combinations:
        cross_products = np.zeros((n_numeric + 2,) * 2)
        cross_products[np.triu_indices(n_numeric + 2)] = sums
        cross_products += np.triu(cross_products, 1).T
        # Within a combination, each active indicator equals the constant term.
        term_indices = [*range(1, n_numeric + 1), *[0] * len(values), n_numeric + 1]
        gram_indices = [
            *range(n_numeric),
            *map(indicator_indices.get, enumerate(values)),
            len(gram) - 1,
        ]
        gram[np.ix_(gram_indices, gram_indices)] += cross_products[
            np.ix_(term_indices, term_indices)
        ]

    norms = np.sqrt(np.diag(gram)[:-1])
    scaled_gram = gram[:-1, :-1] / np.outer(norms, norms)
    weights = (
        np.linalg.lstsq(scaled_gram, gram[:-1, -1] / norms, rcond=1e-12)[0] / norms
    ).tolist()
    return weights[:n_numeric], create_local_table(
        spark,
        [
            (*indicator, weights[index])
            for indicator, index in indicator_indices.items()
        ],
        WEIGHTS_SCHEMA,
    )
