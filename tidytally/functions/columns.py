"""Helpers for referencing columns with arbitrary names and avoiding repeated expression evaluation."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, lit, struct


def quoted(name: str) -> str:
    """Quote a column name so the DataFrame API treats dots, spaces and backticks literally.

    Never interpolate a name taken from the data into SQL text, where Spark would expand any ``${...}`` in it.
    """
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def working_name(purpose: str) -> str:
    """Return a temporary column name, prefixed to avoid collisions with the caller's columns."""
    return f"_tidytally_{purpose}"


def string_array_literal(values: Iterable[str | None]) -> Column:
    """Build a string array literal that is typed even when empty and sends all values to the JVM in one call."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def all_not_null(*names: str) -> Column:
    """Return whether all the columns are non-null. Unlike ``dropna``, this predicate is pushed down to file scans."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns so that downstream operations reuse their values instead of recomputing them.

    Catalyst pushes a filter through a projection by inlining each referenced column's expression,
    which can evaluate a regex dozens of times per row. It does not inline generator output.
    """
    return df.select(
        "*", inline(array(struct(*[expr.alias(name) for name, expr in exprs.items()])))
    )
