"""Segments of ledgers with similar spending habits, by k-means.

MLlib's ``KMeans`` starts from a draw that depends on the partitioning, and stops when centres
barely move rather than when no point would. Here each seed and each of Lloyd's iterations is one
aggregation over all ledgers, and sums are kept in fixed point, so the same ledgers give the same
segments on any cluster.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    log,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tidytally.functions.money import money_sum
from tidytally.schemas import CATEGORIES
from tidytally.sources.scratch import stage_with_count
from tidytally.sources.tables import create_local_table

_MAX_ITERATIONS = 1_000


def spending_profiles(
    expenses: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Each ledger's ``profile``: the share of its positive spending that went to each category."""
    category = col("category")
    amount = col("amount")
    by_category = [
        F.max(when(category == name, col("cents")).otherwise(0.0))
        for name in categories
    ]
    sums = (
        expenses.filter((amount > 0) & category.isin(*categories))
        .groupBy("ledger_id", category)
        .agg((money_sum() * 100).cast("double").alias("cents"))
        .groupBy("ledger_id")
        .agg(array(*by_category).alias("cents"))
    )
    cents = [col("cents")[number] for number in range(len(categories))]
    total = sum(cents[1:], cents[0])
    return sums.select(
        "ledger_id", array(*[part / total for part in cents]).alias("profile")
    )


def spending_segments(
    expenses: DataFrame, n_segments: int = 5, tolerance: float = 0.0009
) -> DataFrame:
    """Each ledger's ``segment`` and ``squared_distance`` from the mean profile of that segment.

    Refining ends when no ledger is nearer to another segment's mean by more than ``tolerance``.
    Segments are numbered by their lowest ledger id, and are fewer only for lack of distinct profiles.
    Every iteration lowers the sum of distances, so refining does end. Should rounding keep it going for
    ``_MAX_ITERATIONS``, that is an error, and unsettled segments are never returned.
    """
    profiles, n_ledgers = stage_with_count(spending_profiles(expenses))
    if not n_ledgers:
        return create_local_table(
            expenses.sparkSession,
            [],
            "ledger_id bigint, segment int, squared_distance double",
        )
    centres = _init_centroids(profiles, n_segments)
    # The finest fixed point in which the shares of all ledgers add up within a bigint.
    unit = 2 ** (62 - n_ledgers.bit_length())

    # Once ``assigning`` is set, ``centres`` are the means of the segments that it marks out.
    assigning = None
    for _ in range(_MAX_ITERATIONS):
        used, means, gain = _iterate(
            profiles, centres, centres if assigning is None else assigning, unit
        )
        if assigning is not None and gain <= tolerance:
            distance = (
                f"get({_squared_distances_sql(centres)}, segment) AS squared_distance"
            )
            return _assign_segments(profiles, assigning).selectExpr(
                "ledger_id", "segment", distance
            )
        assigning, centres = centres[used], means
        if (
            len(centres) < n_segments
            and (extra := _find_extra_centroid(profiles, assigning, centres))
            is not None
        ):
            assigning = None
            centres = np.vstack([centres, extra])
    raise RuntimeError(f"segments did not settle in {_MAX_ITERATIONS} iterations")


def _init_centroids(profiles: DataFrame, n_segments: int) -> np.ndarray:
    """The k-means++ start: each centre is drawn in proportion to its squared distance from those before.

    The smallest of exponential draws divided by the weights is such a draw, and hashes make it repeatable.
    """
    centres: list[list[float]] = []
    for number in range(n_segments):
        weight = (
            expr(f"array_min({_squared_distances_sql(np.array(centres))})")
            if centres
            else lit(1.0)
        )
        uniform = (
            shiftrightunsigned(xxhash64("ledger_id", lit(str(number))), 12) + 0.5
        ) / 2.0**52
        draws = profiles.select(
            try_divide(-log(uniform), weight).alias("draw"), "profile"
        )
        winner = draws.orderBy(asc_nulls_last("draw"), "profile").first()
        if winner.draw is None:
            break
        centres.append(winner.profile)
    return np.array(centres)


def _iterate(
    profiles: DataFrame, centres: np.ndarray, former: np.ndarray, unit: int
) -> tuple[list[int], np.ndarray, float]:
    """Assign all profiles to ``centres``, and add up their shares as whole numbers of ``1 / unit``.

    Returns the centres that got any, by lowest ledger id; the means of what they got; and the most
    that a profile gains by leaving the segment it has under the ``former`` centres.
    """
    sums = ", ".join(
        f"sum(bigint(profile[{at}] * {unit}D))" for at in range(centres.shape[1])
    )
    gain = f"distances[{_nearest_centroid_sql(former, 'former')}] - array_min(distances) AS gain"
    segments = sorted(
        profiles.selectExpr(
            "*",
            f"{_squared_distances_sql(centres)} AS distances",
            f"{_squared_distances_sql(former)} AS former",
        )
        .selectExpr(
            "ledger_id",
            "profile",
            f"{_nearest_centroid_sql(centres, 'distances')} AS segment",
            gain,
        )
        .groupBy("segment")
        .agg(
            F.min("ledger_id").alias("lowest_id"),
            count("*").alias("size"),
            expr(f"array({sums}) AS sums"),
            F.max("gain").alias("gain"),
        )
        .collect(),
        key=lambda row: row.lowest_id,
    )
    means = np.array(
        [[total / (row.size * unit) for total in row.sums] for row in segments]
    )
    return [row.segment for row in segments], means, max(row.gain for row in segments)


def _find_extra_centroid(
    profiles: DataFrame, assigning: np.ndarray, means: np.ndarray
) -> np.ndarray | None:
    """A profile to start one more segment from, if any segment holds two different ones."""
    extremes = (
        _assign_segments(profiles, assigning)
        .groupBy("segment")
        .agg(F.min("profile"), F.max("profile"))
        .collect()
    )
    for segment, lowest, highest in sorted(extremes):
        if lowest != highest:
            candidates = np.array([lowest, highest])
            return candidates[((candidates - means[segment]) ** 2).sum(axis=1).argmax()]
    return None


def _squared_distances_sql(centres: np.ndarray) -> str:
    """SQL for the squared distances of a profile. The centres are one constant, so all iterations share their code."""
    squares = " + ".join(
        f"pow(profile[{at}] - centre[{at}], 2D)" for at in range(centres.shape[1])
    )
    return f"transform(from_json('{json.dumps(centres.tolist())}', 'array<array<double>>'), centre -> {squares})"


def _nearest_centroid_sql(centres: np.ndarray, distances: str) -> str:
    """SQL for the number of the nearest centre. Ties go by coordinates, so renumbering moves no profile."""
    by_coordinates = sorted(
        range(len(centres)), key=lambda number: centres[number].tolist()
    )
    numbers = f"array({', '.join(map(str, by_coordinates))})"
    return (
        f"filter({numbers}, number -> {distances}[number] = array_min({distances}))[0]"
    )


def _assign_segments(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``distances`` and the nearest ``segment``."""
    measured = profiles.selectExpr(
        "*", f"{_squared_distances_sql(centres)} AS distances"
    )
    return measured.selectExpr(
        "*", f"{_nearest_centroid_sql(centres, 'distances')} AS segment"
    )
