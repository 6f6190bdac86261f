"""Suggest an expense's category from its description and amount."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    sort_array,
    struct,
    when,
)

from tidytally.operators.skew.joins import (
    broadcast_entry_bytes,
    broadcast_or_salted_join,
)
from tidytally.schemas import CATEGORIES, EXPENSE_KEY
from tidytally.sources.scratch import stage, stage_with_metric

_PREDICTION_COL = "predicted_category"
_WORD_BUCKETS = 1 << 16
_WORD_OR_PRICE_BAND = r"[\p{L}\p{M}]+|\$-?[0-9]+"


def suggest_categories(
    expenses: DataFrame,
    train_cutoff: date,
    categories: Sequence[str] = CATEGORIES,
    fallback: str = "Other",
) -> DataFrame:
    """Return a ``predicted_category`` for every expense, training on labelled ones before ``train_cutoff``.

    A description seen in training gets its most frequent category. Unseen descriptions are classified by
    naive Bayes on their words and price band. With no training data, the prediction is ``fallback``.
    """
    in_training = col("category").isin(*categories) & (
        col("expense_date") < train_cutoff
    )
    features = expenses.select(
        *EXPENSE_KEY,
        "category",
        "description",
        _price_band(),
        in_training.eqNullSafe(True).alias("in_training"),
    )
    training_counts, (labels, lookup_bytes) = stage_with_metric(
        features.filter("in_training")
        .distinct()
        .groupBy("description", "price_band", "category")
        .count(),
        struct(
            sort_array(collect_set("category")),
            F.sum(broadcast_entry_bytes("description")),
        ),
    )
    if not labels:
        return features.select(
            *EXPENSE_KEY,
            "category",
            "in_training",
            lit(fallback).alias(_PREDICTION_COL),
        ).distinct()

    with_majority = stage(
        broadcast_or_salted_join(
            features.distinct(),
            _majority_categories(training_counts, labels),
            ["description"],
            lookup_bytes or 0,
            like=expenses,
        )
    )
    feature_text = when(isnull("vote"), _feature_text()).alias("clues")
    predictions, prediction_bytes = stage_with_metric(
        _predict_unseen(
            with_majority.select(feature_text).dropna().distinct(),
            training_counts,
            labels,
        ),
        F.sum(broadcast_entry_bytes("clues")),
    )
    classified_unseen = broadcast_or_salted_join(
        with_majority.filter(isnull("vote")).select("*", feature_text),
        predictions,
        ["clues"],
        prediction_bytes or 0,
    )
    classified = with_majority.filter(isnotnull("vote")).unionByName(
        classified_unseen, allowMissingColumns=True
    )
    return classified.select(
        *EXPENSE_KEY,
        "category",
        "in_training",
        coalesce("vote", "guess").alias(_PREDICTION_COL),
    )


def holdout_accuracy(
    predictions: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return the number of labelled expenses in the holdout set and the prediction accuracy on them."""
    holdout = predictions.filter(
        col("category").isin(*categories) & ~col("in_training")
    )
    is_correct = col("category") == col("predicted_category")
    return holdout.agg(
        count("*").alias("n_held_out"), avg(is_correct.cast("int")).alias("accuracy")
    )


def _price_band() -> Column:
    """Bucket positive amounts on a log scale, with two buckets per doubling."""
    return floor(2 * log2("amount")).alias("price_band")


def _majority_categories(training_counts: DataFrame, labels: list[str]) -> DataFrame:
    """Return each description's most frequent category, breaking ties by the order of ``labels``."""
    counts = array(
        *[F.sum(when(col("category") == label, col("count"))) for label in labels]
    )
    majority_position = array_position(col("counts"), array_max("counts")).cast("int")
    return (
        training_counts.groupBy("description")
        .agg(counts.alias("counts"))
        .select("description", element_at(lit(labels), majority_position).alias("vote"))
    )


def _feature_text() -> Column:
    return concat_ws(" ", "description", concat(lit("$"), "price_band"))


def _predict_unseen(
    unseen: DataFrame, training_counts: DataFrame, labels: list[str]
) -> DataFrame:
    """Fit naive Bayes and predict a category (``guess``) for each distinct feature text (``clues``) in ``unseen``."""
    label_index = array_position(lit(labels), col("category")) - 1
    model = Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="clues",
                outputCol="words",
                pattern=_WORD_OR_PRICE_BAND,
                gaps=False,
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=_WORD_BUCKETS,
                binary=True,
            ),
            NaiveBayes(
                weightCol="count",
                smoothing=0.01,
                probabilityCol="",
                rawPredictionCol="",
            ),
        ]
    ).fit(training_counts.withColumns({"clues": _feature_text(), "label": label_index}))
    predicted_label = get(lit(labels), col("prediction").cast("int")).alias("guess")
    return model.transform(unseen).select("clues", predicted_label)
