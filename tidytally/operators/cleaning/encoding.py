"""Categorical encoding: label encoding in order of first appearance, and one-hot encoding with boolean flags."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    lit,
    overlay,
    repeat,
    when,
)

from tidytally.functions.columns import (
    column,
    quoted,
    string_array_literal,
    working_name,
)
from tidytally.operators.cleaning.roles import (
    CATEGORICAL,
    ROW_ORDER,
    unpivot_columns,
    columns_with_role,
    position,
)
from tidytally.operators.skew.joins import broadcast_entry_bytes, salted_join
from tidytally.operators.skew.windows import SlicedWindow, row_number
from tidytally.session import get_max_broadcast_bytes, task_rows
from tidytally.sources.scratch import stage, stage_with_count

NO_LABEL = -1

# Up to this many labels, a linear search is faster than a join.
_MAX_INLINE_LABELS = 64


def build_label_dictionary(
    df: DataFrame, order: Sequence[str] = ROW_ORDER, rows: int | None = None
) -> DataFrame:
    """Return the ``code``, first row position and row count of every ``label`` in each categorical column.

    All columns are processed in a single pass, with no limit on cardinality. ``rows`` is the row
    count of ``df``, if known.
    """
    names = columns_with_role(df, CATEGORICAL, order)
    *leading_keys, last_key = order_keys = [f"place_{i}" for i in range(len(order))]
    labels = (
        unpivot_columns(
            df,
            list(map(column, names)),
            *[
                column(name).alias(key)
                for name, key in zip(order, order_keys, strict=True)
            ],
        )
        .groupBy(col("value").cast("string").alias("label"), "column_no", *leading_keys)
        .agg(F.min(last_key).alias("first_row_no"), F.count("*").alias("n_rows"))
    )
    if leading_keys:
        # min() over a struct requires a sort, so apply it only to the output of the hash aggregate above.
        first_position = F.min(position([*leading_keys, "first_row_no"])).alias(
            "first_row_no"
        )
        labels = labels.groupBy("label", "column_no").agg(
            first_position, F.sum("n_rows").alias("n_rows")
        )
    return _assign_label_codes(
        labels, names, "first_row_no", df.count() if rows is None else rows
    )


@dataclass(frozen=True)
class LabelEncoder:
    """A fitted encoder that maps categorical labels to integer codes.

    Attributes:
        dictionary: the staged label dictionary; see ``build_label_dictionary``.
        first_labels: each column's labels in code order, up to ``_MAX_INLINE_LABELS``.
        sizes: estimated broadcast size in bytes for each column with more labels than that limit.
    """

    dictionary: DataFrame
    first_labels: dict[str, list[str]]
    sizes: dict[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, order: Sequence[str] = ROW_ORDER, rows: int | None = None
    ) -> LabelEncoder:
        """Fit label codes for all categorical columns."""
        return cls.of(
            build_label_dictionary(df, order, rows),
            columns_with_role(df, CATEGORICAL, order),
        )

    @classmethod
    def of(cls, dictionary: DataFrame, names: Sequence[str]) -> LabelEncoder:
        """Build an encoder for the named columns by staging and sizing a ``column_name, code, label`` dictionary."""
        dictionary = stage(dictionary.select("column_name", "code", "label"))
        is_inline = col("code") < _MAX_INLINE_LABELS
        # Labels beyond the inline limit are aggregated into one row per column, with a null code.
        inline_cols = [
            when(is_inline, col(name)).alias(name) for name in ("code", "label")
        ]
        size_rows = (
            dictionary.groupBy("column_name", *inline_cols)
            .agg(F.sum(broadcast_entry_bytes("label")).alias("size"))
            .collect()
        )
        first_labels, sizes = {}, {}
        for name in names:
            column_rows = [row for row in size_rows if row.column_name == name]
            first_labels[name] = [
                row.label
                for row in sorted(row for row in column_rows if row.code is not None)
            ]
            if len(column_rows) > _MAX_INLINE_LABELS:
                sizes[name] = sum(row.size for row in column_rows)
        return cls(dictionary, first_labels, sizes)

    @property
    def needs_joins(self) -> bool:
        """Whether ``apply`` requires joins rather than just a projection."""
        return bool(self.sizes)

    def apply(self, df: DataFrame, rows: int | None = None) -> DataFrame:
        """Replace each categorical column with its codes. Null and unseen labels map to ``NO_LABEL``.

        Low-cardinality columns are looked up in an array literal. Larger dictionaries are broadcast,
        smallest first, while their total size fits the broadcast budget. The rest use a shuffle join
        with salting for frequent labels.
        """
        inline_lookups = {
            name: coalesce(_label_position(labels, name) - 1, lit(NO_LABEL))
            for name, labels in self.first_labels.items()
            if name not in self.sizes
        }
        encoded = df.withColumns(inline_lookups) if inline_lookups else df
        join_key = working_name("label")
        code_col = working_name("code")
        broadcast_budget = get_max_broadcast_bytes(df.sparkSession)
        for name, size in sorted(self.sizes.items(), key=lambda item: item[1]):
            codes = (
                self.dictionary.filter(col("column_name") == name)
                .select("label", "code")
                .toDF(join_key, code_col)
            )
            keyed_df = encoded.withColumn(join_key, column(name))
            broadcast_budget -= size
            if broadcast_budget >= 0:
                joined = keyed_df.join(broadcast(codes), join_key, "left")
            else:
                source_keys = df.select(column(name).alias(join_key))
                joined = salted_join(
                    keyed_df, codes, [join_key], "left", like=source_keys, rows=rows
                )
            encoded = joined.withColumn(name, coalesce(code_col, lit(NO_LABEL))).drop(
                join_key, code_col
            )
        return encoded


@dataclass(frozen=True)
class OneHotEncoder:
    """A fitted encoder with one boolean flag per value of each categorical column, and no limit on cardinality.

    Attributes:
        ranks: a label encoder that ranks each column's values in code point order.
        counts: the number of distinct values in each column.
    """

    ranks: LabelEncoder
    counts: dict[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, order: Sequence[str] = ROW_ORDER, rows: int | None = None
    ) -> OneHotEncoder:
        """Fit the encoder on all categorical columns. ``rows`` is the row count of ``df``, if known."""
        names = columns_with_role(df, CATEGORICAL, order)
        values = unpivot_columns(df, list(map(column, names))).select(
            col("value").cast("string").alias("label"), "column_no"
        )
        ranked = _assign_label_codes(
            values.distinct(), names, "label", df.count() if rows is None else rows
        )
        ranks = LabelEncoder.of(ranked, names)
        counts = {name: len(labels) for name, labels in ranks.first_labels.items()}
        if ranks.needs_joins:
            counts.update(ranks.dictionary.groupBy("column_name").count().collect())
        return cls(ranks, counts)

    @cached_property
    def flag_names(self) -> list[str]:
        """Flag column names, ``<column>_<value>``, in output order. Only needed for the wide output schema."""
        values = dict(self.ranks.first_labels)
        for name in self.ranks.sizes:
            labels = self.ranks.dictionary.filter(col("column_name") == name)
            values[name] = labels.toArrow().sort_by("code")["label"].to_pylist()
        return [
            f"{name}_{value}" for name, labels in values.items() for value in labels
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop the categorical columns and append their flags. Null and unseen values leave all flags false.

        Flag names may differ only in case; see ``session.with_case_sensitive_session`` to reference them by name.
        """
        passthrough_cols = [name for name in df.columns if name not in self.counts]
        names = [*passthrough_cols, *self.flag_names]
        if duplicate_names := [
            name for name, occurrences in Counter(names).items() if occurrences > 1
        ]:
            raise ValueError(
                f"one-hot encoding would use these column names twice: {duplicate_names}"
            )
        aliases = {
            name: f"column_{i}"
            for i, name in enumerate([*passthrough_cols, *self.counts])
        }
        ranked = (
            self.ranks.apply(df).select(*map(quoted, aliases)).toDF(*aliases.values())
        )
        flags = [
            f"{aliases[name]} = {rank}L"
            for name, count in self.counts.items()
            for rank in range(count)
        ]
        return ranked.selectExpr(*map(aliases.get, passthrough_cols), *flags).toDF(
            *names
        )

    def spell_out(self, df: DataFrame) -> DataFrame:
        """Return the same encoding as ``apply``, with a schema that does not depend on the data.

        ``<column>_flag`` names each categorical column's active flag, and ``flag_bits`` is a bit string of all flags.
        """
        labels_col = working_name("texts")
        active_flags = []
        bits = []
        for i, (name, count) in enumerate(self.counts.items()):
            bit_position = column(name).cast("int") + 1
            zeros = repeat(lit("0"), count)
            flag = concat(lit(f"{name}_"), col(labels_col)[i])
            active_flags.append(when(bit_position > 0, flag).alias(f"{name}_flag"))
            bits.append(
                when(
                    bit_position > 0, overlay(zeros, lit("1"), bit_position)
                ).otherwise(zeros)
            )
        passthrough_cols = [
            quoted(name) for name in df.columns if name not in self.counts
        ]
        ranked = self.ranks.apply(
            df.withColumn(labels_col, array(*map(quoted, self.counts)))
        )
        return ranked.select(
            *passthrough_cols, *active_flags, concat(*bits).alias("flag_bits")
        )


def _assign_label_codes(
    labels: DataFrame, names: Sequence[str], order_by: str, max_labels: int
) -> DataFrame:
    """Add each label's ``column_name`` and a zero-based ``code`` within that column, ordered by ``order_by``."""
    # A column's cardinality cannot exceed the row count, so skip counting labels for small tables.
    if max_labels > task_rows(labels.sparkSession):
        labels, max_labels = stage_with_count(labels)
    window = SlicedWindow.fit(labels, ["column_no"], [order_by], max_labels)
    return window.apply(labels, {"code": row_number()}).select(
        get(string_array_literal(names), "column_no").alias("column_name"),
        (col("code") - 1).alias("code"),
        *labels.drop("column_no").columns,
    )


def _label_position(values: Sequence[str], name: str) -> Column:
    """Return the 1-based position of the column's value in ``values``, or 0 if it is not found."""
    return array_position(string_array_literal(values), column(name))
