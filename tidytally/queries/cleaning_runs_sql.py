"""DuckDB SQL equivalents of the ``cleaning_runs`` queries."""

from __future__ import annotations

from itertools import product

from tidytally.queries.cleaning_steps_sql import (
    ANSWERS,
    STAFF,
    TableSpec,
    label_encode_sql,
    drop_missing_sql,
    deduplicate_sql,
    dictionary,
    render_per_column,
    fill_missing_sql,
    flag_bits,
    scaled,
    nan_to_null_sql,
)


def _cleaning_ctes(table: TableSpec, missing: str) -> str:
    fill_statistic = "median" if missing == "auto" else "avg"
    return f"""
    WITH source AS MATERIALIZED ({nan_to_null_sql(table)}),
    handled AS MATERIALIZED ({drop_missing_sql(table, "source") if missing == "drop" else fill_missing_sql(table, "source", fill_statistic)}),
    kept AS MATERIALIZED ({deduplicate_sql(table, "handled")}),
    labelled AS MATERIALIZED ({label_encode_sql(table, "kept")})
    """


def _label_encoded_sql(table: TableSpec, missing: str, scale: str) -> str:
    return f"{_cleaning_ctes(table, missing)} {scaled([*table.numbers, *table.texts], 'labelled', scale)}"


def _onehot_encoded_sql(table: TableSpec, missing: str, scale: str) -> str:
    return f"""{_cleaning_ctes(table, missing)}, scores AS ({scaled(table.numbers, "kept", scale)})
    SELECT row_no, {render_per_column("@", table.numbers)}, {render_per_column("'@_' || @ AS @_flag", table.texts)}, flag_bits
    FROM ({flag_bits(table.texts, "scores")})
    """


CLEAN_AUTO_LABEL_MINMAX = _label_encoded_sql(STAFF, "auto", "minmax")

CLEAN_MEAN_LABEL_STANDARD = _label_encoded_sql(STAFF, "mean", "standard")

CLEAN_DROP_ONEHOT_MINMAX = _onehot_encoded_sql(STAFF, "drop", "minmax")

CLEAN_AUTO_ONEHOT_STANDARD = _onehot_encoded_sql(STAFF, "auto", "standard")

CLEAN_WIDE_TABLE = _label_encoded_sql(ANSWERS, "auto", "minmax")

_LEDGERS = TableSpec(
    """(SELECT row_number() OVER (ORDER BY ledger_id, expense_id) AS row_no, * REPLACE (amount::DOUBLE AS amount)
        FROM expenses)""",
    "ledger_id expense_id expense_date category description amount".split(),
    ["amount"],
    ["category", "description"],
)

CLEAN_LEDGER_TABLE = (
    f"SELECT * EXCLUDE (row_no) FROM ({_label_encoded_sql(_LEDGERS, 'auto', 'minmax')})"
)


def _variant_shape_sql(missing: str, encode: str, scale: str) -> str:
    if encode == "label":
        cleaned_sql = _label_encoded_sql(STAFF, missing, scale)
        numeric_columns = STAFF.columns
        column_count = len(STAFF.columns)
    else:
        cleaned_sql = _onehot_encoded_sql(STAFF, missing, scale)
        numeric_columns = STAFF.numbers
        column_count = f"{len(numeric_columns)} + coalesce(max(length(flag_bits)), 0)"
    return f"""
    SELECT '{missing}' AS missing_strategy, '{encode}' AS encode_method, '{scale}' AS scale_method, count(*) AS n_rows,
           ({column_count})::INT AS n_columns, round({render_per_column("coalesce(sum(abs(@)), 0)", numeric_columns, " + ")}, 6) AS abs_sum
    FROM ({cleaned_sql})
    """


CLEAN_ALL_OPTIONS = " UNION ALL ".join(
    _variant_shape_sql(*options)
    for options in product(
        ("auto", "mean", "drop"), ("label", "onehot"), ("minmax", "standard")
    )
)


def _column_audit_sql(name: str) -> str:
    fill_value_sql = "(SELECT min(handled.@) FROM handled JOIN source USING (row_no) WHERE source.@ IS NULL)"
    is_numeric = name in ANSWERS.numbers
    is_text = name in ANSWERS.texts
    template = f"""
    SELECT '@' AS column_name, (SELECT count(*) - count(@) FROM source) AS missing_before,
           (SELECT count(*) - count(@) FROM handled) AS missing_after,
           {fill_value_sql if is_numeric else "NULL"}::DOUBLE AS fill_number, {fill_value_sql if is_text else "NULL"}::VARCHAR AS fill_text,
           (SELECT string_agg(label, '|' ORDER BY code) FROM labels WHERE column_name = '@' AND code < 5)
               AS first_labels,
           min({"@" if is_numeric or is_text else "NULL"})::DOUBLE AS scale_min,
           max({"@" if is_numeric or is_text else "NULL"})::DOUBLE AS scale_max,
           (SELECT count(*) FROM source) AS rows_before, count(*) AS rows_after
    FROM labelled
    """
    return render_per_column(template, [name])


CLEAN_AUDIT = f"""{_cleaning_ctes(ANSWERS, "auto")}, labels AS MATERIALIZED ({dictionary(ANSWERS, "kept")})
{" UNION ALL ".join(map(_column_audit_sql, ANSWERS.columns))}
"""
