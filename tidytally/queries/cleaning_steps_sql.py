"""DuckDB reference queries for ``cleaning_steps``, and the stage builders used to compose end-to-end runs.

Each stage builder takes the name of a relation and returns a query over it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple


class TableSpec(NamedTuple):
    """A table's name, its ordered data columns, and their numeric and text subsets."""

    name: str
    columns: Sequence[str]
    numbers: Sequence[str]
    texts: Sequence[str]


STAFF = TableSpec(
    "staff_records",
    "age salary department education score experience".split(),
    "age salary score experience".split(),
    "department education".split(),
)

_SHORT_ANSWERS = "nickname campus home_town course housing pay_method".split()
_NUMERIC_ANSWERS = (
    "age study_year flatmates income rent food_spend savings commute_km started_ms form_version reward spare_number"
).split()
ANSWERS = TableSpec(
    "survey_answers",
    [
        *_SHORT_ANSWERS,
        *_NUMERIC_ANSWERS,
        "spare_text",
        "has_job",
        "answered_on",
        "remarks",
    ],
    _NUMERIC_ANSWERS,
    [*_SHORT_ANSWERS, "spare_text", "remarks"],
)


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template once per column, replacing ``@`` with the column name and ``#`` with its index."""
    return separator.join(
        template.replace("@", name).replace("#", str(index))
        for index, name in enumerate(columns)
    )


def round_half_even_sql(expr: str, decimal_places: int) -> str:
    """Build a SQL expression that applies half-even rounding to ``expr``."""
    return f"(round_even(({expr}) * 1e{decimal_places}, 0) / 1e{decimal_places} + 0.0)"


def nan_to_null_sql(table: TableSpec) -> str:
    """Build SQL to replace NaN with null. Avoids ``isnan``, which DuckDB can optimize away using Parquet statistics."""
    numeric_exprs = render_per_column(
        "if(@::VARCHAR LIKE '%nan', NULL, @) AS @", table.numbers
    )
    return f"SELECT * REPLACE ({numeric_exprs}) FROM {table.name}"


def _mode_sql(source: str) -> str:
    return f"(SELECT @ FROM {source} WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"


def fill_missing_sql(
    table: TableSpec, source: str, agg_func: str, learned_from: str | None = None
) -> str:
    """Build SQL to impute numeric columns with the aggregate ``agg_func`` and text columns with the mode."""
    fit_source = learned_from or source
    numeric_exprs = render_per_column(
        f"coalesce(@, (SELECT {round_half_even_sql(f'{agg_func}(@)', 4)} FROM {fit_source})) AS @",
        table.numbers,
    )
    return f"SELECT * REPLACE ({numeric_exprs}, {render_per_column(f'coalesce(@, {_mode_sql(fit_source)}) AS @', table.texts)}) FROM {source}"


def drop_missing_sql(table: TableSpec, source: str) -> str:
    """Build SQL to drop rows that have a null in any data column."""
    return f"SELECT * FROM {source} WHERE {render_per_column('@ IS NOT NULL', table.columns, ' AND ')}"


def deduplicate_sql(table: TableSpec, source: str) -> str:
    """Build SQL to deduplicate rows, keeping the first occurrence."""
    return f"SELECT min(row_no) AS row_no, {render_per_column('@', table.columns)} FROM {source} GROUP BY ALL"


def _label_dictionary_sql(source: str) -> str:
    return f"""
    SELECT '@' AS column_name, row_number() OVER (ORDER BY min(row_no)) - 1 AS code, @ AS label,
           min(row_no) AS first_row_no, count(*) AS n_rows
    FROM {source} WHERE @ IS NOT NULL GROUP BY @"""


def dictionary(table: TableSpec, source: str) -> str:
    """Build SQL for the label-to-code mapping of all text columns."""
    return render_per_column(_label_dictionary_sql(source), table.texts, " UNION ALL ")


def label_encode_sql(
    table: TableSpec, source: str, learned_from: str | None = None
) -> str:
    """Build SQL to label-encode the text columns."""
    joins = render_per_column(
        f"LEFT JOIN ({_label_dictionary_sql(learned_from or source)}) codes_# ON codes_#.label = t.@",
        table.texts,
        " ",
    )
    return f"SELECT t.* REPLACE ({render_per_column('coalesce(codes_#.code, -1) AS @', table.texts)}) FROM {source} t {joins}"


def scaled(
    columns: Sequence[str], source: str, method: str, learned_from: str | None = None
) -> str:
    """Build SQL to scale the given columns with the ``minmax`` or ``standard`` method."""

    def stat_sql(agg_expr: str) -> str:
        return f"(SELECT {agg_expr} FROM {learned_from or source})"

    if method == "minmax":
        is_constant = stat_sql("min(@) = max(@)")
        scaled_expr = f"(@ - {stat_sql('min(@)')}) / {stat_sql('max(@) - min(@)')}"
    else:
        is_constant = stat_sql("min(@) = max(@) AND count(@) > 1")
        scaled_expr = f"(@ - {stat_sql('avg(@)')}) / {stat_sql('stddev_samp(@)')}"
    return f"SELECT * REPLACE ({render_per_column(f'if({is_constant}, 0e0, {round_half_even_sql(scaled_expr, 6)}) AS @', columns)}) FROM {source}"


_WITH_ANSWERS = f"WITH answers AS ({nan_to_null_sql(ANSWERS)})"
_WITH_STAFF = f"WITH staff AS ({nan_to_null_sql(STAFF)})"

_ROLE = f"if('@' IN {ANSWERS.numbers}, 'numeric', if('@' IN {ANSWERS.texts}, 'categorical', 'other'))"
_GAPS = f"""
SELECT '@' AS column_name, # AS column_no, {_ROLE} AS column_role, count(*) - count(@) AS n_missing,
       if(count(*) = 0, 0e0, {round_half_even_sql("n_missing / count(*) * 100", 2)}) AS missing_pct, count(*) AS n_rows
FROM answers"""

INSPECT_REPORT = f"""{_WITH_ANSWERS}
SELECT *, n_rows * {len(ANSWERS.columns)} AS n_cells, (sum(n_missing) OVER ())::BIGINT AS missing_cells,
       n_rows - (SELECT count(*) FROM ({deduplicate_sql(ANSWERS, "answers")})) AS duplicate_rows
FROM ({render_per_column(_GAPS, ANSWERS.columns, " UNION ALL ")})
"""

MISSING_PATTERNS = f"""{_WITH_ANSWERS}
SELECT concat_ws(',', {render_per_column("if(@ IS NULL, '@', NULL)", ANSWERS.columns)}) AS pattern,
       {render_per_column("(@ IS NULL)::INT", ANSWERS.columns, " + ")} AS n_missing, count(*) AS n_rows, min(row_no) AS first_row_no
FROM answers GROUP BY ALL
"""

_NUMBER_FILLS = f"""
SELECT '@' AS column_name, 'numeric' AS column_role, count(@) AS n_present, {round_half_even_sql("median(@)", 4)} AS median_fill,
       {round_half_even_sql("avg(@)", 4)} AS mean_fill, NULL AS mode_fill
FROM answers"""
_TEXT_FILLS = f"SELECT '@', 'categorical', count(@), NULL, NULL, {_mode_sql('answers')} FROM answers"

FILL_STATISTICS = f"""{_WITH_ANSWERS}
{render_per_column(_NUMBER_FILLS, ANSWERS.numbers, " UNION ALL ")} UNION ALL {render_per_column(_TEXT_FILLS, ANSWERS.texts, " UNION ALL ")}
"""

IMPUTE_MEDIAN_MODE = f"{_WITH_ANSWERS} {fill_missing_sql(ANSWERS, 'answers', 'median')}"

IMPUTE_MEAN_MODE = f"{_WITH_ANSWERS} {fill_missing_sql(ANSWERS, 'answers', 'avg')}"

DROP_MISSING = f"{_WITH_STAFF} {drop_missing_sql(STAFF, 'staff')}"

REMOVE_DUPLICATES = f"""{_WITH_ANSWERS}
SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS new_row_no, * EXCLUDE (row_no)
FROM ({deduplicate_sql(ANSWERS, "answers")})
"""

DUPLICATE_GROUPS = f"""{_WITH_STAFF}
SELECT min(row_no) AS kept_row_no, count(*) AS n_rows,
       count(DISTINCT ({render_per_column("staff.@", STAFF.columns)})) AS n_variants
FROM ({fill_missing_sql(STAFF, "staff", "median")}) whole JOIN staff USING (row_no)
GROUP BY {render_per_column("whole.@", STAFF.columns)} HAVING n_rows > 1
"""

LABEL_DICTIONARY = dictionary(ANSWERS, ANSWERS.name)

LABEL_ENCODE = f"{_WITH_ANSWERS} {label_encode_sql(ANSWERS, 'answers')}"


def flag_bits(columns: Sequence[str], source: str) -> str:
    """Build SQL to add ``flag_bits``, a one-hot bit string with one digit per distinct value of the given columns."""
    category_exprs = render_per_column(
        f"(SELECT list(DISTINCT @ ORDER BY @) FROM {source} WHERE @ IS NOT NULL) AS values_#",
        columns,
    )
    bit_exprs = render_per_column(
        "array_to_string([if(value = @, '1', '0') FOR value IN values_#], '')", columns
    )
    return f"SELECT *, concat({bit_exprs}) AS flag_bits FROM (SELECT *, {category_exprs} FROM {source})"


_CHOICES = "campus course housing pay_method".split()

ONEHOT_ENCODE = f"""
SELECT row_no, flag_bits, concat_ws('|', {render_per_column("'@_' || @", _CHOICES)}) AS true_flags
FROM ({flag_bits(_CHOICES, ANSWERS.name)})
"""

_SPREAD = """
SELECT '@' AS column_name, count(@) AS n_present, min(@)::DOUBLE AS min_value, max(@)::DOUBLE AS max_value,
       avg(@) AS mean_value, stddev_samp(@) AS deviation
FROM answers"""

SCALE_STATISTICS = (
    f"{_WITH_ANSWERS} {render_per_column(_SPREAD, ANSWERS.numbers, ' UNION ALL ')}"
)

SCALE_MINMAX = f"{_WITH_ANSWERS} {scaled(ANSWERS.numbers, 'answers', 'minmax')}"

SCALE_STANDARD = f"{_WITH_ANSWERS} {scaled(ANSWERS.numbers, 'answers', 'standard')}"

_DRAW = "SELECT row_number() OVER (ORDER BY md5('1:' || row_no), row_no) AS draw_no, * FROM staff"

SAMPLE_ROWS = f"{_WITH_STAFF} {_DRAW} QUALIFY draw_no <= 10"

INJECT_DUPLICATES = f"""{_WITH_STAFF}
SELECT row_no, NULL::BIGINT AS copy_of, * EXCLUDE (row_no) FROM staff
UNION ALL
SELECT (SELECT max(row_no) FROM staff) + draw_no, * EXCLUDE (draw_no)
FROM ({_DRAW}) WHERE draw_no <= (SELECT count(*) // 12 FROM staff)
"""
