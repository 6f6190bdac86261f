"""DuckDB SQL for the expected output of the ``streams`` jobs after all available data is processed."""

from tidytally.queries.cleaning_steps_sql import (
    STAFF,
    label_encode_sql,
    deduplicate_sql,
    render_per_column,
    fill_missing_sql,
    round_half_even_sql,
    scaled,
    nan_to_null_sql,
)
from tidytally.queries.ledger_changes_sql import (
    BUDGET_UPSERT,
    EXPENSE_VALIDATE,
    LEDGER_REPLAY,
    NUMBERED_ENTRIES,
)
from tidytally.queries.ledger_reports_sql import MONTHLY_TOTALS, TOP_EXPENSE_ROWS

STREAM_EXPENSE_INGEST = NUMBERED_ENTRIES

STREAM_LEDGER_CHANGES = LEDGER_REPLAY

STREAM_BUDGET_UPSERT = f"SELECT * EXCLUDE (outcome) FROM ({BUDGET_UPSERT})"

STREAM_MONTHLY_TOTALS = MONTHLY_TOTALS

STREAM_BUDGET_ALERTS = f"""
SELECT ledger_id, category, month, coalesce(b.monthly_limit, 0) AS monthly_limit, total AS spent,
       (total - coalesce(b.monthly_limit, 0))::DECIMAL(28,2) AS over_by
FROM ({MONTHLY_TOTALS}) JOIN budgets b USING (ledger_id, category) WHERE over_by > 0
"""

STREAM_TOP_EXPENSES = TOP_EXPENSE_ROWS

STREAM_ENTRY_OUTCOMES = f"""
SELECT entered_at::DATE AS entered_on, hour(entered_at)::INT AS entered_hour,
       coalesce(reject_reason, 'accepted') AS outcome, count(DISTINCT seq) AS n_entries
FROM ({EXPENSE_VALIDATE}) JOIN expense_entries USING (seq) GROUP BY ALL
"""

_WITH_ARRIVALS = f"WITH arrivals AS (SELECT DISTINCT * FROM ({nan_to_null_sql(STAFF._replace(name='staff_arrivals'))}))"

STREAM_REMOVE_DUPLICATES = f"{_WITH_ARRIVALS} {deduplicate_sql(STAFF, 'arrivals')}"

STREAM_CLEAN_ROWS = f"""{_WITH_ARRIVALS},
staff AS ({nan_to_null_sql(STAFF)}),
filled_staff AS MATERIALIZED ({fill_missing_sql(STAFF, "staff", "median")}),
coded_staff AS MATERIALIZED ({label_encode_sql(STAFF, "filled_staff")}),
filled_arrivals AS ({fill_missing_sql(STAFF, "arrivals", "median", learned_from="staff")}),
coded_arrivals AS ({label_encode_sql(STAFF, "filled_arrivals", learned_from="filled_staff")})
SELECT * EXCLUDE (recorded_at) FROM ({scaled(STAFF.columns, "coded_arrivals", "minmax", learned_from="coded_staff")})
"""

_DAILY_GAPS = f"""
SELECT recorded_at::DATE AS recorded_on, '@' AS column_name, count(*) AS n_rows, count(*) - count(@) AS n_missing,
       {round_half_even_sql("n_missing / n_rows * 100", 2)} AS missing_pct
FROM arrivals GROUP BY recorded_on"""

STREAM_MISSING_PROFILE = (
    f"{_WITH_ARRIVALS} {render_per_column(_DAILY_GAPS, STAFF.columns, ' UNION ALL ')}"
)
