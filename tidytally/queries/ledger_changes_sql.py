"""DuckDB SQL equivalents of the ``ledger_changes`` queries. Replay uses a recursive CTE with one step per request."""

from tidytally.schemas import CATEGORIES


def _trim_sql(text: str) -> str:
    return rf"regexp_replace(coalesce({text}, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def _parse_money_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast({text} AS DECIMAL(18,2)) END"""


_CATEGORY = f"{list(CATEGORIES)}[try_cast(number AS INT)]"
_CATEGORY_CHECKS = rf"""
WHEN NOT regexp_full_match(number, '[+-]?\d+') THEN 'invalid_input'
WHEN coalesce(try_cast(number AS INT), 0) NOT BETWEEN 1 AND {len(CATEGORIES)} THEN 'bad_category'
"""

EXPENSE_VALIDATE = rf"""
WITH trimmed AS (
    SELECT seq, ledger_id, entered_at, {_trim_sql("category_no")} AS number, {_trim_sql("description")} AS note,
           {_trim_sql("amount_text")} AS price, {_trim_sql("date_text")} AS day
    FROM (SELECT DISTINCT * FROM expense_entries)
), parsed AS (
    SELECT *, {_parse_money_sql("price")} AS cents,
           CASE WHEN day = '' THEN entered_at::DATE
                WHEN regexp_full_match(day, '\d{{4}}-\d\d?-\d\d?') AND day NOT LIKE '0000%' THEN try_cast(day AS DATE)
           END AS dated
    FROM trimmed
)
SELECT seq, ledger_id,
       CASE {_CATEGORY_CHECKS}
            WHEN cents IS NULL THEN 'invalid_input'
            WHEN cents <= 0 THEN 'non_positive_amount'
            WHEN dated IS NULL THEN 'invalid_input'
       END AS reject_reason,
       if(reject_reason IS NULL, dated, NULL) AS expense_date,
       if(reject_reason IS NULL, {_CATEGORY}, NULL) AS category,
       if(reject_reason IS NULL, coalesce(nullif(note, ''), 'N/A'), NULL) AS description,
       if(reject_reason IS NULL, cents, NULL) AS amount
FROM parsed
"""

BUDGET_CHANGE_VALIDATE = f"""
WITH trimmed AS (
    SELECT seq, ledger_id, {_trim_sql("category_no")} AS number, {_trim_sql("limit_text")} AS price
    FROM (SELECT DISTINCT * FROM budget_changes)
)
SELECT seq, ledger_id, CASE {_CATEGORY_CHECKS} WHEN cents IS NULL THEN 'invalid_input' END AS reject_reason,
       if(reject_reason IS NULL, {_CATEGORY}, NULL) AS category, if(reject_reason IS NULL, cents, NULL) AS monthly_limit
FROM (SELECT *, {_parse_money_sql("price")} AS cents FROM trimmed)
"""

_ENTRIES = f"FROM ({EXPENSE_VALIDATE}) WHERE reject_reason IS NULL"
_CHANGES = f"FROM ({BUDGET_CHANGE_VALIDATE}) WHERE reject_reason IS NULL"

NUMBERED_ENTRIES = f"""
SELECT seq, ledger_id, coalesce(largest, 0) + row_number() OVER (PARTITION BY ledger_id ORDER BY seq) AS expense_id,
       expense_date, category, description, amount
FROM ({_ENTRIES}) LEFT JOIN (SELECT ledger_id, max(expense_id) AS largest FROM expenses GROUP BY ALL) USING (ledger_id)
"""

EXPENSE_ADD = f"FROM expenses UNION ALL BY NAME {NUMBERED_ENTRIES}"

EXPENSE_DELETE = (
    "SELECT * FROM expenses ANTI JOIN expense_removals USING (ledger_id, expense_id)"
)

EXPENSE_DELETE_OUTCOMES = """
SELECT seq, ledger_id, expense_id,
       CASE WHEN expense_id IS NULL THEN 'invalid_input'
            WHEN copies > 0 AND seq = min(seq) OVER (PARTITION BY ledger_id, expense_id) THEN 'deleted'
            ELSE 'not_found'
       END AS outcome,
       if(outcome = 'deleted', copies, 0) AS rows_removed
FROM (SELECT DISTINCT * FROM expense_removals)
LEFT JOIN (SELECT ledger_id, expense_id, count(*) AS copies FROM expenses GROUP BY ALL) USING (ledger_id, expense_id)
"""

LEDGER_REQUEST_OUTCOMES = f"""
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY ledger_id ORDER BY seq, is_removal) AS step
    FROM (
        SELECT seq, false AS is_removal, ledger_id, NULL AS target, reject_reason FROM ({EXPENSE_VALIDATE})
        UNION
        SELECT seq, true, ledger_id, expense_id, if(expense_id IS NULL, 'invalid_input', NULL) FROM expense_removals
    )
), walk AS (
    SELECT ledger_id, 0::BIGINT AS step, NULL::BIGINT AS expense_id, NULL::VARCHAR AS outcome,
           coalesce(list(DISTINCT e.expense_id) FILTER (e.expense_id IS NOT NULL), []) AS ids
    FROM (SELECT DISTINCT ledger_id FROM requests) LEFT JOIN expenses e USING (ledger_id) GROUP BY ledger_id
    UNION ALL
    SELECT r.ledger_id, r.step,
           if(is_removal OR reject_reason IS NOT NULL, target, coalesce(list_max(ids), 0) + 1) AS id,
           coalesce(reject_reason, if(is_removal, if(target IN ids, 'deleted', 'not_found'), 'added')) AS done,
           CASE done WHEN 'added' THEN list_append(ids, id)
                     WHEN 'deleted' THEN [kept FOR kept IN ids IF kept <> target]
                     ELSE ids
           END
    FROM walk w JOIN requests r ON r.ledger_id = w.ledger_id AND r.step = w.step + 1
)
SELECT seq, is_removal, ledger_id, expense_id, outcome FROM walk JOIN requests USING (ledger_id, step)
"""

LEDGER_REPLAY = f"""
WITH outcomes AS MATERIALIZED ({LEDGER_REQUEST_OUTCOMES}),
ever_held AS (
    FROM expenses
    UNION ALL BY NAME
    SELECT seq, ledger_id, expense_id, expense_date, category, description, amount
    FROM ({_ENTRIES}) JOIN outcomes USING (seq, ledger_id) WHERE outcome = 'added'
)
SELECT * FROM ever_held e
WHERE NOT EXISTS (
    FROM outcomes o
    WHERE outcome = 'deleted' AND o.ledger_id = e.ledger_id AND o.expense_id = e.expense_id
      AND (e.seq IS NULL OR o.seq >= e.seq)
)
"""

BUDGET_UPSERT = f"""
WITH latest AS ({_CHANGES} QUALIFY seq = max(seq) OVER (PARTITION BY ledger_id, category))
SELECT ledger_id, category, if(seq IS NULL, b.monthly_limit, latest.monthly_limit) AS monthly_limit, seq,
       CASE WHEN seq IS NULL THEN 'kept' WHEN b.ledger_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM budgets b FULL JOIN latest USING (ledger_id, category)
"""

BUDGET_LIMIT_HISTORY = f"""
SELECT ledger_id, category, row_number() OVER versions AS version_no, monthly_limit, seq AS from_seq,
       lead(seq) OVER versions AS to_seq
FROM (FROM budgets UNION ALL BY NAME {_CHANGES})
WINDOW versions AS (PARTITION BY ledger_id, category ORDER BY seq NULLS FIRST)
"""

ENTRY_BUDGET_CHECK = f"""
WITH entries AS (SELECT *, strftime(expense_date, '%Y-%m') AS month {_ENTRIES}),
stored AS (
    SELECT ledger_id, category, strftime(expense_date, '%Y-%m') AS month, sum(amount) AS total
    FROM expenses GROUP BY ALL
), checked AS (
    SELECT e.seq, e.ledger_id, e.category, e.month,
           coalesce(c.monthly_limit, if(b.ledger_id IS NULL, NULL, coalesce(b.monthly_limit, 0))) AS monthly_limit,
           (coalesce(total, 0) + sum(amount) OVER (PARTITION BY e.ledger_id, e.category, e.month ORDER BY e.seq))
               ::DECIMAL(28,2) AS spent
    FROM entries e
    ASOF LEFT JOIN ({_CHANGES}) c ON c.ledger_id = e.ledger_id AND c.category = e.category AND c.seq < e.seq
    LEFT JOIN budgets b ON b.ledger_id = e.ledger_id AND b.category = e.category
    LEFT JOIN stored s ON s.ledger_id = e.ledger_id AND s.category = e.category AND s.month = e.month
)
SELECT *, if(monthly_limit IS NULL, 'no_budget', if(spent > monthly_limit, 'over', 'ok')) AS status
FROM checked
"""

MONTHLY_SUMMARY_REFRESH = f"""
WITH moves AS (
    SELECT *, 'stored' AS kind FROM expenses
    UNION ALL BY NAME
    SELECT *, 'removed' AS kind FROM expenses SEMI JOIN expense_removals USING (ledger_id, expense_id)
    UNION ALL BY NAME
    SELECT *, 'added' AS kind {_ENTRIES}
), sums AS (
    SELECT ledger_id, strftime(expense_date, '%Y-%m') AS month, category,
           coalesce(sum(amount) FILTER (kind = 'stored'), 0)::DECIMAL(28,2) AS old_total,
           coalesce(sum(amount) FILTER (kind = 'added'), 0)::DECIMAL(28,2) AS added,
           coalesce(sum(amount) FILTER (kind = 'removed'), 0)::DECIMAL(28,2) AS removed,
           count(*) FILTER (kind = 'stored') AS n_stored, count(*) FILTER (kind = 'added') AS n_added,
           count(*) FILTER (kind = 'removed') AS n_removed
    FROM moves WHERE expense_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
SELECT ledger_id, month, category, old_total, added, removed, (old_total + added - removed)::DECIMAL(28,2) AS new_total,
       CASE WHEN n_stored = 0 THEN 'inserted' WHEN n_stored + n_added = n_removed THEN 'deleted' ELSE 'updated' END
           AS outcome
FROM sums WHERE n_added + n_removed > 0
"""

LEDGER_MONTH_CLOSE = f"""
WITH march AS (
    SELECT ledger_id, category, sum(amount) AS total FROM ({LEDGER_REPLAY})
    WHERE strftime(expense_date, '%Y-%m') = '2026-03' GROUP BY ALL
), limits AS (SELECT ledger_id, category, coalesce(monthly_limit, 0) AS monthly_limit FROM ({BUDGET_UPSERT}))
SELECT limits.*, coalesce(total, 0)::DECIMAL(28,2) AS spent, (monthly_limit - spent)::DECIMAL(28,2) AS remaining,
       if(remaining >= 0, 'ok', 'over') AS status
FROM limits LEFT JOIN march USING (ledger_id, category)
"""
