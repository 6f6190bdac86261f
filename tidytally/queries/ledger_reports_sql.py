"""DuckDB SQL equivalents of the ``ledger_reports`` queries."""

from tidytally.schemas import CATEGORIES

_CATEGORY_LIST = ", ".join(f"'{name}'" for name in CATEGORIES)

_LIMITS = "SELECT ledger_id, category, coalesce(monthly_limit, 0) AS monthly_limit FROM budgets"

MONTHLY_TOTALS = """
SELECT ledger_id, strftime(expense_date, '%Y-%m') AS month, category,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total, count(*) AS n_expenses
FROM expenses WHERE expense_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL
"""

EXPENSE_LIST = """
SELECT ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY expense_id) AS line_no, expense_id,
       strftime(expense_date, '%Y-%m-%d') AS date_text, category, description, '$' || amount AS amount_text,
       '$' || coalesce(sum(amount) OVER (PARTITION BY ledger_id), 0) AS total_text
FROM expenses
"""

LEDGER_TOTALS = """
SELECT ledger_id, count(expense_id) AS n_expenses, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_spend,
       coalesce(max(expense_id) + 1, 1) AS next_id
FROM (SELECT ledger_id FROM expenses UNION SELECT ledger_id FROM budgets) LEFT JOIN expenses USING (ledger_id)
GROUP BY ledger_id
"""

MONTHLY_SUMMARY = f"""
WITH totals AS ({MONTHLY_TOTALS}),
lines AS (
    SELECT ledger_id, month, category, total, false AS is_total FROM totals
    UNION ALL
    SELECT ledger_id, month, 'TOTAL', sum(total), true FROM totals GROUP BY ledger_id, month
)
SELECT ledger_id, month,
       row_number() OVER (PARTITION BY ledger_id, month ORDER BY is_total, total DESC, category)::INT AS line_no,
       category, total::DECIMAL(28,2) AS total, is_total
FROM lines
"""

OVERALL_MONTHLY_SUMMARY = """
SELECT month, coalesce(kind, 'TOTAL') AS category, grouping(kind) = 1 AS is_total,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total, count(*) AS n_expenses,
       count(DISTINCT ledger_id) AS n_ledgers
FROM (SELECT ledger_id, strftime(expense_date, '%Y-%m') AS month, category AS kind, amount FROM expenses)
WHERE month IS NOT NULL AND kind IS NOT NULL
GROUP BY GROUPING SETS ((month, kind), (month))
"""

_CATEGORY_CELLS = ", ".join(
    f"coalesce(sum(amount) FILTER (category = '{name}'), 0)::DECIMAL(28,2) AS {name.lower()}"
    for name in CATEGORIES
)

MONTHLY_CATEGORY_MATRIX = f"""
SELECT ledger_id, strftime(expense_date, '%Y-%m') AS month, {_CATEGORY_CELLS},
       coalesce(sum(amount) FILTER (coalesce(category, '') NOT IN ({_CATEGORY_LIST})), 0)::DECIMAL(28,2) AS unlisted,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS total
FROM expenses WHERE expense_date IS NOT NULL GROUP BY ALL
"""

TOP_EXPENSE_ROWS = """
SELECT ledger_id, row_number() OVER (PARTITION BY ledger_id ORDER BY amount DESC NULLS LAST, expense_id)::INT AS place,
       expense_id, expense_date, category, description, amount
FROM expenses QUALIFY place <= 5
"""

TOP_EXPENSES = f"""
SELECT ledger_id, place, expense_id, strftime(expense_date, '%Y-%m-%d') AS date_text, category, description,
       '$' || amount AS amount_text
FROM ({TOP_EXPENSE_ROWS})
"""

TOP_EXPENSES_OVERALL = """
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, ledger_id, expense_id)::INT AS place, *
FROM expenses QUALIFY place <= 5
"""

BUDGET_CHECK = f"""
SELECT b.*, coalesce(total, 0)::DECIMAL(28,2) AS spent, (monthly_limit - spent)::DECIMAL(28,2) AS remaining,
       if(remaining >= 0, 'ok', 'over') AS status
FROM ({_LIMITS}) b LEFT JOIN (FROM ({MONTHLY_TOTALS}) WHERE month = '2026-02') USING (ledger_id, category)
"""

UNBUDGETED_SPEND = """
SELECT ledger_id, category, count(*) AS n_expenses, coalesce(sum(amount), 0)::DECIMAL(28,2) AS spent,
       ledger_id IN (SELECT ledger_id FROM budgets) AS has_budgets
FROM expenses ANTI JOIN budgets USING (ledger_id, category)
WHERE strftime(expense_date, '%Y-%m') = '2026-02' GROUP BY ledger_id, category
"""

BUDGET_HISTORY = f"""
WITH months AS (
    SELECT DISTINCT ledger_id, strftime(expense_date, '%Y-%m') AS month,
           year(expense_date) * 12 + month(expense_date) AS month_no
    FROM expenses WHERE expense_date IS NOT NULL
), checks AS (
    SELECT ledger_id, category, month, month_no, monthly_limit, coalesce(total, 0)::DECIMAL(28,2) AS spent,
           (monthly_limit - spent)::DECIMAL(28,2) AS remaining, if(remaining >= 0, 'ok', 'over') AS status
    FROM ({_LIMITS}) JOIN months USING (ledger_id) LEFT JOIN ({MONTHLY_TOTALS}) USING (ledger_id, month, category)
), runs AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY ledger_id, category, status ORDER BY month_no) AS run
    FROM checks
)
SELECT * EXCLUDE (month_no, run),
       if(status = 'ok', 0, row_number() OVER (PARTITION BY ledger_id, category, status, run ORDER BY month_no))::INT
           AS months_over
FROM runs
"""

BUDGET_ROLLOVER = f"""
WITH RECURSIVE totals AS MATERIALIZED ({MONTHLY_TOTALS}),
walk AS (
    SELECT ledger_id, category, monthly_limit, (first_month - INTERVAL 1 MONTH)::DATE AS day,
           NULL::DECIMAL(28,2) AS carried_in, NULL::DECIMAL(28,2) AS spent, 0::DECIMAL(28,2) AS remaining
    FROM ({_LIMITS})
    JOIN (SELECT ledger_id, date_trunc('month', min(expense_date)) AS first_month FROM expenses GROUP BY ledger_id)
    USING (ledger_id)
    UNION ALL
    SELECT w.ledger_id, w.category, monthly_limit, (day + INTERVAL 1 MONTH)::DATE, greatest(remaining, 0),
           coalesce(total, 0), monthly_limit + greatest(remaining, 0) - coalesce(total, 0)
    FROM walk w LEFT JOIN totals t
      ON t.ledger_id = w.ledger_id AND t.category = w.category AND t.month = strftime(day + INTERVAL 1 MONTH, '%Y-%m')
    WHERE day < DATE '2026-02-01'
)
SELECT ledger_id, category, strftime(day, '%Y-%m') AS month, carried_in, spent, remaining,
       if(remaining >= 0, 'ok', 'over') AS status
FROM walk WHERE spent IS NOT NULL
"""

BUDGET_FIRST_BREACH = f"""
WITH running AS (
    SELECT ledger_id, category, strftime(expense_date, '%Y-%m') AS month, monthly_limit, expense_id, expense_date,
           (sum(amount) OVER so_far)::DECIMAL(28,2) AS spent_so_far, count(*) OVER so_far AS step
    FROM expenses JOIN ({_LIMITS}) USING (ledger_id, category)
    WHERE expense_date IS NOT NULL AND amount IS NOT NULL
    WINDOW so_far AS (
        PARTITION BY ledger_id, category, date_trunc('month', expense_date)
        ORDER BY expense_date, expense_id ROWS UNBOUNDED PRECEDING
    )
)
SELECT * EXCLUDE (step) FROM running WHERE spent_so_far > monthly_limit
QUALIFY step = min(step) OVER (PARTITION BY ledger_id, category, month)
"""

MONTH_OVER_MONTH = f"""
WITH totals AS (SELECT *, (month || '-01')::DATE AS day FROM ({MONTHLY_TOTALS}))
SELECT t.ledger_id, t.month, t.category, t.total, coalesce(p.total, 0) AS previous_total,
       coalesce(y.total, 0) AS year_ago_total, (t.total - previous_total)::DECIMAL(28,2) AS difference,
       CASE WHEN previous_total > 0 THEN difference / previous_total END AS change_ratio
FROM totals t
LEFT JOIN totals p ON p.ledger_id = t.ledger_id AND p.category = t.category AND p.day = t.day - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.ledger_id = t.ledger_id AND y.category = t.category AND y.day = t.day - INTERVAL 1 YEAR
"""

DAILY_SPEND = """
WITH days AS (
    SELECT ledger_id, expense_date, coalesce(sum(amount), 0)::DECIMAL(28,2) AS spent
    FROM expenses WHERE expense_date IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(spent) OVER to_date)::DECIMAL(28,2) AS month_to_date,
       (sum(spent) OVER recent)::DECIMAL(28,2) AS last_30_days
FROM days
WINDOW to_date AS (PARTITION BY ledger_id, date_trunc('month', expense_date) ORDER BY expense_date),
       recent AS (PARTITION BY ledger_id ORDER BY expense_date RANGE INTERVAL 29 DAYS PRECEDING)
"""

SPEND_AGAINST_PEERS = f"""
SELECT ledger_id, month, category, total, count(*) OVER peers AS n_peers,
       median((total * 100)::DOUBLE) OVER peers / 100 AS peer_median,
       rank() OVER (PARTITION BY month, category ORDER BY total DESC) AS spend_rank
FROM ({MONTHLY_TOTALS}) WINDOW peers AS (PARTITION BY month, category)
"""

RECURRING_EXPENSES = """
WITH runs AS (
    SELECT *, year(expense_date) * 12 + month(expense_date)
              - dense_rank() OVER (PARTITION BY ledger_id, description, amount ORDER BY last_day(expense_date)) AS run
    FROM expenses WHERE expense_date IS NOT NULL AND amount > 0 AND description NOT IN ('', 'N/A')
)
SELECT ledger_id, description, amount, strftime(min(expense_date), '%Y-%m') AS first_month,
       strftime(max(expense_date), '%Y-%m') AS last_month, count(DISTINCT last_day(expense_date))::INT AS n_months,
       count(DISTINCT expense_id) AS n_expenses
FROM runs GROUP BY ledger_id, description, amount, run HAVING n_months >= 3
"""

LEDGER_QUALITY_REPORT = rf"""
SELECT ledger_id, count(*) AS n_rows, count(*) - count(DISTINCT expense_id) AS n_copies,
       count(*) - count(expense_date) AS no_date, count(*) - count(category) AS no_category,
       count(*) - count(amount) AS no_amount, count(*) FILTER (category NOT IN ({_CATEGORY_LIST})) AS unknown_category,
       count(*) FILTER (amount <= 0) AS non_positive_amount,
       count(*) FILTER (regexp_full_match(coalesce(description, ''), '[\t-\r\x85\pZ]*')) AS blank_description
FROM expenses GROUP BY ledger_id
"""

DOUBLE_ENTERED_EXPENSES = """
SELECT ledger_id, expense_id, min(expense_id) OVER alike AS first_id, count(*) OVER alike AS n_entries, amount
FROM (SELECT DISTINCT * FROM expenses)
WINDOW alike AS (PARTITION BY ledger_id, expense_date, category, description, amount)
QUALIFY expense_id > first_id
"""

UNUSUAL_EXPENSES = """
SELECT ledger_id, expense_id, category, amount, count(*) OVER usual AS group_size,
       round_even((amount - avg(amount) OVER usual) / nullif(stddev_samp(amount) OVER usual, 0) * 1e6, 0) / 1e6
           AS z_score
FROM (SELECT DISTINCT * FROM expenses WHERE category IS NOT NULL AND amount IS NOT NULL)
WINDOW usual AS (PARTITION BY ledger_id, category)
QUALIFY z_score > 3
"""
