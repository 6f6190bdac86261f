"""DuckDB SQL equivalents of the ``csv_files`` queries, limited to those that need no parsing."""

LEDGER_EXPORT = """
SELECT * REPLACE (nullif(category, '') AS category, nullif(description, '') AS description) FROM expenses
"""

BUDGET_EXPORT = "SELECT * FROM budgets"
