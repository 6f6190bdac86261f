"""The ledger data model and explicit schemas for tables and input feeds."""

# Expense categories. Requests reference a category by its 1-based index.
CATEGORIES = (
    "Food",
    "Transport",
    "Books",
    "Entertainment",
    "Clothing",
    "Health",
    "Utilities",
    "Other",
)

# Placeholder stored for a blank description.
NO_DESCRIPTION = "N/A"

# Category label for the monthly total row.
TOTAL_LABEL = "TOTAL"

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

EXPENSE_KEY = ["ledger_id", "expense_id"]
EXPENSE_VALUES = ["expense_date", "category", "description", "amount"]
EXPENSE_COLUMNS = [*EXPENSE_KEY, *EXPENSE_VALUES]
BUDGET_KEY = ["ledger_id", "category"]
BUDGET_COLUMNS = [*BUDGET_KEY, "monthly_limit"]
MONTH_KEY = ["ledger_id", "month", "category"]

_REQUEST = "seq bigint, ledger_id bigint, entered_at timestamp_ntz"
_STAFF = "age double, salary double, department string, education string, score double, experience bigint"

SCHEMAS = {
    "expenses": (
        "ledger_id bigint, expense_id bigint, expense_date date, category string, description string, "
        f"amount {MONEY}"
    ),
    "budgets": f"ledger_id bigint, category string, monthly_limit {MONEY}",
    "expense_entries": (
        f"{_REQUEST}, category_no string, description string, amount_text string, date_text string"
    ),
    "expense_removals": f"{_REQUEST}, expense_id bigint",
    "budget_changes": f"{_REQUEST}, category_no string, limit_text string",
    "ledger_files": "file_id bigint, ledger_id bigint, file_name string, csv_text string",
    "staff_records": f"row_no bigint, {_STAFF}",
    "staff_arrivals": f"row_no bigint, recorded_at timestamp_ntz, {_STAFF}",
    "uploads": "upload_id bigint, file_name string, header_text string",
    "upload_records": "record_id bigint, upload_id bigint, record_text string",
}
