"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidytally.queries import (
    cleaning_runs,
    cleaning_steps,
    csv_files,
    ledger_changes,
    ledger_reports,
    models,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        ledger_reports,
        ledger_changes,
        csv_files,
        cleaning_steps,
        cleaning_runs,
        streams,
        models,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
