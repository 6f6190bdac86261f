"""Test that each query with a reference SQL statement returns exactly the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import LARGE_DATA_CONF, assert_matches_sql
from tidytally.queries import (
    cleaning_runs,
    cleaning_runs_sql,
    cleaning_steps,
    cleaning_steps_sql,
    csv_files,
    csv_files_sql,
    ledger_changes,
    ledger_changes_sql,
    ledger_reports,
    ledger_reports_sql,
    streams,
    streams_sql,
)
from tidytally.session import temporary_settings

SQL_CASES = {
    name.lower(): (getattr(query_module, name.lower()), sql)
    for query_module, sql_module in (
        (ledger_reports, ledger_reports_sql),
        (ledger_changes, ledger_changes_sql),
        (csv_files, csv_files_sql),
        (cleaning_steps, cleaning_steps_sql),
        (cleaning_runs, cleaning_runs_sql),
        (streams, streams_sql),
    )
    for name, sql in vars(sql_module).items()
    if name[0].isupper()
    and isinstance(sql, str)
    and hasattr(query_module, name.lower())
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons in a thread pool, each in its own SparkSession, and yield their futures."""
    data_dirs = {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "awkward_as_if_large": awkward_dir,
        "empty": empty_dir,
    }

    def compare(name, tables):
        query, sql = SQL_CASES[name]
        session = spark.newSession()
        with temporary_settings(
            session, LARGE_DATA_CONF if tables == "awkward_as_if_large" else {}
        ):
            assert_matches_sql(
                query(session, data_dirs[tables]), sql, data_dirs[tables]
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables", ["sample", "awkward", "awkward_as_if_large", "empty"]
)
@pytest.mark.parametrize("name", SQL_CASES)
def test_result_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()
