"""Test each query against its reference SQL, if any, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from fluvane.registry import QUERIES
from tests.support import assert_same_table, run_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

ORDERED_QUERIES = {
    "data_freshness",
    "ed_current",
    "education_outbreaks",
    "ingestion_run_history",
    "outbreak_summary",
    "school_cases_by_board",
    "school_weekly_summary",
    "top_municipalities",
    "trend_chart_pivot",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case. Small jobs are mostly idle, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in map(itemgetter("name", "tables"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, request, name, tables):
    expected = run_sql(request.getfixturevalue(tables), get_reference_sql(name))
    assert_same_table(
        results[name, tables].result(), expected, ordered=name in ORDERED_QUERIES
    )


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_reference_sql_handle_empty_tables(results, name, tables):
    fixed_row_counts = {"run_all_ingestions": 8, "export_dashboard_json": 2}
    assert len(results[name, tables].result()) == fixed_row_counts.get(name, 0)
