"""Check each named query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.plans.catalog import discover_queries
from skyledger.plans.statements import statement, find_statement_files
from skyledger.storage.table import LoadError
from tests.compare import assert_same_table, run_sql

QUERIES = discover_queries()
QUERIES_REJECTING_EMPTY_INPUT = (
    "ingest_hourly_snapshot",
    "raw_to_daily_report",
    "external_store_replace",
)
UNROUNDED_SUMS = {"severe_episodes": ["total_precipitation_mm"]}
ORDERED_QUERIES = ("daily_summary", "extreme_top10", "raw_to_daily_report")

SQL_REFERENCE_CASES = [
    (name, data)
    for data in ("sample_dir", "awkward_dir", "empty_dir")
    for name in QUERIES
    if name in find_statement_files()
    and not (data == "empty_dir" and name in QUERIES_REJECTING_EMPTY_INPUT)
]
QUERIES_WITHOUT_SQL_REFERENCE = [
    name
    for name in QUERIES
    if name not in (*find_statement_files(), *QUERIES_REJECTING_EMPTY_INPUT)
]

ONE_SIDE_EMPTY = {
    "first_day_dir": (
        "ad_sync_coverage",
        "answer_scoped_questions",
        "backfill_request_plan",
        "freshness_check",
        "incremental_append",
        "incremental_request_plan",
        "range_violations",
        "refresh_daily_summary",
        "snapshot_replacement_diff",
        "verify_loaded_rows",
    ),
    "unconfigured_dir": (
        "ad_sync_coverage",
        "coercion_loss_audit",
        "moved_locations",
        "question_usage",
        "range_violations",
        "required_violations",
        "validated_load",
        "weekly_rollup",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a small query leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
        for name, data in dict.fromkeys(cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), SQL_REFERENCE_CASES)
def test_query_matches_reference_sql(request, results, name, data):
    actual = results[name, data].result()
    expected = run_sql(statement(name), request.getfixturevalue(data))
    assert_same_table(actual, expected, UNROUNDED_SUMS.get(name, ()))
    assert actual.num_rows > 0 or data == "empty_dir"
    if name in ORDERED_QUERIES:
        assert actual.select([0, 2]).to_pylist() == expected.select([0, 2]).to_pylist()


@pytest.mark.parametrize(
    ("name", "data"),
    [(name, data) for data, names in ONE_SIDE_EMPTY.items() for name in names],
)
def test_query_matches_reference_sql_when_some_tables_are_empty(
    request, results, name, data
):
    expected = run_sql(statement(name), request.getfixturevalue(data))
    assert_same_table(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL_REFERENCE)
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(
    results, name, data
):
    assert (results[name, data].result().num_rows == 0) == (data == "empty_dir")


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_REJECTING_EMPTY_INPUT)
def test_ingest_fails_on_empty_input(results, name, data):
    with pytest.raises(LoadError, match="no rows"):
        results[name, data].result()
