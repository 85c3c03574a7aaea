"""Check that every query with reference SQL returns the same result as that SQL.

The edge-case dataset runs with the large-data configuration: broadcasts are disabled and hot keys are split.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closemark import cross_check
from closemark.cli import discover_queries
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, settings, run_reference_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in cross_check.definitions()
}


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def results(request, spark):
    """Return the input directory and a future for each selected query. Queries run concurrently to save time."""
    input_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    names = [
        params["name"]
        for params in reversed(selected_params)
        if params["results"] == request.param
    ]
    with settings(
        spark, LARGE_DATA_CONF if request.param == "odd_dir" else {}
    ), ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, input_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }
    return input_dir, futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, name):
    input_dir, futures = results
    actual = futures[name].result()
    expected = run_reference_sql(input_dir, name)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert expected.num_rows > 0
    assert_same_rows(actual, expected, absolute=1e-6)
