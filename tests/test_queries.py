"""Check each named query against its SQL or brute-force reference on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.checking import QUERIES, check


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks in a thread pool, since small queries spend most of their time idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    data_dirs = {
        case["data"]: request.getfixturevalue(f"{case['data']}_dir")
        for case in selected_cases
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(
            check, spark, case["name"], data_dirs[case["data"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)
    assert not spark.streams.active


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["odd", "sample"])
def test_query(checks, data, name):
    checks[data, name].result()
