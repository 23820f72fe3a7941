"""Tests for every built-in query on edge-case and empty input, and against reference SQL where available."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from candlemill.plans.catalogue import all_queries, get_reference_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()
CASES = [
    (name, market)
    for name, query in QUERIES.items()
    for market in ("sample_market", "awkward_market", "empty_market")
    if get_reference_sql(query) or market != "sample_market"
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases. They run concurrently because small queries leave most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["market"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["market"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "market"), CASES)
def test_query_returns_expected_rows(request, results, name, market):
    actual = results[name, market].result()
    reference_sql = get_reference_sql(QUERIES[name])
    if reference_sql:
        assert_same_rows(
            actual, run_sql(reference_sql, request.getfixturevalue(market))
        )
    elif market == "empty_market":
        assert actual.num_rows == 0
    if market != "empty_market":
        assert actual.num_rows > 0


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE) == list(QUERIES)
