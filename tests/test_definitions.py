"""Compare every query that has an exact result with its SQL definition on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crewlens.catalog import JOBS
from tests.support import DATASET_SETTINGS, DEFINITIONS, assert_matches_sql, settings


@pytest.fixture(scope="module", params=DATASET_SETTINGS)
def comparisons(request, spark):
    """Return a future per selected query. Comparisons run concurrently, as one small query leaves most cores idle."""
    dataset = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        case["name"] for case in selected_cases if case["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(JOBS[name](spark, dataset.path), dataset, DEFINITIONS[name])

    with settings(spark, DATASET_SETTINGS[request.param]), ThreadPoolExecutor(
        5
    ) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", [name for name in JOBS if name in DEFINITIONS])
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
