"""Compare each query that has reference SQL against it, on realistic and edge-case snapshots."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import to_multiset, connect_duckdb
from zipgrove.cli import get_snapshot_queries

QUERIES = get_snapshot_queries()

# These return estimates, predictions or one of several valid results, so they have dedicated tests.
QUERIES_WITHOUT_SQL = {
    "approx_attribute_profile",
    "approx_changed_houses",
    "approx_street_sizes",
    "audit_sample",
    "frequent_param_values",
    "import_even_portions",
    "match_free_text_addresses",
    "predict_house_types",
    "predict_missing_zips",
    "suspect_zips",
}


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def snapshots(data_dir, tangled_dir):
    return {"sf0.01": f"{data_dir}/sf0.01", "tangled": tangled_dir}


@pytest.fixture(scope="module")
def results(request, spark, snapshots):
    """Run the selected queries concurrently, since a single query would leave most cores idle."""

    def run_query(name, snapshot):
        result = QUERIES[name](spark, snapshots[snapshot])
        return result.columns, to_multiset(result)

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["snapshot"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_exact_query_has_reference_sql():
    assert {
        name for name in QUERIES if get_reference_sql(name) is None
    } == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("snapshot", ["sf0.01", "tangled"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - QUERIES_WITHOUT_SQL))
def test_query_matches_sql(results, snapshots, name, snapshot):
    columns, rows = results[name, snapshot].result()
    expected = connect_duckdb(snapshots[snapshot]).sql(get_reference_sql(name))
    assert columns == expected.columns
    assert rows == to_multiset(expected.fetchall())
