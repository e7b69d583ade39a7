"""Test that each analysis with a reference SQL query returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from loomcast.cli import analyses
from tests.support import assert_same_rows, connect_duckdb

ANALYSES = analyses()


def statement_of(name):
    module_name = f"{ANALYSES[name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), name.upper(), None
    )


@pytest.fixture(scope="module")
def results(spark, request):
    """Start the selected analyses concurrently before their tests; running them serially would leave most cores idle."""

    def run_analysis(name, data_dir):
        return ANALYSES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["folder"], case["name"]): pool.submit(
                run_analysis, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(statement_of, ANALYSES)))
@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_analysis_matches_sql(results, request, folder, name):
    expected = connect_duckdb(request.getfixturevalue(folder)).sql(statement_of(name))
    assert_same_rows(results[folder, name].result().to_pylist(), expected)
