import pytest

from shardmill.catalog import discover_jobs
from tests.support.background import run_selected_jobs
from tests.support.tables import SCHEMAS, write_table


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    yield from run_selected_jobs(request, spark, str(data_dir))


@pytest.mark.parametrize("name", sorted(discover_jobs()))
def test_empty_input_returns_empty_result(results, name):
    expected = [("all", 0, 0, 0, 0, 0)] if name == "approx_distinct_counts" else []
    assert [
        tuple(row.values()) for row in results[name].result().to_pylist()
    ] == expected
