import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_league import generate_edge_case_tables
from tests.sessions import create_local_session, run_queries
from tests.support import settings, write_tables


def pytest_collection_modifyitems(items):
    items.sort(key=_needs_query_result)


def _needs_query_result(item):
    return "query_result" in item.fixturenames


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session", autouse=True)
def running_queries(request, tmp_path_factory):
    """Run the hundreds of queries needed by `query_result` in a subprocess, concurrently with the other tests."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if _needs_query_result(item)
    ]
    requested_queries = [
        (case["name"], request.getfixturevalue(case["data"])) for case in cases
    ]
    if not requested_queries:
        yield None
        return
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        yield pool.submit(
            run_queries, tmp_path_factory.mktemp("queries"), requested_queries
        )


@pytest.fixture
def query_result(request, running_queries, name, data):
    """Return the result of query `name` on the directory provided by the fixture named in `data`."""
    result = running_queries.result()[name, request.getfixturevalue(data)]
    if isinstance(result, str):
        pytest.fail(result, pytrace=False)
    return result


@pytest.fixture
def many_slices(spark):
    """Keep small inputs in multiple shuffle partitions so that groups span tasks, as they do at scale."""
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        yield


@pytest.fixture(scope="session")
def small_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
