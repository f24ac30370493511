import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.built_tables import build_tables
from tests.plain_text import TextResources
from tests.plain_travel import Replay
from tests.support import connect_duckdb, get_physical_plan
from tidewell.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="folder under TEST_DATA_DIR that the jobs are checked on",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tidewell-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # Disable the optimizing JIT compiler: it isn't worth the overhead for thousands of tiny test jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xms2g"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def built_dir(tmp_path_factory):
    return build_tables(tmp_path_factory.mktemp("built"))


@pytest.fixture(scope="session")
def given_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="module", params=["built", "given"])
def data_dir(request):
    """Test each job against both the small generated edge-case tables and the provided dataset."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="module")
def lists(data_dir):
    return TextResources(data_dir)


@pytest.fixture(scope="module")
def replay(data_dir):
    return Replay(data_dir)


@pytest.fixture(scope="module")
def finished(request, spark, data_dir, tmp_path_factory):
    """Run the jobs required by a module's selected tests concurrently, since no single job saturates the machine."""

    def run_job(job, output_dir):
        writes_tables = "out_dir" in inspect.signature(job).parameters
        return (
            job(spark, data_dir, str(output_dir))
            if writes_tables
            else job(spark, data_dir)
        ), output_dir

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp("out"))
            for job in jobs
        }


@pytest.fixture
def out_dir(finished, job):
    return finished[job].result()[1]


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame written, collected or counted during a test."""
    captured_plans = []

    def with_plan_capture(action):
        return lambda df: captured_plans.append(get_physical_plan(df)) or action(df)

    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
    )
    for name in ("collect", "count"):
        monkeypatch.setattr(
            DataFrame, name, with_plan_capture(getattr(DataFrame, name))
        )
    return captured_plans
