import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pricemill.jobs import JOBS
from pricemill.operators.ordered import MIN_BUCKET_ROWS_SETTING
from pricemill.session import build_session
from tests.support import JobWorkspace, records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Split even small test inputs into multiple buckets to exercise large-table behavior.
        MIN_BUCKET_ROWS_SETTING: "1",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sample tables."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def site(spark, tmp_path):
    """Return a workspace with empty input and output directories for the test's tables."""
    return JobWorkspace(spark, tmp_path)


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir, tmp_path_factory):
    """Provide a function that returns a job's output rows for the module's `data_dir`.

    Small jobs spend most of their time waiting, so the jobs given by the selected tests' `name`
    parameter run concurrently in a small thread pool.
    """

    def run_job(name, out_dir):
        return records(JOBS[name](spark, data_dir, out_dir))

    tests = [test for test in request.session.items if test.module is request.module]
    job_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)
