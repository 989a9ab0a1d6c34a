"""Shared fixtures: the Spark session and the input data directories for job tests."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from matchweave import workspace
from matchweave.session import build_session
from matchweave.store import Store
from tests.awkward_tables import write_edge_case_tables
from tests.support import collect_dicts, require_test_data


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="comma-separated inputs for the job tests: 'awkward', or folders in TEST_DATA_DIR such as sf0.01",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session with a large, fractional-hour UTC offset to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.driver.memory": "4g",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def data_dir(request):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return require_test_data(request.param)


@pytest.fixture(scope="session")
def finished_jobs(request, spark, data_dir):
    """Run the jobs whose `result` a selected test needs concurrently, since a single job leaves most cores idle."""
    jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if "result" in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job_fn: collect_dicts(job_fn(spark, data_dir)), job)
            for job in jobs
        }


@pytest.fixture
def result(finished_jobs, job):
    """Return the output rows of the test's `job` parameter on `data_dir`."""
    return finished_jobs[job].result()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def shared_folder(tmp_path, monkeypatch):
    """Redirect intermediate results to a directory the test can inspect."""
    monkeypatch.setattr(workspace, "_shared_folder", lambda _: str(tmp_path / "shared"))
    return tmp_path / "shared"


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins to simulate joins between large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def written_plans(monkeypatch):
    """Record the path and physical plan of each Parquet write, in order."""
    original_write = DataFrameWriter.parquet
    plans = []

    def record_and_write(writer, path, **options):
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        return original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
