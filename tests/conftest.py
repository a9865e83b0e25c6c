import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from clearlane.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run many short jobs that can reuse generated code and don't benefit from full JIT optimization.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        # On a local disk, Spark's default checkpoint file manager spawns several processes for every small file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A half-hour offset and daylight saving time expose any code that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def pool():
    """Provide a thread pool for running small jobs concurrently, since each one leaves most cores idle."""
    with ThreadPoolExecutor(5) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def side_by_side(request, pool):
    """Run a function concurrently for all selected cases of a parametrized test, with results looked up by case."""

    def submit_cases(test_fn, run_case):
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test_fn
        ]
        futures = {
            frozenset(case.items()): pool.submit(run_case, **case) for case in cases
        }
        return lambda **case: futures[frozenset(case.items())].result()

    return submit_cases


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)
