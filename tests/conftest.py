import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from settlebook.operators.groups import MAX_GROUP_ROWS_SETTING
from settlebook.sources.warehouse import Warehouse
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a SparkSession far from UTC, since results must not depend on the session time zone."""
    settings = {
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Test jobs are tiny, so capturing call sites would take up much of their runtime.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    yield session
    session.stop()


@pytest.fixture(params=["windows", "slices"])
def either_path(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice, the second time treating every group with more than three rows as skewed."""
    if request.param == "slices":
        spark.conf.set(MAX_GROUP_ROWS_SETTING, "3")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_SETTING)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def start_all_cases(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[Callable], dict[str, Future]]]:
    """Provide a helper that submits a function for each selected test case in the module and returns futures by ID.

    A single small Spark job leaves most cores idle, so slow parametrized tests run their cases concurrently.
    """
    cases = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield lambda run_case: {
        case.id: pool.submit(run_case, **case.params) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def generated_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of generated data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
