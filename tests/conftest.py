import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from skyledger.session import build_local_session
from skyledger.sources.tables import REFERENCE_TABLES
from skyledger.storage.table import StoredTable, TableSpec
from skyledger.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_local_session(
        8,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.memory": "6g",
            # Use UTC+05:45 to expose any expression that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def first_day_dir(tmp_path_factory) -> str:
    """Return a data directory with locations and responses, but empty history and ad feeds."""
    tables = generate_edge_case_tables() | {
        "hourly_history": [],
        "search_ad_feed": [],
        "social_ad_feed": [],
    }
    return write_tables(tmp_path_factory.mktemp("first_day"), tables)


@pytest.fixture(scope="session")
def unconfigured_dir(tmp_path_factory) -> str:
    """Return a populated data directory whose location, rule and account tables are empty."""
    tables = generate_edge_case_tables() | dict.fromkeys(REFERENCE_TABLES, ())
    return write_tables(tmp_path_factory.mktemp("unconfigured"), tables)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.trial(spark)


@pytest.fixture
def plans_of_writes(monkeypatch) -> Callable[[str], list[str]]:
    """Capture each write's physical plan and return a function to find plans by path substring."""
    writes = []

    def with_plan_capture(original_write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, path: str, **options) -> None:
            writes.append(
                (path, writer._df._jdf.queryExecution().executedPlan().toString())
            )
            original_write(writer, path, **options)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return lambda substring: [plan for path, plan in writes if substring in path]


@pytest.fixture
def stop_before_publishing(monkeypatch) -> Callable[..., AbstractContextManager]:
    """Inject and expect a failure before publishing a table, once ``after`` publishes succeed."""

    @contextmanager
    def inject_failure(spec: TableSpec, after: int = 0) -> Iterator[None]:
        original_publish = StoredTable.publish
        publish_counter = count()

        def publish_or_raise(table: StoredTable, *args, **kwargs) -> None:
            if table.spec.name == spec.name and next(publish_counter) >= after:
                raise InterruptedError("stopped by the test")
            original_publish(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StoredTable, "publish", publish_or_raise)
            yield

    return inject_failure
