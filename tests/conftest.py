import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.support.messy import generate_messy_rows
from tests.support.plans import find_scaling_issues
from tests.support.tables import write_tables
from tillwise.runtime.database import Database
from tillwise.runtime.session import build_session
from tillwise.sinks.folder import FolderSink


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tillwise-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def tiny(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_rows(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def results(spark, tmp_path) -> FolderSink:
    return FolderSink(spark, str(tmp_path / "results"))


@pytest.fixture
def database(spark) -> Database:
    """Create an in-memory Derby database in the test JVM."""
    return Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture
def namespace(spark) -> str:
    """Create an empty namespace in the Spark catalog."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {name}")
    return name


@pytest.fixture(scope="module", autouse=True)
def written_plans_scale() -> Iterator[None]:
    """Check the plan of every Parquet write for scaling issues, including intermediate tables."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert not find_scaling_issues(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield
