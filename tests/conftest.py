import os
from pathlib import Path

import pytest
from hypothesis import settings

from shopmirror.session import build_session
from shopmirror.storage.results import FORMAT_VARIABLE, PARQUET
from tests.odd_shop import generate_edge_case_tables, write_tables

# Every example runs Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark", max_examples=6, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")

# Short tests do not benefit from the optimising JIT; Derby would otherwise log to the working directory.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Dderby.stream.error.method=java.io.OutputStream.nullOutputStream"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shopmirror-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(FORMAT_VARIABLE, PARQUET)
        yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Return the directory of the sample dataset (10,000 orders)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_tables(
        generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0)
        for name, table in generate_edge_case_tables(seed=1).items()
    }
    return write_tables(tables, tmp_path_factory.mktemp("empty"))
