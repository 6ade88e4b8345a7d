from __future__ import annotations

import os
from pathlib import Path

import pytest

from branchledger.session import build_session
from tests.awkward import generate_edge_case_rows
from tests.builders import small_tables_as_large, write_bronze_layer

pytest.register_assert_rewrite("tests.compare")

# Tests run many small queries, for which the optimizing JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "branchledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            # Prevent workers from importing from the working directory, as on a real cluster.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_bank() -> str:
    """Return the path to the smallest sample bronze layer."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_bank() -> str:
    """Return the path to a sample bronze layer with enough rows to train a model."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory) -> str:
    """Write a small bronze layer with nulls, ties, edge-case text and heavily skewed keys."""
    return write_bronze_layer(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()
    )


@pytest.fixture
def fine_grained():
    with small_tables_as_large():
        yield


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
