from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import TableSpec
from tallyhouse.session import local_session
from tallyhouse.settings import BROADCAST_BYTES, HOT_KEY_ROWS, overridden
from tallyhouse.sources.warehouse import Warehouse
from tests import awkward, example
from tests.building import arrow_table


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample extracts")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_extract(data_dir)
    return str(data_dir)


@pytest.fixture
def shuffled(spark: SparkSession) -> Iterator[None]:
    """Simulate large-scale joins by disabling broadcasts and lowering the hot-key threshold."""
    overrides = {
        BROADCAST_BYTES.name: "-1",
        HOT_KEY_ROWS.name: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, overrides):
        yield


@pytest.fixture
def frame(
    spark: SparkSession,
) -> Callable[[TableSpec | str, Sequence[tuple]], DataFrame]:
    """Return a DataFrame factory taking a table spec or DDL string, and rows. Dates and amounts may be strings."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("example")
    example.write_extract(data_dir)
    return str(data_dir)


@pytest.fixture
def ledger(warehouse: Warehouse, example_dir: str) -> Warehouse:
    """Return a warehouse whose detail tables contain the example ledger."""
    for spec in example.TABLES:
        warehouse.table(spec).attach(f"{example_dir}/{spec.name}.parquet")
    return warehouse
