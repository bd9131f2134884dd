import os
from uuid import uuid4

import pytest

from eventmart.plans.warehouse import PARQUET_LAYOUT, Warehouse
from eventmart.session import create_local_session
from tests.awkward import write_with_edge_case_rows
from tests.brute_force import Event, read_events


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The JVM encodes paths using its locale, and some partition values and file names have accents.
    os.environ["LC_ALL"] = "C.UTF-8"
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with DST exposes expressions that shift timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_local_session(4, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def shop_dir(data_root) -> str:
    """Return the path to datasets large enough for model training."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Copy the smallest datasets, adding ties, boundary values, nulls and duplicates."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_with_edge_case_rows(os.path.join(data_root, "sf0.001"), output_dir)
    return str(output_dir)


@pytest.fixture
def new_warehouse(spark, tmp_path):
    """Return a factory for uniquely named, uninitialized warehouses."""

    def create_warehouse(layout=PARQUET_LAYOUT, **options) -> Warehouse:
        name = f"shop_{uuid4().hex[:8]}"
        return Warehouse(
            spark, str(tmp_path / f"home of {name}"), name, layout, **options
        )

    return create_warehouse


@pytest.fixture
def warehouse(new_warehouse) -> Warehouse:
    return new_warehouse().setup()


@pytest.fixture(scope="session")
def shop_events(shop_dir) -> list[Event]:
    return read_events(shop_dir)


@pytest.fixture(scope="session")
def awkward_events(awkward_dir) -> list[Event]:
    return read_events(awkward_dir)
