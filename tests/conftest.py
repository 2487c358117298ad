import os
import shutil
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starmill.session import build_session
from starmill.sources.operational import Sources
from starmill.warehouse.loading import load_star
from starmill.warehouse.store import Warehouse
from tests import odd_shop
from tests.support import settings, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.sql.maxMetadataStringLength": "1000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def shop_folder(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("shop"), odd_shop.TABLES)


@pytest.fixture(scope="session")
def shop(spark, shop_folder) -> Sources:
    return Sources(spark, shop_folder)


@pytest.fixture(scope="session")
def shop_star(spark, shop) -> Warehouse:
    """A warehouse fully loaded from `odd_shop`. Treat it as read-only; tests that write must use `star_copy`."""
    warehouse = Warehouse.at(spark)
    load_star(shop, warehouse)
    return warehouse


@pytest.fixture
def star_copy(spark, shop_star, tmp_path) -> Warehouse:
    return Warehouse(spark, str(shutil.copytree(shop_star.folder, tmp_path / "star")))


@pytest.fixture
def shop_dimensions(spark, shop_star, tmp_path) -> Warehouse:
    """A warehouse with the `odd_shop` dimensions and no fact tables."""
    folder = shutil.copytree(
        shop_star.folder,
        tmp_path / "dimensions",
        ignore=shutil.ignore_patterns("Fato*"),
    )
    return Warehouse(spark, str(folder))


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcasts so that jobs treat every table as large, pruning scans and sampling for hot keys."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
