import pytest

from starload.operators import joins, ordered
from starload.session import session_settings
from starload.sources.database import embedded_database
from starload.storage.releases import ReleaseWarehouse
from starload.storage.staging import StagingArea
from starload.storage.warehouse import (
    CatalogWarehouse,
    DatabaseWarehouse,
    ParquetWarehouse,
)
from tests.awkward import write_edge_case_tables
from tests.support import data_dir, create_spark_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_spark_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(spark, str(tmp_path / "staging"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["parquet", "releases", "catalog", "database"])
def any_warehouse(request, spark, tmp_path, warehouse):
    if request.param == "parquet":
        yield warehouse
    elif request.param == "releases":
        yield ReleaseWarehouse(spark, str(tmp_path / "releases"))
    elif request.param == "catalog":
        yield CatalogWarehouse(spark, tmp_path.name, str(tmp_path / "catalog"))
    else:
        with embedded_database(spark) as database:
            yield DatabaseWarehouse(spark, database, connections=2)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small tables: disable auto-broadcast joins and salt or chunk hot keys."""
    monkeypatch.setattr(ordered, "MIN_CHUNK_ROWS", 40)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(
        data_dir("sf0.001"), tmp_path_factory.mktemp("awkward")
    )
