from functools import partial

import pytest

from riskloom.frames import local_frame
from riskloom.plans.features import load_or_build_parquet_features
from tests.support import data_folder, roughen, start_session, write_transformed_tables


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a small DataFrame from rows and a schema."""
    return partial(local_frame, spark)


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def rough_data(medium_data, tmp_path_factory):
    return write_transformed_tables(
        medium_data, tmp_path_factory.mktemp("rough"), roughen
    )


@pytest.fixture(scope="session")
def feature_store(spark, medium_data, tmp_path_factory):
    """Return an output directory prepopulated with the wide feature table for ``medium_data``."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    load_or_build_parquet_features(spark, medium_data, store_dir)
    return store_dir


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and auto-broadcast joins so small data runs like large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
