import pytest

from depotlens.session import get_spark
from table_checks import data_dir


@pytest.fixture(scope="session")
def spark():
    return get_spark("depotlens-tests", master="local[4]", shuffle_partitions=4,
                     extra={"spark.driver.memory": "4g"})


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")
