import os

import pytest

from contrail.ml.store import ModelStore
from tests.support import build_local_session, create_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def capture(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def small_capture(data_folder):
    return f"{data_folder}/sf0.001"


@pytest.fixture
def warehouse(spark, tmp_path):
    return create_warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, tmp_path / "models")
