import os

import pytest

from kinetrace.session import session_builder
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("kinetrace-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["whole groups", "blocks"])
def any_block_size(request, spark):
    """Run a test twice: with the default block size, and with one small enough to split groups into blocks."""
    with session_settings(
        spark, {"spark.kinetrace.blockRows": 4} if request.param == "blocks" else {}
    ):
        yield
