import os
from contextlib import chdir
from pathlib import Path

import pytest

from tests import made_up
from touchline.schemas import TABLE_SCHEMAS
from touchline.session import get_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    # Mimic a cluster: failed tasks are retried, and workers start outside the repository checkout.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = get_session("local[8, 2]", conf)
    sc = session.sparkContext
    sc.setLogLevel("OFF")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture(scope="session")
def data() -> str:
    """A data directory with a few thousand matches, enough to train models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """A small data directory with dirty values wherever they can occur."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """A data directory in which every table is empty except the saved model weights."""
    tables = {name: [] for name in TABLE_SCHEMAS} | {
        "model_weights": made_up.model_weights()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), **tables)
