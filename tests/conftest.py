import os
import uuid
from pathlib import Path

import pytest

from closemark.plans.deployment import Deployment
from closemark.session import build_session
from tests.helpers import LARGE_DATA_CONF, settings
from tests.odd_folder import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def as_if_huge(spark):
    """Force the large-table code paths on small inputs: disable broadcasts and split hot keys."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_scale(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def deployment(spark, tmp_path):
    return Deployment(
        spark, str(tmp_path / "shared folder"), f"test_{uuid.uuid4().hex[:8]}"
    ).set_up()


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
