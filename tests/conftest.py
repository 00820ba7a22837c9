import os
from collections import defaultdict
from pathlib import Path

import pytest

from saleroom.scratch import Scratch
from saleroom.session import build_session
from saleroom.sources.snapshot import Snapshot
from tests.support import made_up
from tests.support.dataset import Dataset
from tests.support.settings import settings

# Simulate a large-scale deployment, where no table is small enough to broadcast.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.001,awkward",
        help="comma-separated: folders under TEST_DATA_DIR, 'awkward' for made-up hard cases, 'empty' for no rows",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data", metafunc.config.getoption("datasets").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    """A session in a time zone far from UTC, with daylight saving, to expose any dependence on the session time zone."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets():
    return {}


@pytest.fixture
def data(request, spark, datasets, tmp_path_factory):
    """A test dataset. The "awkward" edge-case dataset disables auto-broadcast joins so that its hot keys are shuffled."""
    name = request.param
    if name not in datasets:
        if name in made_up.FOLDERS:
            path = made_up.write_folder(
                tmp_path_factory.mktemp(name), made_up.FOLDERS[name]()
            )
        else:
            path = request.getfixturevalue("test_data_dir") / name
        datasets[name] = Dataset(path)
    with settings(spark, NO_BROADCASTS if name == "awkward" else {}):
        yield datasets[name]


@pytest.fixture
def market(request, test_data_dir):
    """The dataset under TEST_DATA_DIR named by the test parameter."""
    return Dataset(test_data_dir / request.param)


@pytest.fixture
def no_broadcasts(spark):
    with settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def folders_read(monkeypatch):
    """Record the partition paths read from each table, such as `day=2021-10-02/lane=3`."""
    partitions_read = defaultdict(list)
    original_read_parts = Snapshot.read_parts

    def spy_read_parts(snapshot, table, parts):
        partitions_read[table.name] += [
            "/".join(folder.split("/")[2:])
            for part in parts
            for folder in part.folders()
        ]
        return original_read_parts(snapshot, table, parts)

    monkeypatch.setattr(Snapshot, "read_parts", spy_read_parts)
    return partitions_read
