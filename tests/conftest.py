from __future__ import annotations

import os
import pickle
import subprocess
import sys
from collections.abc import Iterator

import pytest
from pyspark import SparkContext
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import SparkSession

from tests.awkward import EdgeCaseTableGenerator, write_data_dir
from ticketmill.session import build_session
from ticketmill.sources.landing import LandingZone
from ticketmill.storage.warehouse import Warehouse

ISOLATED_UNPICKLE_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast
broadcast._from_id = int
sys.modules["ticketmill"] = None
for payload in pickle.load(sys.stdin.buffer):
    pickle.loads(payload)
"""


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def executors_need_no_copy_of_the_package() -> Iterator[None]:
    """Check that every payload sent to Python workers unpickles in a process that cannot import the package."""
    payloads = set()
    original_dumps = CloudPickleSerializer.dumps
    original_broadcast = SparkContext.broadcast

    def dumps_spy(serializer, value):
        payloads.add(payload := original_dumps(serializer, value))
        return payload

    def broadcast_spy(context, value):
        payloads.add(pickle.dumps(value))
        return original_broadcast(context, value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dumps_spy)
        patch.setattr(SparkContext, "broadcast", broadcast_spy)
        yield
    subprocess.run(
        [sys.executable, "-c", ISOLATED_UNPICKLE_SCRIPT],
        input=pickle.dumps(payloads),
        check=True,
    )


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "test")


@pytest.fixture
def landing(spark: SparkSession) -> LandingZone:
    return LandingZone.scratch(spark)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(seed=1).draw()
    )


@pytest.fixture(scope="session")
def untied_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The edge-case dataset with a unique update timestamp for each source record."""
    tables = EdgeCaseTableGenerator(seed=1).draw()
    for record in tables["source_records"]:
        record["resolution_action_updated_date"] = (
            f"2026-03-01T00:00:00.{record['row_id']:03d}"
        )
    return write_data_dir(tmp_path_factory.mktemp("untied"), tables)


@pytest.fixture(scope="session")
def bad_key_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("bad_keys"),
        EdgeCaseTableGenerator(seed=2, bad_keys=True).draw(),
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})
