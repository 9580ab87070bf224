import os

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tickflow import cli
from tickflow.sources.schemas import TABLE_SCHEMAS
from tickflow.sources.tables import read_table


@pytest.fixture(scope="session")
def spark():
    """Spark session in a time zone with a half-hour offset and DST, to catch time-zone-dependent results."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("odd")
    for table_name, rows in samples.generate_dirty_tables().items():
        for part in range(3):
            samples.append_table_file(directory, table_name, rows[part::3])
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        samples.append_table_file(directory, table_name, [])
    return str(directory)


@pytest.fixture
def odd_ticks(spark, odd_dir):
    return read_table(spark, odd_dir, "ticks")


@pytest.fixture
def run_command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, conf: spark)
    return lambda command: cli.main(command.split())


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
