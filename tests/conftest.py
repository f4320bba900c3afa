import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallybank import build_session
from tests.support.banks import write_bank
from tests.support.messy import generate_messy_bank
from tests.support.plans import get_scanned_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow two attempts per task so that tests can inject a failure into the first.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a realistic bank dataset of about 50,000 transactions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01", False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Path to a tiny bank dataset with many nulls, orphaned rows, ties and key collisions."""
    return write_bank(tmp_path_factory.mktemp("messy"), **generate_messy_bank(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_bank(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def bank_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def background():
    """Thread pool for concurrent jobs, since a single job on small data leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def make_bank(tmp_path_factory):
    """Factory that writes a bank dataset from partial rows and returns its directory."""
    return lambda **tables: write_bank(tmp_path_factory.mktemp("bank"), **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def scans(spark, monkeypatch):
    """List that records the path of every scan in queries that are written or collected."""
    paths, df_class = [], type(spark.range(0))

    def spy_on(cls, method_name, get_df):
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            paths.extend(get_scanned_paths(get_df(self)))
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(df_class, "collect", lambda df: df)
    for method_name in ("parquet", "save"):
        spy_on(DataFrameWriter, method_name, lambda writer: writer._df)
    return paths


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original = {}

    def set_conf(settings):
        for key, value in settings.items():
            original.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original.items():
        spark.conf.set(key, value)
