import os
import shutil

import pytest

from riskloom.jobs.medallion import build_layers
from riskloom.models.bank import ModelBank
from riskloom.queries.portfolio import Portfolio
from riskloom.session import local_session
from riskloom.sources.datamart import Datamart
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=1,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory):
    """Return a directory containing the sf0.01 tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(f"{data_root}/sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart(spark, str(tmp_path / "datamart"))


@pytest.fixture
def bank(spark, tmp_path):
    return ModelBank(spark, str(tmp_path / "bank"))


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small shuffles keep all their partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_auto_broadcast(spark):
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def portfolio(spark, data_dir):
    return Portfolio(spark, data_dir)


@pytest.fixture
def adopted_bank(bank, portfolio):
    bank.adopt(portfolio.versions, portfolio.inputs)
    return bank
