import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import local_session, write_inputs
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def dated_lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"), by_date=True)
