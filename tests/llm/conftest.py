import pytest

from tests.conftest import make_session


@pytest.fixture(scope="session")
def spark():
    yield make_session()
