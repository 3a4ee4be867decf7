import pytest

from tests.support import get_tables_dir


@pytest.fixture(scope="session")
def small_tables():
    return get_tables_dir("sf0.001")
