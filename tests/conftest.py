"""Shared test fixtures."""

from __future__ import annotations

import pytest

from paceline.operators.skew import MAX_GROUP_ROWS_KEY
from tests.support import settings, start_session, get_tables_dir


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def tables():
    return get_tables_dir("sf0.01")


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request, spark):
    """Run a test twice: with the default plan, and with skew splitting of groups over 7 rows."""
    with settings(
        spark, {MAX_GROUP_ROWS_KEY: 7} if request.param == "split groups" else {}
    ):
        yield
