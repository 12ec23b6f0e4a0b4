import pytest

from clicktide.operators.timeline import MIN_SLICE_ROWS_SETTING
from clicktide.session import settings
from tests import awkward, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return support.local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def sliced(spark):
    """Lower the slice threshold so skewed keys are split in tiny tables, as in large ones."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 5}):
        yield


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))
