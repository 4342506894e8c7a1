import os
import tempfile

import pytest

from starmart.session import build_session, shared_dir


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app_name="starmart-tests")
    # Tests name their own checkpoint folder only when the session names none.
    shared_dir(s, fallback=tempfile.mkdtemp(prefix="starmart-cp-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables beside the test data")
    return path
