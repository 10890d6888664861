import os
import sys

import pytest

_HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, os.path.dirname(_HERE))
# Python workers import the package and the test transport by name
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(_HERE), _HERE] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])

# made-up credentials for the in-test API; executors read them from their environment
os.environ.setdefault("PAGEWISE_TEST_KEY", "made-up-key")
os.environ.setdefault("PAGEWISE_TEST_TOKEN", "made-up-token")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folders() -> list[str]:
    """The small scale folder and, when present, the copy with nulls and repeated rows."""
    base = data_dir()
    folders = [os.path.join(base, "sf0.01")]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


@pytest.fixture(scope="session")
def spark():
    from pagewise.session import build_session

    session = build_session("local[4]", app="pagewise-tests", shuffle_partitions=4)
    yield session
    session.stop()
