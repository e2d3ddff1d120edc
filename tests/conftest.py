import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from maternis.session import local_session
    session = local_session(cores=8, shuffle_partitions=8, app_name="maternis-tests")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def table_dirs() -> list[str]:
    root = data_root()
    dirs = [f"{root}/sf0.01", f"{root}/sf0.001"]
    if os.path.isdir(f"{root}/odd"):
        dirs.append(f"{root}/odd")
    return dirs
