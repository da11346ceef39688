import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from cartwise.session import local_session
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(4, 4, checkpoint_dir=f"{scratch}/checkpoint",
                            **{"spark.cartwise.tables.dir": f"{scratch}/tables"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
