import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from eventforge import session

    checkpoints = tmp_path_factory.mktemp("checkpoints")
    s = session.build("local[4]", app="eventforge-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": str(checkpoints),
                             "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))})
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(checkpoints))
    yield s
    s.stop()
