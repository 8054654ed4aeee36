"""Where jobs keep intermediate data."""

from types import SimpleNamespace

import pytest

from eventforge.sources import storage


def _session(master, folder=None):
    """Stands in for a session of another master, made up for the test."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: folder, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf={"spark.checkpoint.dir": folder}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_root(_session(master))
    assert storage.shared_root(_session(master, "hdfs:///work/")) == "hdfs:///work"


def test_a_local_master_takes_a_temporary_folder():
    assert "eventforge-" in storage.shared_root(_session("local[2]"))
