from unittest.mock import Mock

import pytest

from cellarsync.errors import CellarSyncError
from cellarsync.session import new_workspace, get_checkpoint_dir


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_workspaces_get_unique_paths_under_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    first_path = new_workspace(spark, "sync")
    second_path = new_workspace(spark, "sync")
    assert first_path.startswith("hdfs:///shared/sync-") and first_path != second_path
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(CellarSyncError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master, None))


def test_local_session_gets_default_checkpoint_dir():
    assert "cellarsync-" in get_checkpoint_dir(session("local[2]", None))
