"""Checkpoint-folder resolution, with a stand-in session object."""

import pytest

from hanprep.session import checkpoint_dir, drop_scratch, scratch_path
from hanprep.sources.files import file_uri


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"file:{folder}/run"


class _Session:
    def __init__(self, master, conf=None, folder=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, folder)


def test_setting_wins():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert checkpoint_dir(s) == "hdfs://nn/shared/ckpt"
    assert s.sparkContext.folder is not None


def test_context_folder_is_used():
    s = _Session("yarn", folder="hdfs://nn/shared/x")
    assert checkpoint_dir(s) == "hdfs://nn/shared/x"


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError):
        checkpoint_dir(_Session("yarn"))


def test_local_without_setting_gets_a_temporary_folder():
    s = _Session("local[2]")
    folder = checkpoint_dir(s)
    assert folder and s.sparkContext.folder.startswith("file:")


def test_file_uris():
    assert file_uri("/a/b") == "file:///a/b"
    assert file_uri("file:/a/b") == "file:///a/b"
    assert file_uri("s3://bucket/x") == "s3://bucket/x"


def test_only_own_scratch_folders_are_dropped(spark, tmp_path):
    path = scratch_path(spark, "numbers")
    spark.range(3).write.parquet(path)
    drop_scratch(spark, path)
    with pytest.raises(Exception):
        spark.read.parquet(path)
    other = str(tmp_path / "kept")
    spark.range(3).write.parquet(other)
    for name in (other, path):
        with pytest.raises(ValueError):
            drop_scratch(spark, name)
    assert spark.read.parquet(other).count() == 3
