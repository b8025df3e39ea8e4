"""The shared work folder comes from the session; a cluster never gets a local one."""

import pytest

from sqlmarker.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """A stand-in with only what checkpoint_root reads, so no cluster is needed."""

    def __init__(self, master, conf=(), checkpoint_dir=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master, checkpoint_dir)


def test_cluster_without_checkpoint_dir_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("spark://head:7077"))


def test_setting_is_read_from_the_session():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://store/ckpt/"})
    assert checkpoint_root(session) == "hdfs://store/ckpt"
    assert session.sparkContext.getCheckpointDir() == "hdfs://store/ckpt/"


def test_context_checkpoint_dir_is_used_when_conf_is_unset():
    session = _Session("k8s://api", checkpoint_dir="s3a://bucket/ckpt")
    assert checkpoint_root(session) == "s3a://bucket/ckpt"


def test_local_session_gets_one_folder_for_every_call():
    session = _Session("local[2]")
    first = checkpoint_root(session)
    assert checkpoint_root(session) == first
    assert session.conf.get("spark.checkpoint.dir") == first
