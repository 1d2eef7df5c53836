"""The checkpoint folder comes from the session; only local mode may fall back
to a fresh local folder. The session and context here are stand-ins with just
the attributes the function reads."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from shopsight.session import CheckpointFolderMissing, checkpoint_root


class _Context:
    def __init__(self, master: str, current: str | None = None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path: str):
        self.current = path


def _session(master: str, configured: str | None = None, current: str | None = None):
    conf = SimpleNamespace(get=lambda key, default=None: configured if key == "spark.checkpoint.dir" else default)
    return SimpleNamespace(sparkContext=_Context(master, current), conf=conf)


def test_a_set_folder_is_kept():
    assert checkpoint_root(_session("yarn", configured="hdfs:///b", current="hdfs:///a")) == "hdfs:///a"


def test_the_configured_folder_is_used():
    assert checkpoint_root(_session("yarn", configured="s3a://bucket/checkpoints")) == "s3a://bucket/checkpoints"


def test_a_cluster_session_needs_a_shared_folder():
    with pytest.raises(CheckpointFolderMissing):
        checkpoint_root(_session("spark://cluster:7077"))


def test_local_mode_gets_a_local_folder():
    assert checkpoint_root(_session("local[2]")).startswith("/")
