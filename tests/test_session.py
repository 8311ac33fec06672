"""Written tables go below the session's shared folder, a fresh path per call."""

from __future__ import annotations

import pytest

from payledger.session import fresh_path, shared_folder


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """A stand-in with only what the folder lookup reads."""

    def __init__(self, checkpoint_dir, master):
        self.conf = _Conf(checkpoint_dir)
        self.sparkContext = _Context(master)


def test_uses_the_configured_folder():
    session = _Session("hdfs://cluster/shared/", "yarn")
    assert shared_folder(session) == "hdfs://cluster/shared"
    a, b = fresh_path(session, "quarantine"), fresh_path(session, "quarantine")
    assert a != b and a.startswith("hdfs://cluster/shared/quarantine-")


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_folder(_Session(None, "yarn"))


def test_local_session_gets_a_scratch_folder():
    session = _Session(None, "local[2]")
    folder = shared_folder(session)
    assert folder and session.sparkContext.getCheckpointDir() == folder
