"""Where jobs keep their tables: the configured shared folder, or a local one in local mode."""

from __future__ import annotations

import os

import pytest

from regulars.session import job_dir, shared_dir


class FakeContext:
    def __init__(self, master, registered=None):
        self.master, self.registered = master, registered

    def getCheckpointDir(self):
        return self.registered

    def setCheckpointDir(self, path):
        self.registered = os.path.join(path, "app-subfolder")


class FakeConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class FakeSession:
    def __init__(self, master, conf=None, registered=None):
        self.conf = FakeConf(conf or {})
        self.sparkContext = FakeContext(master, registered)


def test_configured_folder_wins():
    assert shared_dir(FakeSession("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck/"})) == "hdfs:///shared/ck"


def test_local_mode_gets_a_registered_temporary_folder():
    session = FakeSession("local[2]")
    first = shared_dir(session)
    assert os.path.isdir(first)
    assert shared_dir(session) == first


def test_cluster_without_a_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        shared_dir(FakeSession("yarn"))


def test_each_run_gets_its_own_job_folder():
    session = FakeSession("k8s://cluster", {"spark.checkpoint.dir": "hdfs:///warehouse/ck"})
    assert job_dir(session, "quarantine") != job_dir(session, "quarantine")
    assert job_dir(session, "suite", "fixed") == "hdfs:///warehouse/ck/suite/fixed"
