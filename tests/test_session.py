"""Where durable state goes: the cluster's checkpoint folder first, the warehouse otherwise."""

from __future__ import annotations

from stagehand.session import checkpoint_root, work_path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    """Just the session parts the folder choice reads."""

    def __init__(self, conf, context_dir=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(context_dir)


def test_setting_wins():
    s = _Session({"spark.checkpoint.dir": "/shared/ckpt/", "spark.sql.warehouse.dir": "/wh"}, "/other")
    assert checkpoint_root(s) == "/shared/ckpt"
    assert work_path(s, "job", "a").startswith("/shared/ckpt/stagehand/job/")
    assert work_path(s, "job", "a") == work_path(s, "job", "a") != work_path(s, "job", "b")


def test_context_folder_then_warehouse():
    assert checkpoint_root(_Session({"spark.sql.warehouse.dir": "/wh"}, "/ctx/")) == "/ctx"
    assert checkpoint_root(_Session({"spark.sql.warehouse.dir": "/wh/"})) == "/wh/_stagehand_checkpoints"


def test_real_session_uses_its_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert checkpoint_root(spark) == configured.rstrip("/")
    else:
        assert checkpoint_root(spark)
