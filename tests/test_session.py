"""Session settings and work folders."""

import os

from ledgerline.session import REQUIRED_CONF, configure, fresh_dir, shared_dir


def test_configure_sets_result_settings(spark):
    configure(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value


def test_work_folders_are_fresh_and_below_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))
    assert not os.path.exists(a.replace("file:", "", 1))
    assert spark.sparkContext.getCheckpointDir() is not None
