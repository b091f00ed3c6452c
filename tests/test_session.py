import os

from contactflow.session import CHECKPOINT_SETTING, checkpoint_root, path_exists, work_dir


def test_checkpoint_root_reads_the_session_setting(spark):
    assert checkpoint_root(spark) == spark.conf.get(CHECKPOINT_SETTING)


def test_work_dirs_are_unique_and_under_the_root(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark).rstrip("/") + "/contactflow/job/")


def test_path_exists(spark, scratch_dir):
    assert path_exists(spark, scratch_dir)
    assert not path_exists(spark, os.path.join(scratch_dir, "missing"))
