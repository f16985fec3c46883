"""Where jobs keep their working files."""

from __future__ import annotations

from feedroute.session import checkpoint_root, ship_package, work_dir


def test_checkpoint_root_is_the_sessions_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert root == (configured.rstrip("/") if configured else spark.sparkContext.getCheckpointDir().rstrip("/"))
    assert spark.sparkContext.getCheckpointDir()


def test_work_dirs_are_fresh_and_under_the_root(spark):
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark) + "/feedroute/job-")


def test_package_is_shipped_once_per_application(spark):
    ship_package(spark)
    ship_package(spark)
    from feedroute.session import _SHIPPED

    assert spark.sparkContext.applicationId in _SHIPPED
