"""The shared work area and session settings."""

from __future__ import annotations

from tripworks.session import checkpoint_root, use_utc, work_path


def test_work_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/tripworks/job-")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured


def test_session_zone_is_pinned(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
