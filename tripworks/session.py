"""Session settings and the shared work area.

Trip timestamps are stored as UTC instants that hold the city's wall-clock
time. Every job pins the session zone to UTC so that calendar dates, hour
truncation and text formats are wall-clock values.

Jobs that write tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``. Each call takes a fresh, uniquely named
subfolder, so reruns never overwrite one another.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_local_area: dict[int, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tripworks") -> SparkSession:
    """A session with the settings the jobs assume (for scripts and tests)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC (see the module docstring)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a private temporary folder; a
    cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or \
        sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            # The context appends its own unique subfolder; use its parent.
            base = current.rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that every "
                "executor can reach")
        key = id(sc)
        if key not in _local_area:
            _local_area[key] = tempfile.mkdtemp(prefix="tripworks-")
            sc.setCheckpointDir(_join(_local_area[key], "rdd"))
        base = _local_area[key]
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work area for one run of one job."""
    return _join(checkpoint_root(spark), "tripworks", f"{name}-{uuid.uuid4().hex[:12]}")
