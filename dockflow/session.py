"""Session helpers: the UTC clock, run folders and the shared checkpoint root."""

from __future__ import annotations

import datetime as _dt
import itertools
import uuid

from pyspark.sql import SparkSession

#: Settings every dockflow session wants. Instants are stored in UTC and all
#: wall-clock views convert explicitly, so the session clock is pinned to UTC.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "dockflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with dockflow's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; every job entry point calls this."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their stored tables and streaming checkpoints under it, so on a
    cluster it must be a shared file system path (HDFS, object store, NFS).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running dockflow jobs")
    return root.rstrip("/")


_SEQUENCE = itertools.count()


def run_id() -> str:
    """A sortable, unique name: UTC time, then a per-process sequence number
    (orders names made within one microsecond), then a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{next(_SEQUENCE):06d}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/dockflow/{job}/{run_id()}"
