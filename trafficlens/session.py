"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def get_session(master: str | None = None, app: str = "trafficlens", **conf: str) -> SparkSession:
    """Build or reuse a session with UTC time and adaptive execution on.

    All traffic times are UTC; adaptive execution coalesces small shuffle
    partitions and splits skewed join partitions (a single attacked server
    may hold a large share of all packets).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job tables.

    It is the session's ``spark.checkpoint.dir``. Only when that is unset
    (a local run or a test) is a private temporary folder created and set; on
    a cluster that folder would differ from machine to machine, so an error
    is raised instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    # The setting is fixed once the session runs; only the context's folder can still be set.
    local = tempfile.mkdtemp(prefix="trafficlens-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/trafficlens/{job}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def makedirs(path: str) -> None:
    """Create a folder when it is on the local file system; remote stores need none."""
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)
