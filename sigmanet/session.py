"""Session helpers: where jobs write, and a local session for trying things out."""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write and for streaming checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``; every job
    writes below ``<that>/sigmanet``.  A job never invents a machine-local
    folder, so an unset setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; name a shared folder there or pass "
            "an explicit output folder to the job"
        )
    return root.rstrip("/") + "/sigmanet"


def run_id() -> str:
    """Sortable unique name for one run's output folder."""
    now = time.time_ns()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str, source_dir: str, out_dir: str | None = None) -> str:
    """Folder a job writes to: the caller's, or one per (job, source tables) below the work root.

    Outputs belong to the tables they were computed from, so the default
    folder is keyed by the source path: reruns on the same tables replace or
    upsert their own earlier output, and a stream resumes from its own
    checkpoint.
    """
    if out_dir:
        return out_dir.rstrip("/")
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), job, key)


stream_dir = job_dir


def local_session(cores: int = 8, app: str = "sigmanet") -> SparkSession:
    """A single-machine session with settings that suit the jobs here."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        .getOrCreate()
    )
