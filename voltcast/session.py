"""Spark session defaults and the shared storage locations of a run.

Outputs and lineage cuts live under the shared folder the cluster names in
``spark.checkpoint.dir``; a different output root can be given with the
``voltcast.output.dir`` setting.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "voltcast.output.dir"


def build_session(app_name: str = "voltcast", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings these jobs assume (AQE on, UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster must name a shared folder in ``spark.checkpoint.dir``. Only a
    local-mode session without one falls back to a folder under the machine's
    temporary directory, the same for every local session so that fitted
    models and stream progress carry over between runs on that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    local = os.path.join(tempfile.gettempdir(), "voltcast-local", "checkpoints")
    os.makedirs(local, exist_ok=True)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder of everything the jobs write."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark)
    # The checkpoint folder is <configured>/<application uuid>; keep outputs beside it.
    return os.path.dirname(base.rstrip("/")) + "/voltcast"


def run_tag(spark: SparkSession) -> str:
    """Identifies this Spark application; sorts by start time."""
    sc = spark.sparkContext
    return f"{sc.startTime}-{sc.applicationId}"


def shared_path(spark: SparkSession, *parts: str) -> str:
    """Cross-run state (model store, reports, runs, registry, streams): only ever added to."""
    return "/".join([output_root(spark), *parts])


def output_path(spark: SparkSession, *parts: str) -> str:
    """Outputs of this application; each run has a folder of its own, which it may replace."""
    return "/".join([output_root(spark), "jobs", run_tag(spark), *parts])
