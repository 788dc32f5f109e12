"""Session settings and the shared work folder.

Jobs that must survive executor loss or a restart write intermediate results (saved remote
replies, snapshots, streaming state) under the folder that the cluster names in
``spark.checkpoint.dir``. It is read from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that the jobs are designed around: adaptive execution re-plans joins from runtime
# sizes, splits skewed partitions (one book holds a tenth of the index) and coalesces small
# shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.speculation": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfsync", **conf: str) -> SparkSession:
    """Create or fetch a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_root(spark), "shelfsync", *parts])


def new_run_id() -> str:
    """A unique id for one run of a job, used to name the folders it creates."""
    return uuid.uuid4().hex[:12]
